-- Late rows per site and day with a one-day grace period.
SELECT sit_site_id, event_local_dt, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count_if(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) >= event_local_dt + 2) AS BIGINT) AS late_rows,
       CAST(sum(prints_qty) FILTER (WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) >= event_local_dt + 2) AS BIGINT) AS late_prints,
       CAST(max(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - event_local_dt) AS INTEGER) AS max_delay_days
FROM metrics_daily GROUP BY 1, 2
