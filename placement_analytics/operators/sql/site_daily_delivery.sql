-- Delivery per fact site and day.
SELECT sit_site_id, event_local_dt, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT line_item_id) AS BIGINT) AS line_items,
       CAST(sum(prints_qty) AS BIGINT) AS impressions, CAST(sum(clicks_qty) AS BIGINT) AS clicks,
       sum(clicks_qty) / NULLIF(sum(prints_qty), 0) AS ctr
FROM metrics_daily GROUP BY 1, 2
