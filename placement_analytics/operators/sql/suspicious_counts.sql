-- Fact rows per site and kind of impossible or missing counter.
WITH issues AS (
  SELECT sit_site_id, 'clicks_exceed_prints' AS issue FROM metrics_daily WHERE clicks_qty > prints_qty
  UNION ALL SELECT sit_site_id, 'negative_prints' FROM metrics_daily WHERE prints_qty < 0
  UNION ALL SELECT sit_site_id, 'negative_clicks' FROM metrics_daily WHERE clicks_qty < 0
  UNION ALL SELECT sit_site_id, 'missing_prints' FROM metrics_daily WHERE prints_qty IS NULL
  UNION ALL SELECT sit_site_id, 'missing_clicks' FROM metrics_daily WHERE clicks_qty IS NULL
)
SELECT sit_site_id, issue, CAST(count(*) AS BIGINT) AS row_count FROM issues GROUP BY 1, 2
