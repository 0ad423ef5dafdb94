-- Delivery on local days outside every complete flight of the line item.
WITH flights AS (SELECT line_item_id, start_date, end_date FROM line_item WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
facts AS (
  SELECT m.*, z.tz FROM metrics_daily m JOIN site_timezone z ON m.sit_site_id = z.site_id
  WHERE m.sit_site_id IN ('MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE')
    AND m.line_item_id IN (SELECT line_item_id FROM flights)
),
outside AS (
  SELECT f.* FROM facts f
  WHERE NOT EXISTS (
    SELECT 1 FROM flights g WHERE g.line_item_id = f.line_item_id
      AND f.event_local_dt BETWEEN CAST(g.start_date AT TIME ZONE f.tz AS DATE) AND CAST(g.end_date AT TIME ZONE f.tz AS DATE)
  )
)
SELECT sit_site_id, line_item_id, CAST(count(*) AS BIGINT) AS out_rows, CAST(sum(prints_qty) AS BIGINT) AS out_prints,
       min(event_local_dt) AS first_day, max(event_local_dt) AS last_day
FROM outside GROUP BY 1, 2
