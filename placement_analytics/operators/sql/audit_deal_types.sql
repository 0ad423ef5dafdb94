-- MLA fact rows and prints per deal type, line-item type and ad priority over eight UTC days.
WITH p AS (SELECT CAST({as_of} AT TIME ZONE 'UTC' AS DATE) AS today),
ids AS (SELECT DISTINCT l.line_item_id FROM line_item l WHERE (CASE WHEN json_valid(l.pages) THEN CAST(json(l.pages) AS VARCHAR) ELSE 'null' END) LIKE '%MAIN_SLIDER%')
SELECT m.deal_type, m.line_item_type, m.ad_priority, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(m.prints_qty) AS BIGINT) AS prints
FROM metrics_daily m CROSS JOIN p
WHERE m.sit_site_id = 'MLA' AND m.event_local_dt BETWEEN p.today - 7 AND p.today
  AND m.line_item_id IN (SELECT line_item_id FROM ids)
GROUP BY 1, 2, 3 ORDER BY prints DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
