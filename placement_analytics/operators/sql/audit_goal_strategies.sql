-- Distinct loosely matching line items of active campaigns per type, goal strategy and priority.
WITH g AS (
  SELECT c.*, CASE WHEN json_valid(c.goal) AND json_type(json(c.goal)) = 'OBJECT'
                   THEN json_extract(json(c.goal), '$.strategy') END AS s
  FROM campaign c WHERE c.status = 'active'
)
SELECT g.campaign_type, (CASE WHEN json_type(g.s) = 'VARCHAR' THEN (g.s) ->> '$' WHEN json_type(g.s) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(g.s AS VARCHAR) END) AS goal_strategy, g.priority,
       CAST(count(DISTINCT l.line_item_id) AS BIGINT) AS li_count
FROM line_item l JOIN g ON l.campaign_id = g.campaign_id
WHERE (CASE WHEN json_valid(l.pages) THEN CAST(json(l.pages) AS VARCHAR) ELSE 'null' END) LIKE '%MAIN_SLIDER%'
GROUP BY 1, 2, 3 ORDER BY li_count DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
