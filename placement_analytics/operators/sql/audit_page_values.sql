-- Placement values of loosely matching line items, siblings included.
WITH loose AS (
  SELECT json(l.pages) AS p FROM line_item l
  WHERE (CASE WHEN json_valid(l.pages) THEN CAST(json(l.pages) AS VARCHAR) ELSE 'null' END) LIKE '%MAIN_SLIDER%' AND json_valid(l.pages) AND json_type(json(l.pages)) = 'ARRAY'
),
elements AS (SELECT unnest(CAST(p AS JSON[])) AS e FROM loose),
pages AS (
  SELECT CASE WHEN json_type(e) = 'OBJECT' THEN json_extract(e, '$.page') END AS v FROM elements
)
SELECT (CASE WHEN json_type(v) = 'VARCHAR' THEN (v) ->> '$' WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v AS VARCHAR) END) AS page_value, CAST(count(*) AS BIGINT) AS line_items_count
FROM pages GROUP BY 1 ORDER BY line_items_count DESC, page_value NULLS FIRST
