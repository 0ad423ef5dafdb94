-- Loosely matching line-item rows per sub-type, product type and type.
SELECT l.sub_type, l.product_type, l.type, CAST(count(*) AS BIGINT) AS cnt
FROM line_item l WHERE (CASE WHEN json_valid(l.pages) THEN CAST(json(l.pages) AS VARCHAR) ELSE 'null' END) LIKE '%MAIN_SLIDER%'
GROUP BY 1, 2, 3 ORDER BY cnt DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
