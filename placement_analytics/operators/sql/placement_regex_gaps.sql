-- Loosely matching line items that carry no recognised slider level.
SELECT l.line_item_id, l.campaign_id, l.pages FROM line_item l
WHERE (CASE WHEN json_valid(l.pages) THEN CAST(json(l.pages) AS VARCHAR) ELSE 'null' END) LIKE '%MAIN_SLIDER%' AND NOT regexp_matches((CASE WHEN json_valid(l.pages) THEN CAST(json(l.pages) AS VARCHAR) ELSE 'null' END), 'ML_MAIN_SLIDER_(PRIMARY|HIGH|MEDIUM)')
