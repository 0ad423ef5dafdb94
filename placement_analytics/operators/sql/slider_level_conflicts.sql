-- Line-item rows whose pages name more than one recognised slider level.
WITH j AS (
  SELECT line_item_id, campaign_id, CAST(json(pages) AS VARCHAR) AS t FROM line_item WHERE json_valid(pages)
),
levels AS (
  SELECT line_item_id, campaign_id, regexp_extract(t, 'ML_MAIN_SLIDER_(PRIMARY|HIGH|MEDIUM)', 1) AS first_level,
         list_distinct(regexp_extract_all(t, 'ML_MAIN_SLIDER_(PRIMARY|HIGH|MEDIUM)', 1)) AS named
  FROM j WHERE regexp_matches(t, 'ML_MAIN_SLIDER_(PRIMARY|HIGH|MEDIUM)')
),
ranked AS (
  SELECT *, list_filter(['PRIMARY', 'HIGH', 'MEDIUM'], lambda x: list_contains(named, x)) AS lv FROM levels WHERE len(named) > 1
)
SELECT line_item_id, campaign_id, first_level, lv[1] AS highest_level, lv AS levels, first_level <> lv[1] AS order_decides
FROM ranked
