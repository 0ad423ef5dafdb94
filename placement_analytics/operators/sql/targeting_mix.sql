-- Run-of-site and segmented rows as whole percents of distinct line items.
WITH recs AS (
{feed_load}
),
view AS (
  SELECT snapshot_id, record_index, site, c, li, camp, impr, clk, clk / NULLIF(impr, 0) AS ctr, owner, "end", ros,
         li_name, camp_name, praia
  FROM recs WHERE site IN ('MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE')
),
grid AS (SELECT s.snapshot_id, unnest(['MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE']) AS site FROM (SELECT DISTINCT snapshot_id FROM recs) s),
f AS (SELECT snapshot_id, site, count_if(ros) AS r, count_if(NOT ros) AS s,
             count(DISTINCT li) + max(CASE WHEN li IS NULL THEN 1 ELSE 0 END) AS n
      FROM view GROUP BY 1, 2)
SELECT g.snapshot_id, g.site, CAST(COALESCE(f.r, 0) AS BIGINT) AS ros_rows, CAST(COALESCE(f.s, 0) AS BIGINT) AS segmented_rows,
       CAST(COALESCE(floor(CAST(COALESCE(f.r, 0) AS DOUBLE) / NULLIF(COALESCE(f.n, 0), 0) * 100 + 0.5), 0) AS BIGINT) AS ros_pct, CAST(COALESCE(floor(CAST(COALESCE(f.s, 0) AS DOUBLE) / NULLIF(COALESCE(f.n, 0), 0) * 100 + 0.5), 0) AS BIGINT) AS seg_pct
FROM grid g LEFT JOIN f ON g.snapshot_id = f.snapshot_id AND g.site = f.site
