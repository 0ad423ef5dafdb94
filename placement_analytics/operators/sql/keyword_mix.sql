-- Outside the guaranteed cluster: names with and without the keyword.
WITH recs AS (
{feed_load}
),
view AS (
  SELECT snapshot_id, record_index, site, c, li, camp, impr, clk, clk / NULLIF(impr, 0) AS ctr, owner, "end", ros,
         li_name, camp_name, praia
  FROM recs WHERE site IN ('MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE')
),
grid AS (SELECT s.snapshot_id, unnest(['MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE']) AS site FROM (SELECT DISTINCT snapshot_id FROM recs) s),
f AS (SELECT snapshot_id, site, count_if(COALESCE(upper(li_name) LIKE '%PRAIA%', false)) AS k,
             count_if(NOT COALESCE(upper(li_name) LIKE '%PRAIA%', false)) AS o
      FROM view WHERE c IS DISTINCT FROM 'PRIORIDAD_0' GROUP BY 1, 2)
SELECT g.snapshot_id, g.site, CAST(COALESCE(f.k, 0) AS BIGINT) AS keyword_rows, CAST(COALESCE(f.o, 0) AS BIGINT) AS other_rows,
       CAST(COALESCE(floor(CAST(COALESCE(f.k, 0) AS DOUBLE) / NULLIF(COALESCE(f.k, 0) + COALESCE(f.o, 0), 0) * 100 + 0.5), 0) AS BIGINT) AS keyword_pct,
       CAST(COALESCE(floor(CAST(COALESCE(f.o, 0) AS DOUBLE) / NULLIF(COALESCE(f.k, 0) + COALESCE(f.o, 0), 0) * 100 + 0.5), 0) AS BIGINT) AS other_pct
FROM grid g LEFT JOIN f ON g.snapshot_id = f.snapshot_id AND g.site = f.site
