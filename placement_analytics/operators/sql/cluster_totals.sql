-- Rows and impressions per catalogue cluster; the guaranteed cluster always shown.
WITH recs AS (
{feed_load}
),
view AS (
  SELECT snapshot_id, record_index, site, c, li, camp, impr, clk, clk / NULLIF(impr, 0) AS ctr, owner, "end", ros,
         li_name, camp_name, praia
  FROM recs WHERE site IN ('MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE')
),
grid AS (SELECT s.snapshot_id, unnest(['MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE']) AS site FROM (SELECT DISTINCT snapshot_id FROM recs) s),
catalogue AS (SELECT * FROM (VALUES ('PRIORIDAD_0', 1), ('PRIORIDAD_PRINCIPAL', 2), ('PRIORIDAD_ALTA', 3), ('PRIORIDAD_MEDIA', 4)) t(priority_cluster, cluster_rank)),
f AS (SELECT snapshot_id, site, c, count(*) AS n, sum(impr) AS i FROM view GROUP BY 1, 2, 3)
SELECT g.snapshot_id, g.site, k.priority_cluster, CAST(k.cluster_rank AS INTEGER) AS cluster_rank,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS line_items, CAST(COALESCE(f.i, 0) AS BIGINT) AS impressions
FROM grid g CROSS JOIN catalogue k
LEFT JOIN f ON f.snapshot_id = g.snapshot_id AND f.site = g.site AND f.c = k.priority_cluster
WHERE f.n IS NOT NULL OR k.priority_cluster = 'PRIORIDAD_0'
