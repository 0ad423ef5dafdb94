-- Dashboard cluster tables in the default order (impressions descending).
WITH recs AS (
{feed_load}
),
view AS (
  SELECT snapshot_id, record_index, site, c, li, camp, impr, clk, clk / NULLIF(impr, 0) AS ctr, owner, "end", ros,
         li_name, camp_name, praia
  FROM recs WHERE site IN ('MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE')
),
listing AS (
  SELECT v.*, row_number() OVER (PARTITION BY snapshot_id, site, c ORDER BY impr DESC, record_index) AS position,
         sum(impr) OVER (PARTITION BY snapshot_id, site, c) AS cluster_impressions
  FROM view v WHERE c IN ('PRIORIDAD_0', 'PRIORIDAD_PRINCIPAL', 'PRIORIDAD_ALTA', 'PRIORIDAD_MEDIA')
)
SELECT snapshot_id, site, c, CAST(position AS INTEGER) AS position, record_index, li, camp, owner, impr, clk, ctr, ros, "end",
       li_name, camp_name, praia, CAST(cluster_impressions AS BIGINT) AS cluster_impressions,
       CASE WHEN impr > 0 AND cluster_impressions > 0 THEN impr / cluster_impressions END AS visible_share
FROM listing
