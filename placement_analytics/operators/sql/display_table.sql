-- Export-ready text of the default-ordered cluster tables.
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
),
shown AS (SELECT *, CASE WHEN impr > 0 AND cluster_impressions > 0 THEN impr / cluster_impressions END AS s FROM listing)
SELECT snapshot_id, site, c, CAST(position AS INTEGER) AS position,
       COALESCE(NULLIF(li_name, ''), CASE WHEN li <> 0 THEN CAST(li AS VARCHAR) END, '') AS li_label,
       COALESCE(NULLIF(camp_name, ''), CASE WHEN camp <> 0 THEN CAST(camp AS VARCHAR) END, '') AS camp_label,
       COALESCE(NULLIF(owner, ''), '—') AS owner_label,
       COALESCE(CASE WHEN impr < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(impr)), ',', '.'), '—') AS impr_text, COALESCE(CASE WHEN clk < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(clk)), ',', '.'), '—') AS clk_text,
       COALESCE(CAST(round(CAST(CAST(ctr AS VARCHAR) AS DECIMAL(38, 18)) * 100, 3) AS DECIMAL(38, 3)) || '%', '—') AS ctr_text,
       COALESCE(CAST(round(CAST(CAST(s AS VARCHAR) AS DECIMAL(38, 18)) * 100, 1) AS DECIMAL(38, 1)) || '%', '—') AS share_text,
       CAST(COALESCE(round(CAST(CAST(s AS VARCHAR) AS DECIMAL(38, 18)) * 100, 0), 0) AS INTEGER) AS bar_pct,
       CASE WHEN ros THEN 'ROS' ELSE 'Seg.' END AS audience_text,
       COALESCE(substr("end", 1, 10), '') AS end_day,
       CASE WHEN praia = 1 THEN 'SÍ' ELSE 'NO' END AS keyword_text
FROM shown
