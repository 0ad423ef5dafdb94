-- Headline totals per snapshot and site over all audiences and seven days.
WITH recs AS (
{feed_load}
),
view AS (
  SELECT snapshot_id, record_index, site, c, li, camp, impr, clk, clk / NULLIF(impr, 0) AS ctr, owner, "end", ros,
         li_name, camp_name, praia
  FROM recs WHERE site IN ('MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE')
),
grid AS (SELECT s.snapshot_id, unnest(['MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE']) AS site FROM (SELECT DISTINCT snapshot_id FROM recs) s),
f AS (SELECT snapshot_id, site, sum(impr) AS impressions, sum(clk) AS clicks,
             count(DISTINCT li) + max(CASE WHEN li IS NULL THEN 1 ELSE 0 END) AS line_items,
             count(DISTINCT camp) + max(CASE WHEN camp IS NULL THEN 1 ELSE 0 END) AS campaigns
      FROM view GROUP BY 1, 2)
SELECT g.snapshot_id, g.site, CAST(COALESCE(f.impressions, 0) AS BIGINT) AS impressions,
       CAST(COALESCE(f.clicks, 0) AS BIGINT) AS clicks, f.clicks / NULLIF(f.impressions, 0) AS ctr,
       CAST(COALESCE(f.line_items, 0) AS BIGINT) AS line_items, CAST(COALESCE(f.campaigns, 0) AS BIGINT) AS campaigns
FROM grid g LEFT JOIN f ON g.snapshot_id = f.snapshot_id AND g.site = f.site
