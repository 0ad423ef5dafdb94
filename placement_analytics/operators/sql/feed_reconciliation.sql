-- Each record's today impressions against the facts at its snapshot's fetch instant.
WITH recs AS (
{feed_load}
),
keys AS (SELECT DISTINCT r.snapshot_id, r.fetched_at, r.site, r.li, CAST(r.fetched_at AT TIME ZONE z.tz AS DATE) AS today
         FROM recs r JOIN site_timezone z ON r.site = z.site_id
         WHERE r.site IN ('MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE') AND r.li IS NOT NULL),
live AS (
  SELECT DISTINCT k.snapshot_id, k.site, k.li, k.today
  FROM keys k JOIN line_item l ON l.line_item_id = k.li JOIN campaign c ON l.campaign_id = c.campaign_id
  WHERE c.status = 'active' AND c.campaign_type IN ('PROGRAMMATIC', 'GUARANTEED') AND (CASE WHEN json_valid(c.tags) THEN CAST(json(c.tags) AS VARCHAR) ELSE 'null' END) = 'null'
    AND c.site_id = k.site AND regexp_matches((CASE WHEN json_valid(l.pages) THEN CAST(json(l.pages) AS VARCHAR) ELSE 'null' END), 'ML_MAIN_SLIDER_(PRIMARY|HIGH|MEDIUM)')
    AND l.start_date <= k.fetched_at AND k.fetched_at <= l.end_date
),
computed AS (
  SELECT v.snapshot_id, v.site, v.li, CAST(COALESCE(sum(m.prints_qty), 0) AS BIGINT) AS n
  FROM live v LEFT JOIN metrics_daily m ON m.sit_site_id = v.site AND m.line_item_id = v.li AND m.event_local_dt = v.today
  GROUP BY 1, 2, 3
)
SELECT r.snapshot_id, r.record_index, r.site, r.li, r.impr_td AS feed_impr_td,
       CASE WHEN r.site IN ('MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE') THEN COALESCE(c.n, 0) END AS computed_impr_td,
       r.impr_td = CASE WHEN r.site IN ('MLA', 'MLB', 'MLM', 'MLC', 'MLU', 'MCO', 'MPE') THEN COALESCE(c.n, 0) END AS matches
FROM recs r LEFT JOIN computed c ON c.snapshot_id = r.snapshot_id AND c.site = r.site AND c.li = r.li
WHERE r.site IS NOT NULL AND r.li IS NOT NULL
