-- Line items entering or leaving the feed between consecutive snapshots, per site.
WITH recs AS (
{feed_load}
),
snaps AS (SELECT DISTINCT snapshot_id, fetched_at FROM recs),
links AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY fetched_at, snapshot_id) AS previous_snapshot_id FROM snaps
),
pairs AS (SELECT DISTINCT snapshot_id, site, li FROM recs WHERE site IS NOT NULL AND li IS NOT NULL),
cur AS (SELECT l.snapshot_id, l.previous_snapshot_id, p.site, p.li FROM links l JOIN pairs p ON p.snapshot_id = l.snapshot_id
        WHERE l.previous_snapshot_id IS NOT NULL),
prev AS (SELECT l.snapshot_id, l.previous_snapshot_id, p.site, p.li FROM links l JOIN pairs p ON p.snapshot_id = l.previous_snapshot_id
         WHERE l.previous_snapshot_id IS NOT NULL),
changes AS (
  SELECT *, 'added' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev)
  UNION ALL
  SELECT *, 'removed' AS change FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur)
)
SELECT snapshot_id, previous_snapshot_id, site, change, CAST(count(*) AS BIGINT) AS line_items FROM changes GROUP BY 1, 2, 3, 4
