-- Fetched documents that are not a readable feed, with the reason.
SELECT snapshot_id, fetched_at,
       CASE WHEN NOT COALESCE(json_valid(body), false) THEN 'unparsable' ELSE 'wrong_shape' END AS reason,
       CAST(length(body) AS BIGINT) AS body_chars
FROM feed_snapshot
WHERE NOT COALESCE(json_valid(body), false)
   OR NOT (json_type(json(body)) = 'ARRAY' OR (json_type(json(body)) = 'OBJECT' AND COALESCE(json_type(json(body), '$.data') = 'ARRAY', false)))
