-- Keys that occur in more than one row, with their distinct versions.
SELECT 'campaign' AS table_name, campaign_id AS key_value, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT c) AS BIGINT) AS versions, count(DISTINCT c) = 1 AS exact_repeat
FROM campaign c GROUP BY campaign_id HAVING count(*) > 1
UNION ALL
SELECT 'line_item', line_item_id, CAST(count(*) AS BIGINT), CAST(count(DISTINCT l) AS BIGINT), count(DISTINCT l) = 1
FROM line_item l GROUP BY line_item_id HAVING count(*) > 1
