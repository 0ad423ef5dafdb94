-- Line items whose campaign does not exist.
SELECT line_item_id, campaign_id, CAST(count(*) AS BIGINT) AS rows FROM line_item
WHERE campaign_id NOT IN (SELECT campaign_id FROM campaign WHERE campaign_id IS NOT NULL)
GROUP BY 1, 2
