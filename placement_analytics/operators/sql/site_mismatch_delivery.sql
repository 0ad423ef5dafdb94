-- Delivery on a site none of the line item's campaigns belongs to.
WITH item_sites AS (
  SELECT DISTINCT l.line_item_id, c.site_id FROM line_item l JOIN campaign c ON l.campaign_id = c.campaign_id
  WHERE c.site_id IS NOT NULL
),
lists AS (SELECT line_item_id, list_sort(list(site_id)) AS campaign_sites FROM item_sites GROUP BY 1)
SELECT m.sit_site_id, m.line_item_id, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(m.prints_qty) AS BIGINT) AS prints,
       any_value(s.campaign_sites) AS campaign_sites
FROM metrics_daily m JOIN lists s ON m.line_item_id = s.line_item_id
WHERE m.sit_site_id IS NOT NULL AND NOT list_contains(s.campaign_sites, m.sit_site_id)
GROUP BY 1, 2
