-- Facts of unknown line items per site and day.
SELECT sit_site_id, event_local_dt, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT line_item_id) AS BIGINT) AS line_items,
       CAST(sum(prints_qty) AS BIGINT) AS prints, CAST(sum(clicks_qty) AS BIGINT) AS clicks
FROM metrics_daily WHERE line_item_id NOT IN (SELECT line_item_id FROM line_item)
GROUP BY 1, 2
