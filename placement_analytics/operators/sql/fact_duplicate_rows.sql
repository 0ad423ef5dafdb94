-- Whole fact rows occurring more than once.
SELECT line_item_id, sit_site_id, event_local_dt, prints_qty, clicks_qty, deal_type, line_item_type, ad_priority,
       loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM metrics_daily GROUP BY ALL HAVING count(*) > 1
