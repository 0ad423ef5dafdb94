-- Line-item rows whose flight is incomplete or inverted.
SELECT line_item_id, campaign_id, start_date, end_date,
       CASE WHEN start_date IS NULL THEN 'missing_start' WHEN end_date IS NULL THEN 'missing_end'
            WHEN end_date < start_date THEN 'inverted' END AS issue
FROM line_item
WHERE start_date IS NULL OR end_date IS NULL OR end_date < start_date
