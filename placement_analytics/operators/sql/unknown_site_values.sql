-- Site values that match no known code, null included.
SELECT 'campaign' AS table_name, site_id AS site_value, CAST(count(*) AS BIGINT) AS rows FROM campaign
WHERE site_id IS NULL OR site_id NOT IN (SELECT site_id FROM site_timezone) GROUP BY 2
UNION ALL
SELECT 'metrics_daily', sit_site_id, CAST(count(*) AS BIGINT) FROM metrics_daily
WHERE sit_site_id IS NULL OR sit_site_id NOT IN (SELECT site_id FROM site_timezone) GROUP BY 2
