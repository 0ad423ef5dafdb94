-- Distinct priorities of programmatic and guaranteed campaigns.
SELECT DISTINCT priority FROM campaign WHERE campaign_type IN ('PROGRAMMATIC', 'GUARANTEED')
ORDER BY priority NULLS FIRST
