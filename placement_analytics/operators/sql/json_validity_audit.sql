-- Class counts of every JSON text column of the dimension tables.
SELECT 'campaign' AS table_name, 'tags' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(k = 'sql_null') AS BIGINT) AS sql_null, CAST(count_if(k = 'malformed') AS BIGINT) AS malformed,
       CAST(count_if(k = 'json_null') AS BIGINT) AS json_null, CAST(count_if(k = 'empty_array') AS BIGINT) AS empty_array,
       CAST(count_if(k = 'other') AS BIGINT) AS other
FROM (SELECT CASE WHEN tags IS NULL THEN 'sql_null' WHEN NOT json_valid(tags) THEN 'malformed'
              WHEN json_type(json(tags)) = 'NULL' THEN 'json_null'
              WHEN json_type(json(tags)) = 'ARRAY' AND json_array_length(json(tags)) = 0 THEN 'empty_array'
              ELSE 'other' END AS k FROM campaign)
UNION ALL
SELECT 'campaign' AS table_name, 'goal' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(k = 'sql_null') AS BIGINT) AS sql_null, CAST(count_if(k = 'malformed') AS BIGINT) AS malformed,
       CAST(count_if(k = 'json_null') AS BIGINT) AS json_null, CAST(count_if(k = 'empty_array') AS BIGINT) AS empty_array,
       CAST(count_if(k = 'other') AS BIGINT) AS other
FROM (SELECT CASE WHEN goal IS NULL THEN 'sql_null' WHEN NOT json_valid(goal) THEN 'malformed'
              WHEN json_type(json(goal)) = 'NULL' THEN 'json_null'
              WHEN json_type(json(goal)) = 'ARRAY' AND json_array_length(json(goal)) = 0 THEN 'empty_array'
              ELSE 'other' END AS k FROM campaign)
UNION ALL
SELECT 'line_item' AS table_name, 'pages' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(k = 'sql_null') AS BIGINT) AS sql_null, CAST(count_if(k = 'malformed') AS BIGINT) AS malformed,
       CAST(count_if(k = 'json_null') AS BIGINT) AS json_null, CAST(count_if(k = 'empty_array') AS BIGINT) AS empty_array,
       CAST(count_if(k = 'other') AS BIGINT) AS other
FROM (SELECT CASE WHEN pages IS NULL THEN 'sql_null' WHEN NOT json_valid(pages) THEN 'malformed'
              WHEN json_type(json(pages)) = 'NULL' THEN 'json_null'
              WHEN json_type(json(pages)) = 'ARRAY' AND json_array_length(json(pages)) = 0 THEN 'empty_array'
              ELSE 'other' END AS k FROM line_item)
UNION ALL
SELECT 'line_item' AS table_name, 'audience_dmp' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(k = 'sql_null') AS BIGINT) AS sql_null, CAST(count_if(k = 'malformed') AS BIGINT) AS malformed,
       CAST(count_if(k = 'json_null') AS BIGINT) AS json_null, CAST(count_if(k = 'empty_array') AS BIGINT) AS empty_array,
       CAST(count_if(k = 'other') AS BIGINT) AS other
FROM (SELECT CASE WHEN audience_dmp IS NULL THEN 'sql_null' WHEN NOT json_valid(audience_dmp) THEN 'malformed'
              WHEN json_type(json(audience_dmp)) = 'NULL' THEN 'json_null'
              WHEN json_type(json(audience_dmp)) = 'ARRAY' AND json_array_length(json(audience_dmp)) = 0 THEN 'empty_array'
              ELSE 'other' END AS k FROM line_item)
UNION ALL
SELECT 'line_item' AS table_name, 'audience' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(k = 'sql_null') AS BIGINT) AS sql_null, CAST(count_if(k = 'malformed') AS BIGINT) AS malformed,
       CAST(count_if(k = 'json_null') AS BIGINT) AS json_null, CAST(count_if(k = 'empty_array') AS BIGINT) AS empty_array,
       CAST(count_if(k = 'other') AS BIGINT) AS other
FROM (SELECT CASE WHEN audience IS NULL THEN 'sql_null' WHEN NOT json_valid(audience) THEN 'malformed'
              WHEN json_type(json(audience)) = 'NULL' THEN 'json_null'
              WHEN json_type(json(audience)) = 'ARRAY' AND json_array_length(json(audience)) = 0 THEN 'empty_array'
              ELSE 'other' END AS k FROM line_item)
UNION ALL
SELECT 'line_item' AS table_name, 'context' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(k = 'sql_null') AS BIGINT) AS sql_null, CAST(count_if(k = 'malformed') AS BIGINT) AS malformed,
       CAST(count_if(k = 'json_null') AS BIGINT) AS json_null, CAST(count_if(k = 'empty_array') AS BIGINT) AS empty_array,
       CAST(count_if(k = 'other') AS BIGINT) AS other
FROM (SELECT CASE WHEN context IS NULL THEN 'sql_null' WHEN NOT json_valid(context) THEN 'malformed'
              WHEN json_type(json(context)) = 'NULL' THEN 'json_null'
              WHEN json_type(json(context)) = 'ARRAY' AND json_array_length(json(context)) = 0 THEN 'empty_array'
              ELSE 'other' END AS k FROM line_item)
UNION ALL
SELECT 'line_item' AS table_name, 'geolocation' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(k = 'sql_null') AS BIGINT) AS sql_null, CAST(count_if(k = 'malformed') AS BIGINT) AS malformed,
       CAST(count_if(k = 'json_null') AS BIGINT) AS json_null, CAST(count_if(k = 'empty_array') AS BIGINT) AS empty_array,
       CAST(count_if(k = 'other') AS BIGINT) AS other
FROM (SELECT CASE WHEN geolocation IS NULL THEN 'sql_null' WHEN NOT json_valid(geolocation) THEN 'malformed'
              WHEN json_type(json(geolocation)) = 'NULL' THEN 'json_null'
              WHEN json_type(json(geolocation)) = 'ARRAY' AND json_array_length(json(geolocation)) = 0 THEN 'empty_array'
              ELSE 'other' END AS k FROM line_item)
