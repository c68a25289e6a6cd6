WITH objects AS (
  SELECT CASE WHEN json_type(CASE WHEN json_valid(record) THEN record END) = 'OBJECT' THEN record END AS obj FROM infobox_raw
),
pairs AS (
  SELECT obj, unnest(json_keys(obj)) AS key FROM objects WHERE obj IS NOT NULL
)
SELECT key,
       CASE json_type(obj, '$."' || key || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type,
       count(*) AS records
FROM pairs GROUP BY 1, 2
