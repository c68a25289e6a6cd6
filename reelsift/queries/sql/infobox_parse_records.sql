WITH checked AS (
  SELECT ordinal, source_file, CASE WHEN json_valid(record) THEN record END AS parsed FROM infobox_raw
),
objects AS (
  SELECT ordinal, source_file, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS obj FROM checked
)
SELECT ordinal, source_file, obj IS NOT NULL AS valid, CAST(len(json_keys(obj)) AS INTEGER) AS key_count
FROM objects
