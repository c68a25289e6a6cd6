WITH objects AS (
  SELECT ordinal, record,
         json_keys(coalesce(CASE WHEN json_type(CASE WHEN json_valid(record) THEN record END) = 'OBJECT' THEN record END, '{}')) AS keys,
         coalesce(json_type(CASE WHEN json_valid(record) THEN record END) = 'OBJECT', false) AS is_object
  FROM infobox_raw
)
SELECT ordinal, record FROM objects
WHERE is_object
  AND (list_contains(keys, 'Director') OR list_contains(keys, 'Directed by'))
  AND list_contains(keys, 'imdb_link') AND NOT list_contains(keys, 'No. of episodes')
