WITH objects AS (
  SELECT ordinal, record, CASE WHEN json_type(CASE WHEN json_valid(record) THEN record END) = 'OBJECT' THEN record END AS obj
  FROM infobox_raw
),
films AS (
  SELECT ordinal, record,
         CASE WHEN json_type(obj, '$.imdb_link') = 'VARCHAR'
              THEN nullif(regexp_extract(json_extract_string(obj, '$.imdb_link'), 'tt[0-9]{7}'), '') END AS imdb_id
  FROM objects
  WHERE obj IS NOT NULL
    AND (list_contains(json_keys(obj), 'Director') OR list_contains(json_keys(obj), 'Directed by'))
    AND list_contains(json_keys(obj), 'imdb_link') AND NOT list_contains(json_keys(obj), 'No. of episodes')
)
SELECT imdb_id, min(ordinal) AS ordinal FROM films GROUP BY imdb_id
