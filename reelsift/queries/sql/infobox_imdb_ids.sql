WITH objects AS (
  SELECT ordinal, CASE WHEN json_type(CASE WHEN json_valid(record) THEN record END) = 'OBJECT' THEN record END AS obj
  FROM infobox_raw
)
SELECT ordinal,
       CASE WHEN json_type(obj, '$.imdb_link') = 'VARCHAR'
            THEN nullif(regexp_extract(json_extract_string(obj, '$.imdb_link'), 'tt[0-9]{7}'), '') END AS imdb_id
FROM objects WHERE obj IS NOT NULL
