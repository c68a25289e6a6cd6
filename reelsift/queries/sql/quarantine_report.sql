-- Scraped rows that are not one JSON object, with why.
SELECT ordinal,
       source_file,
       CASE WHEN NOT json_valid(record) THEN 'not_json'
            WHEN json_type(record::JSON) = 'ARRAY' THEN 'array'
            ELSE 'scalar' END AS reason,
       record
FROM infobox_raw
WHERE NOT json_valid(record) OR json_type(record::JSON) <> 'OBJECT'
