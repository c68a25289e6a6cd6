SELECT ordinal, source_file, record FROM infobox_raw ORDER BY ordinal LIMIT 5
