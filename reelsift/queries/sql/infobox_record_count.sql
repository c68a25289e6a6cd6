SELECT count(*) AS records FROM infobox_raw
