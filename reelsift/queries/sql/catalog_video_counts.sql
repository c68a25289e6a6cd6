SELECT coalesce(video = 'True', false) AS video, count(*) AS "rows"
FROM catalog_raw WHERE adult = 'False' GROUP BY 1
