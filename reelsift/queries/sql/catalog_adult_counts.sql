SELECT adult, count(*) AS "rows" FROM catalog_raw WHERE adult IS NOT NULL GROUP BY adult
