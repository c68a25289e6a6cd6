SELECT CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS "year", count(rating) AS ratings,
       avg(rating) AS mean_rating
FROM ratings WHERE "timestamp" IS NOT NULL
GROUP BY 1
