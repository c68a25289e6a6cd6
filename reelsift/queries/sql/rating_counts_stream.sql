SELECT "movieId", rating, count("userId") AS "count"
FROM ratings WHERE "movieId" IS NOT NULL AND rating IS NOT NULL
GROUP BY 1, 2
