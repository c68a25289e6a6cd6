SELECT CAST(row_number() OVER (ORDER BY ratings DESC, "movieId") AS INTEGER) AS "rank", "movieId", ratings
FROM (SELECT "movieId", count(rating) AS ratings FROM ratings WHERE "movieId" IS NOT NULL GROUP BY 1) AS per_film
QUALIFY "rank" <= 10
