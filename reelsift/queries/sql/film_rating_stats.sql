SELECT "movieId", count(rating) AS ratings, avg(rating) AS mean_rating, count(DISTINCT "userId") AS raters,
       make_timestamp(min("timestamp") * 1000000) AS first_rated_at,
       make_timestamp(max("timestamp") * 1000000) AS last_rated_at
FROM ratings WHERE "movieId" IS NOT NULL
GROUP BY 1
