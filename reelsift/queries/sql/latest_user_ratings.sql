SELECT userId, movieId, rating, timestamp
FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC NULLS LAST, rating DESC) = 1
