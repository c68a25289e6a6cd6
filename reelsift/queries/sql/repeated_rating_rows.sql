SELECT "userId", "movieId", rating, "timestamp", count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) > 1
