SELECT "userId", "movieId", rating, make_timestamp("timestamp" * 1000000) AS rated_at FROM ratings
