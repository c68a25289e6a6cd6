WITH bounds AS (
  SELECT min(rating) AS lo0, max(rating) AS hi0 FROM ratings WHERE rating IS NOT NULL
),
edges AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM bounds WHERE lo0 IS NOT NULL
),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 10) AS lower, lo + i * ((hi - lo) / 10) AS upper, hi
  FROM edges, range(1, 11) AS t(i)
)
SELECT b.bin, b.lower, b.upper,
       count(r.rating) AS "rows"
FROM bins b LEFT JOIN ratings r
  ON r.rating >= b.lower AND (r.rating < b.upper OR (b.bin = 10 AND r.rating = b.hi))
GROUP BY b.bin, b.lower, b.upper
