SELECT rating, count(*) AS "rows" FROM ratings WHERE rating IS NOT NULL GROUP BY 1
