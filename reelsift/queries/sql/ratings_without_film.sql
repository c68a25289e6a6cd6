SELECT "movieId", count(*) AS "rows"
FROM ratings
WHERE "movieId" IS NOT NULL
  AND "movieId" NOT IN (SELECT TRY_CAST(id AS BIGINT) FROM catalog_raw
                        WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL)
GROUP BY 1
