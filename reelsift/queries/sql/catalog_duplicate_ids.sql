SELECT id, CAST(sum(copies) AS BIGINT) AS "rows", count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM catalog_raw GROUP BY ALL) AS distinct_full_rows
GROUP BY id
HAVING sum(copies) >= 2
