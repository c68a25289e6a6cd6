WITH counts AS (SELECT count(*) AS n, count(COLUMNS(*)) FROM ratings)
SELECT column_name, n - non_nulls AS nulls, non_nulls
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE non_nulls)
