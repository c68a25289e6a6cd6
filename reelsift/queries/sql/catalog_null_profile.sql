WITH clean AS (
  SELECT CAST(id AS BIGINT) AS id, belongs_to_collection, CAST(budget AS BIGINT) AS budget, genres, homepage,
         imdb_id, original_language, original_title, overview, CAST(popularity AS DOUBLE) AS popularity,
         poster_path, production_companies, production_countries,
         CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
         TRY_CAST(revenue AS DOUBLE) AS revenue, TRY_CAST(runtime AS DOUBLE) AS runtime,
         spoken_languages, status, tagline, title, coalesce(video = 'True', false) AS video,
         TRY_CAST(vote_average AS DOUBLE) AS vote_average, TRY_CAST(vote_count AS BIGINT) AS vote_count
  FROM catalog_raw WHERE adult = 'False'
),
counts AS (SELECT count(*) AS n, count(COLUMNS(*)) FROM clean)
SELECT column_name, n - non_nulls AS nulls, non_nulls
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE non_nulls)
