"""Reconciliation jobs checked with DuckDB over the (separately verified) clean tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from reelsift.queries import infobox, catalog, movies, ratings
from tests.oracle_check import normalize

JOIN = """
SELECT i.imdb_id, i.ordinal, c.id AS kaggle_id, i.title AS title_wiki, c.title AS title_kaggle,
       i.budget AS budget_wiki, c.budget AS budget_kaggle, i.release_date AS release_date_wiki,
       c.release_date AS release_date_kaggle, i.running_time, c.runtime, i.box_office, c.revenue,
       i.url, i.imdb_link, i.language, i.country, i.distributor, i.producers, i.director, i.starring,
       i.cinematography, i.editors, i.writers, i.composers, i.based_on,
       c.original_title, c.tagline, c.belongs_to_collection, c.popularity, c.vote_average, c.vote_count,
       c.genres, c.original_language, c.overview, c.spoken_languages, c.production_companies,
       c.production_countries
FROM ib i JOIN cat c ON i.imdb_id = c.imdb_id
"""
KEPT = f"""SELECT * FROM ({JOIN}) j
WHERE NOT coalesce(release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01', false)"""
MOVIES = f"""
SELECT imdb_id, kaggle_id, title_kaggle AS title, original_title, tagline, belongs_to_collection,
       url AS wikipedia_url, imdb_link,
       CASE WHEN runtime = 0 THEN running_time ELSE runtime END AS runtime,
       CASE WHEN budget_kaggle = 0 THEN budget_wiki ELSE CAST(budget_kaggle AS DOUBLE) END AS budget,
       CASE WHEN revenue = 0 THEN box_office ELSE revenue END AS revenue,
       release_date_kaggle AS release_date, popularity, vote_average, vote_count, genres, original_language,
       overview, spoken_languages, country, production_companies, production_countries, distributor,
       producers, director, starring, cinematography, editors, writers, composers, based_on
FROM ({KEPT}) k
"""
SIDE = "imdb_id, ordinal, kaggle_id, title_wiki, title_kaggle"
SQL = {
    "wiki_catalog_join": f"""SELECT imdb_id, ordinal, kaggle_id, title_wiki, title_kaggle, budget_wiki, budget_kaggle,
        release_date_wiki, release_date_kaggle, running_time, runtime, box_office, revenue FROM ({JOIN}) j""",
    "reconcile_movies": MOVIES,
    "title_mismatches": f"SELECT {SIDE} FROM ({JOIN}) j WHERE coalesce(title_wiki <> title_kaggle, true)",
    "missing_catalog_titles": f"SELECT {SIDE} FROM ({JOIN}) j WHERE title_kaggle IS NULL OR title_kaggle = ''",
    "release_date_conflicts": f"""SELECT imdb_id, ordinal, kaggle_id, release_date_wiki, release_date_kaggle
        FROM ({JOIN}) j WHERE release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01'""",
    "runtime_agreement": f"""SELECT coalesce(running_time, 0), coalesce(runtime, 0), count(*) FROM ({JOIN}) j
        GROUP BY 1, 2""",
    "budget_agreement": f"""SELECT coalesce(budget_wiki, 0), CAST(coalesce(budget_kaggle, 0) AS DOUBLE), count(*)
        FROM ({JOIN}) j GROUP BY 1, 2""",
    "revenue_agreement": f"""SELECT coalesce(box_office, 0), coalesce(revenue, 0), count(*) FROM ({JOIN}) j
        GROUP BY 1, 2""",
    "revenue_agreement_below_billion": f"""SELECT box_office, coalesce(revenue, 0), count(*) FROM ({JOIN}) j
        WHERE box_office < 1000000000 GROUP BY 1, 2""",
    "release_date_agreement": f"""SELECT release_date_wiki, release_date_kaggle, count(*) FROM ({JOIN}) j
        GROUP BY 1, 2""",
    "language_value_counts": f"SELECT language, count(*) FROM ({KEPT}) k GROUP BY 1",
    "original_language_counts": f"SELECT original_language, count(*) FROM ({MOVIES}) m GROUP BY 1",
    "source_match_counts": """SELECT (SELECT count(*) FROM ib),
        (SELECT count(*) FROM ib WHERE imdb_id IN (SELECT imdb_id FROM cat WHERE imdb_id IS NOT NULL)),
        (SELECT count(*) FROM ib WHERE imdb_id IS NULL OR imdb_id NOT IN
            (SELECT imdb_id FROM cat WHERE imdb_id IS NOT NULL)),
        (SELECT count(*) FROM cat WHERE imdb_id IS NULL OR imdb_id NOT IN
            (SELECT imdb_id FROM ib WHERE imdb_id IS NOT NULL))""",
    "unrated_films": f"""SELECT imdb_id, kaggle_id, title FROM ({MOVIES}) m WHERE kaggle_id NOT IN
        (SELECT "movieId" FROM ratings WHERE rating IS NOT NULL AND "userId" IS NOT NULL
         AND "movieId" IS NOT NULL)""",
}


@pytest.fixture(scope="module")
def clean_tables(spark, sf001):
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "movies-test-tables")
    infobox.clean_infoboxes(spark, sf001).write.mode("overwrite").parquet(f"{folder}/ib")
    catalog.clean_catalog(spark, sf001).write.mode("overwrite").parquet(f"{folder}/cat")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ib AS SELECT * FROM read_parquet('{folder}/ib/*.parquet')")
    con.execute(f"CREATE VIEW cat AS SELECT * FROM read_parquet('{folder}/cat/*.parquet')")
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{sf001}/ratings.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_duckdb(spark, sf001, clean_tables, name):
    got = normalize(tuple(r) for r in getattr(movies, name)(spark, sf001).collect())
    want = normalize(clean_tables.execute(SQL[name]).fetchall())
    assert got == want


def test_movies_null_profile_and_constants(spark, sf001, clean_tables):
    cols = movies.reconcile_movies(spark, sf001).columns
    counts = clean_tables.execute(
        f"SELECT count(*), {', '.join(f'count({c})' for c in cols)} FROM ({MOVIES}) m").fetchone()
    want = {(c, counts[0] - counts[i + 1], counts[i + 1]) for i, c in enumerate(cols)}
    assert {tuple(r) for r in movies.movies_null_profile(spark, sf001).collect()} == want
    constant = set()
    for c in cols:
        n_values = clean_tables.execute(f"SELECT count(*) FROM (SELECT DISTINCT {c} FROM ({MOVIES}) m)").fetchone()[0]
        if n_values == 1:
            constant.add(c)
    assert {r.column_name for r in movies.movies_constant_columns(spark, sf001).collect()} == constant


def test_movies_with_ratings_counts(spark, sf001, clean_tables):
    mwr = movies.movies_with_ratings(spark, sf001)
    rating_cols = [c for c in mwr.columns if c.startswith("rating_")]
    values = [r.rating for r in ratings.rating_scale_values(spark, sf001).collect()]
    assert sorted(rating_cols) == sorted(f"rating_{v}" for v in values)
    got = {(r.kaggle_id, c, r[c]) for r in mwr.collect() for c in rating_cols}
    counts = dict(((m, f"rating_{v}"), n) for m, v, n in clean_tables.execute(
        'SELECT "movieId", rating, count("userId") FROM ratings WHERE "movieId" IS NOT NULL '
        'AND rating IS NOT NULL GROUP BY 1, 2').fetchall())
    assert got == {(k, c, counts.get((k, c), 0)) for k, c, _ in got}
    assert mwr.count() == movies.reconcile_movies(spark, sf001).count()
