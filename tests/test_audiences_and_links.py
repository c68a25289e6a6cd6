"""Genres, people, title links and the agreement grid, compared with plain Python over the same rows."""

from __future__ import annotations

import ast
import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelsift.operators.profiling import agreement_grid
from reelsift.plans.audiences import ROLES, genre_names
from reelsift.plans.catalog import clean_catalog
from reelsift.plans.title_links import link_by_title
from reelsift.queries import movies, ratings
from reelsift.sources.schemas import CATALOG_SCHEMA
from tests import brute


def _latest(folder):
    best = {}
    for r in pq.read_table(f"{folder}/ratings.parquet").to_pylist():
        if None not in (r["userId"], r["movieId"], r["rating"]):
            key, value = (r["userId"], r["movieId"]), (r["timestamp"] is not None, r["timestamp"] or 0, r["rating"])
            best[key] = max(best.get(key, value), value)
    return [(film, score, time if known else None) for (_, film), (known, time, score) in best.items()]


def test_genre_names_come_from_lists_only(spark):
    """Made-up list literals, some of them broken."""
    texts = ["[{'id': 18, 'name': 'Drama'}, {'id': 1, 'name': \"Children's\"}]", "[]", None, "", "Drama", "[{'id': 18, 'name': 'Drama'}",
             "[{'id': 18}]", "[{'id': 3, 'name': 'a, {b} [c]'}]", "[{'id': 3, 'name': 'it\\'s'}]", " [ { 'id' : 3 , 'name' : '日本' } ] ",
             "[{'id': 1, 'name': 'x'} {'id': 2, 'name': 'y'}]", "[" + ", ".join(f"{{'id': {i}, 'name': 'n{i}'}}" for i in range(500)) + "]"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", genre_names(F.col("t")).alias("n")).collect()
    want = []
    for text in texts:
        try:
            want.append([item["name"] for item in ast.literal_eval((text or "").strip())])
        except (SyntaxError, ValueError, TypeError, KeyError):
            want.append([])
    assert [r.n for r in sorted(got, key=lambda r: r.i)] == want


def test_genre_ratings_by_year(spark, sf0001):
    genres = defaultdict(set)
    for r in pq.read_table(f"{sf0001}/catalog_raw.parquet").to_pylist():
        if r["adult"] == "False":
            genres[int(r["id"])] |= {g["name"] for g in ast.literal_eval(r["genres"] or "[]")}
    want = defaultdict(list)
    for film, score, time in _latest(sf0001):
        for genre in genres[film] if time is not None else ():
            want[genre, dt.datetime.fromtimestamp(time, dt.timezone.utc).year].append((film, score))
    got = {(r.genre, r.year): (r.films, r.ratings, r.mean_rating) for r in ratings.genre_ratings_by_year(spark, sf0001).collect()}
    assert got == {k: (len({f for f, _ in v}), len(v), pytest.approx(sum(s for _, s in v) / len(v))) for k, v in want.items()} != {}


def test_people_ratings(spark, sf0001):
    scores = defaultdict(list)
    for film, score, _ in _latest(sf0001):
        scores[film].append(score)
    films = defaultdict(set)
    for r in movies.reconcile_movies(spark, sf0001).collect():
        for role in ROLES:
            for person in r[role] or ():
                films[role, person].add(r.kaggle_id)
    got = {(r.role, r.person): (r.films, r.ratings, r.mean_rating) for r in movies.people_ratings(spark, sf0001).collect()}
    assert len(got) == len(films) > 0
    for key, own in films.items():
        all_scores = [s for film in own for s in scores[film]]
        assert got[key] == (len(own), len(all_scores), pytest.approx(sum(all_scores) / len(all_scores)) if all_scores else None)


def test_production_companies_stand_side_by_side(spark, sf0001):
    pairs = movies.production_companies_compared(spark, sf0001).collect()
    catalog = {(int(r["id"]), r["production_companies"]) for r in pq.read_table(f"{sf0001}/catalog_raw.parquet").to_pylist() if r["id"].isdigit()}
    records = {r["ordinal"]: r["record"] for r in pq.read_table(f"{sf0001}/infobox_raw.parquet").to_pylist()}
    assert len(pairs) == movies.reconcile_movies(spark, sf0001).count() > 0
    for r in pairs:
        assert (r.kaggle_id, r.production_companies_kaggle) in catalog
        scraped = brute.merged(brute.parse(records[r.ordinal])).get("Production company(s)", brute.ABSENT)
        assert r.production_companies_wiki == brute.text_list(scraped)


def _catalog(spark, rows):
    full = [{"adult": "False", "budget": "0", "popularity": "1", **r} for r in rows]
    return clean_catalog(spark.createDataFrame([tuple(r.get(c) for c in CATALOG_SCHEMA.names) for r in full], CATALOG_SCHEMA))


def test_titles_link_across_spellings(spark):
    """Made-up films; each title stands for one way to differ."""
    titles = ["The  Film (film)", "the FILM", "(film)", "Été", "Ete", "A (B) (C (D))", None, "No Date", "Known", " "]
    records = [(i, "f", '{"Director": "x", "imdb_link": "none", "Released": "%s", "title": %s}' % (
        "?" if t == "No Date" else "1999", f'"{t}"' if t is not None else "null")) for i, t in enumerate(titles)]
    records.append((50, "f", '{"Director": "x", "imdb_link": "tt0000001", "Released": "1999", "title": "Known"}'))
    raw = spark.createDataFrame(records, "ordinal long, source_file string, record string")
    found = [("1", "The Film", None), ("1", "The Film", None), ("2", " the film ", "tt0000009"), ("3", "été", None), ("4", "a (b)", ""),
             ("5", "No Date", None), ("6", "Known", "tt0000001"), ("7", "", None), ("8", "The Film!", None)]
    catalog = _catalog(spark, [{"id": i, "title": t, "imdb_id": m, "release_date": "1999-05-01"} for i, t, m in found]
                       + [{"id": "9", "title": "The Film", "release_date": "1998-05-01"}])
    got = [tuple(r) for r in link_by_title(raw, catalog).collect()]
    assert sorted(got) == [(0, 1, titles[0], 1999), (0, 2, titles[0], 1999), (1, 1, titles[1], 1999), (1, 2, titles[1], 1999),
                           (3, 3, "Été", 1999), (5, 4, titles[5], 1999)]


def test_title_links_on_the_tables(spark, sf001):
    rows = [tuple(r.values()) for r in pq.read_table(f"{sf001}/infobox_raw.parquet").to_pylist()]
    catalog = [r for r in pq.read_table(f"{sf001}/catalog_raw.parquet").to_pylist() if r["adult"] == "False"]
    firsts = {k: v for k, v in brute.deduped(rows).items() if k}
    known = {r["imdb_id"] for r in catalog}
    scraped = [v for k, v in firsts.items() if k not in known]
    scraped += [(o, d) for o, _, text in rows if (d := brute.parse(text)) and brute.is_film(d) and not brute.imdb_id(d)]
    fold = lambda t: " ".join(t.lower().split())
    want = set()
    for ordinal, d in scraped:
        m = brute.merged(d)
        text, title = m.get("Release date"), m.get("title")
        date = brute.release_date(brute.flat(text)) if text is not None else None
        if date and isinstance(title, str):
            keys = {fold(title), fold(re.sub(r"\s*\([^()]*\)\s*$", "", title))} - {""}
            want |= {(ordinal, int(c["id"]), title, date.year) for c in catalog if c["imdb_id"] not in firsts and c["title"]
                     and fold(c["title"]) in keys and (c["release_date"] or "").startswith(str(date.year))}
    assert {tuple(r) for r in movies.link_films_by_title(spark, sf001).collect()} == want != set()


def test_agreement_grid_counts_every_row(spark):
    """Made-up values on bin borders, an axis of one value, and nulls."""
    rows = [(float(i), 5.0, None if i % 3 == 0 else i) for i in range(11)] + [(0.3, 5.0, 2)]
    df = spark.createDataFrame(rows, "x double, same double, gaps int")
    got = agreement_grid(df, {"a": (F.col("x"), F.col("same")), "b": (F.col("gaps"), F.col("x"))}, bins=5).collect()
    cells = {(r.field, r.a_bin, r.b_bin): (r.a_lower, r.b_lower, r.pairs) for r in got}
    number = lambda v, lo, hi: 0 if v is None else max(k for k in range(1, 6) if v >= lo + (k - 1) * ((hi - lo) / 5))
    want = defaultdict(int)
    for x, same, gaps in rows:
        want["a", number(x, 0, 10), number(same, 4.5, 5.5)] += 1
        want["b", number(gaps, 1, 10), number(x, 0, 10)] += 1
    assert {k: v[2] for k, v in cells.items()} == want
    assert cells["b", 0, 1][:2] == (None, 0.0) and cells["a", 2, 3][:2] == pytest.approx((2.0, 4.9))


def test_source_agreement_grid_sums_to_the_join(spark, sf0001):
    rows = movies.wiki_catalog_join(spark, sf0001)
    below = rows.where("box_office < 1e9").count()
    sums = {r.field: r.n for r in movies.source_agreement_grid(spark, sf0001).groupBy("field").agg(F.sum("pairs").alias("n")).collect()}
    assert sums == dict.fromkeys(("running_time", "budget", "revenue", "release_date"), rows.count()) | {"revenue_below_billion": below}
