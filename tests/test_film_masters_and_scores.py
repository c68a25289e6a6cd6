"""Film identities, similarities, fair scores, revenue estimates, changes and charts, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelsift.operators.components import connected_components
from reelsift.plans import change_history as changes
from reelsift.plans import fair_scores
from reelsift.plans.fair_scores import fair_film_scores
from reelsift.plans.revenue import estimate_missing_revenue
from reelsift.queries import infobox, movies
from tests import brute

RATINGS = "userId long, movieId long, rating double"


@pytest.fixture(scope="module")
def rated():
    """Made-up ratings with a film that nearly all users rated, a lone pair, and values that count nowhere."""
    rng = random.Random(5)
    rows = [(u, f, rng.randrange(1, 11) / 2) for u in range(80) for f in range(30) if rng.random() < (0.9 if f == 3 else 0.15)]
    return [*rows, (500, 10**12, 4.0), (501, 10**12 + 1, 2.5), (502, 7, float("nan")), (503, 8, float("inf")), (504, 9, None)]


def test_fair_scores_solve_the_least_squares(spark, rated):
    rows = [r for r in rated if r[2] is not None and math.isfinite(r[2])]
    users, films = (sorted({r[i] for r in rows}) for i in (0, 1))
    mean = np.mean([r[2] for r in rows])
    design = np.zeros((len(rows), len(users) + len(films)))
    for i, (u, f, _) in enumerate(rows):
        design[i, users.index(u)] = design[i, len(users) + films.index(f)] = 1
    solved = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ ([r[2] - mean for r in rows]))
    got = {r.movieId: r for r in fair_film_scores(spark.createDataFrame(rated, RATINGS)).collect()}
    assert sorted(got) == films
    for f, quality in zip(films, solved[len(users):], strict=True):
        own = [r[2] for r in rows if r[1] == f]
        assert (got[f].ratings, got[f].mean_rating) == (len(own), pytest.approx(np.mean(own)))
        assert got[f].score == pytest.approx(mean + quality, abs=1e-4)


def test_fair_scores_pass_on_films_of_rater_groups(spark, rated, monkeypatch):
    """What each round passes on has a row for each film of each group of raters, not for each rating."""
    tables = {}

    def recorded(df, purpose, written=fair_scores.written):
        tables[purpose] = written(df, purpose)
        return tables[purpose]

    whole = {r.movieId: r.score for r in fair_film_scores(spark.createDataFrame(rated, RATINGS)).collect()}
    monkeypatch.setattr(fair_scores, "GROUP_RATINGS", 150)
    monkeypatch.setattr(fair_scores, "written", recorded)
    parts = {r.movieId: r.score for r in fair_film_scores(spark.createDataFrame(rated, RATINGS)).collect()}
    assert parts == pytest.approx(whole, abs=1e-4)
    assert 1 < tables["rater-groups"].count() and tables["films-of-groups"].count() < tables["usable-ratings"].count() / 2


def _roots(edges):
    up = {}
    def root(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x
    for a, b in edges:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {x: root(x) for x in up}


def test_components_of_paths_stars_and_chance_edges(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1100), 100)
    edges = [*zip(path, path[1:]), *((5000, i) for i in range(5001, 5200)), *((rng.randrange(200), rng.randrange(200)) for _ in range(150))]
    edges = [(a, b) for a, b in edges if a != b]
    odd = [(7000, 7000), (None, 3), (3, None), edges[0], edges[0][::-1]]
    got = connected_components(spark.createDataFrame([*edges, *odd], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == _roots(edges) and len(got) == len(_roots(edges))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_film_identities(spark, sf001):
    edges, entries = [], []
    for r in pq.read_table(f"{sf001}/infobox_raw.parquet").to_pylist():
        record = brute.parse(r["record"])
        if record is not None and brute.is_film(record):
            entries.append(("scrape", r["ordinal"]))
            edges.append((entries[-1], ("~id", brute.imdb_id(record))) if brute.imdb_id(record) else (entries[-1], entries[-1]))
    for r in pq.read_table(f"{sf001}/catalog_raw.parquet").to_pylist():
        if r["adult"] == "False":
            entries.append(("catalog", int(r["id"])))
            edges.append((entries[-1], ("~id", r["imdb_id"])) if (r["imdb_id"] or "").strip() else (entries[-1], entries[-1]))
    links = defaultdict(set)
    for r in movies.link_films_by_title(spark, sf001).collect():
        links[r.ordinal].add(r.kaggle_id)
    edges += [(("scrape", o), ("catalog", ids.pop())) for o, ids in links.items() if len(ids) == 1]
    roots = _roots(edges)  # "catalog" comes before "scrape", so the smallest entry names the film
    got = movies.film_identities(spark, sf001).collect()
    assert {(r.source, r.source_id): r.film_key for r in got} == {e: "{}:{}".format(*roots[e]) for e in entries}
    assert len(got) == len(set(entries)) and links


def test_revenue_estimates_follow_the_budget(spark):
    """Made-up films that earn three times their budget, some of unknown revenue, runtime or date."""
    rng = random.Random(4)
    rows = []
    for i in range(700):
        budget = 10 ** rng.uniform(5, 8)
        rows.append((i, 0.0 if i % 7 == 0 else 3 * budget * rng.uniform(0.9, 1.1), budget, rng.choice([None, 0.0, 95.0]), rng.uniform(0, 30), i, 6.5,
                     rng.choice([None, dt.date(1999, 1, 1)])))
    rows += [(7, None, *rows[7][2:]), (9000, None, None, None, None, None, None, None), (9001, float("nan"), 1e300, -1.0, float("inf"), 0, 0.0, None)]
    schema = "kaggle_id long, revenue double, budget double, runtime double, popularity double, vote_count long, vote_average double, release_date date"
    films = spark.createDataFrame(rows, schema)
    found, errors = estimate_missing_revenue(films)
    got = {r.kaggle_id: r.estimated_revenue for r in found.collect()}
    assert set(got) == {*range(0, 700, 7), 9000, 9001} and found.count() == len(got)
    assert errors["model"] < 0.2 * errors["mean"] and all(0 < x < math.inf for x in got.values())
    assert np.median([abs(got[i] / rows[i][2] - 3) for i in range(0, 700, 7)]) < 0.3
    unknown, errors = estimate_missing_revenue(films.withColumn("revenue", F.lit(0.0)))
    assert errors == {} and {r.estimated_revenue for r in unknown.collect()} == {None}


def _values(record):
    return {key: brute.text_list(value) for key, value in brute.merged(record).items()}


def test_change_history(spark, sf001):
    last, want = {}, {}
    for r in sorted(pq.read_table(f"{sf001}/infobox_raw.parquet").to_pylist(), key=lambda r: r["ordinal"]):
        record = brute.parse(r["record"])
        film = brute.imdb_id(record) if record is not None and brute.is_film(record) else None
        if film:
            new, old = _values(record), last.get(film)
            for key in new.keys() | old.keys() if old is not None else ():
                if new.get(key) != old.get(key):
                    want[r["ordinal"], key] = (film, old.get(key), new.get(key))
            last[film] = new
    got = infobox.infobox_change_history(spark, sf001).collect()
    assert {(r.ordinal, r.key): (r.imdb_id, r.old_value, r.new_value) for r in got} == want != {}
    assert len(got) == len(want)


def test_changes_compare_numbers_by_value(spark):
    """Made-up records of one film, each compared with the one before."""
    film = '{"Director": "A", "imdb_link": "tt0000001", %s}'
    texts = ['"year": 1990, "a": [1, "x"], "b": 0.5', '"year": 1990.0, "a": [1.0, "x"], "b": 5e-1', '"year": 1991, "a": [1, "X"], "b": null', '"year": 1991', '"year": "1991", "b": []']
    raw = spark.createDataFrame([(i, "f", film % t) for i, t in enumerate(texts)], "ordinal long, source_file string, record string")
    got = {(r.ordinal, r.key): (r.old_value, r.new_value) for r in changes.change_history(raw).collect()}
    assert set(got) == {(2, "year"), (2, "a"), (2, "b"), (3, "a"), (4, "b")}
    assert got[3, "a"] == (["1", "X"], None) and got[4, "b"] == (None, [])


def test_previous_records_across_stretches(spark):
    rng = random.Random(8)
    rows = [(rng.choice("abbb"), i) for i in rng.sample(range(1000), 300)]
    want, last = {}, {}
    for film, i in sorted(rows, key=lambda r: r[1]):
        if film in last:
            want[i] = last[film]
        last[film] = i
    got = changes.previous_records(spark.createDataFrame(rows, "imdb_id string, ordinal long"), stretch=16).collect()
    assert dict(map(tuple, got)) == want
