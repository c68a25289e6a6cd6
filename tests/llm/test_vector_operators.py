"""Vector operators on small made-up rows, compared with plain numpy versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.llm import neighbour_search
from reelsift.llm.ball_codebooks import Ball, Codebook, ball_tree, compressed_vectors
from reelsift.llm.neighbour_search import nearest_neighbours
from reelsift.llm.vectors import finite_vectors, fixed_point
from reelsift.llm.whitening import whitened_vectors


@pytest.fixture(scope="module")
def vectors():
    """Made-up groups of near vectors, copies among them; ids have gaps."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 10))
    rows = (centres[rng.integers(0, 30, 900)] + rng.normal(size=(900, 10)) * rng.choice([0, 0.01, 0.5], (900, 1))).round(3)
    return {3 * i - 50: row for i, row in enumerate(rows)}


def table(spark, vectors):
    rows = [(i, [float(x) for x in v], "kept") for i, v in vectors.items()]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(4)


def test_only_whole_vectors_of_the_usual_length_take_part(spark):
    odd = [(1, [1.0, -0.5]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0]),
           (7, [1.0]), (8, [0.0, 0.0]), (None, [1.0, 1.0])]
    found = finite_vectors(spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    rows = found.select("vec_id", fixed_point(4, 10).alias("x")).orderBy("vec_id").collect()
    assert [tuple(r) for r in rows] == [(1, [14, 8]), (8, [10, 10])]


@pytest.mark.parametrize("bucket", [4096, 40])
def test_nearest_neighbours_are_found(spark, vectors, monkeypatch, bucket):
    """With one bucket nothing can be missed; with many, few neighbours are."""
    monkeypatch.setattr(neighbour_search, "BUCKET", bucket)
    monkeypatch.setattr(neighbour_search, "UNIT_NUMBERS", 1000)
    found = nearest_neighbours(finite_vectors(table(spark, vectors)), F.col("vec_id") % 4 == 0, k=7).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r["rank"] == len(got[r.query_id])
    missed = 0
    for query in [i for i in vectors if i % 4 == 0]:
        others = [(i, round(float(vectors[query] @ v), 9)) for i, v in vectors.items() if i != query]
        want = sorted(others, key=lambda x: (-x[1], x[0]))[:7]
        assert len(got[query]) == 7 and got[query] == sorted(got[query], key=lambda x: (-x[1], x[0]))
        missed += len(set(want) - set(got[query]))
    assert missed <= (0 if bucket == 4096 else 0.1 * 7 * len(got))


def test_few_candidates_are_all_returned(spark):
    """Made-up far apart vectors: those in buckets nobody expects are found as well."""
    rows = {i: v for i, v in enumerate(np.vstack([np.eye(4), -np.eye(4), np.zeros((1, 4))]))}
    found = nearest_neighbours(finite_vectors(table(spark, rows)), F.lit(True), k=20).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a in range(8) for b in range(8) if a != b}


def test_balls_find_the_nearest_entries():
    rng = np.random.default_rng(1)
    points = np.vstack([rng.integers(-9, 9, (400, 3)), np.full((300, 3), 5)]).astype(float)
    entries = np.vstack([points[::40], [[5, 5, 5], [5, 5, 5]]])
    owner, whole = np.full(len(points), -1), 0
    for ball, entry in Codebook(entries).owners(ball_tree(points), points):
        rows = ball.rows if isinstance(ball, Ball) else ball
        assert (owner[rows] == -1).all()
        owner[rows] = entry
        whole = max(whole, len(rows) if isinstance(ball, Ball) else 0)
    assert (owner == np.square(points[:, None] - entries).sum(axis=2).argmin(axis=1)).all()
    assert whole >= 300  # the copies were never compared one by one


@pytest.mark.parametrize("parts", [2, 3])
def test_codes_match_plain_clustering(spark, vectors, parts):
    rows = finite_vectors(table(spark, vectors), "code").select("vec_id", F.col("code").alias("kind"), fixed_point(50).alias("vector"))
    coded, codebooks = compressed_vectors(rows, parts=parts, entries=20, rounds=3)
    got = {r.vec_id: r for r in coded.collect()}
    values = np.floor(50 * np.array([vectors[i] for i in sorted(vectors)])).astype(int)
    values = np.pad(values, ((0, 0), (0, -10 % parts)))
    codes, error = [], 0
    for part, book in zip(np.split(values, parts, axis=1), codebooks, strict=True):
        entries = part[:20].copy()
        nearest = lambda: np.square(part[:, None] - entries).sum(axis=2).argmin(axis=1)
        for _ in range(3):
            own = nearest()
            for k in set(own.tolist()):
                entries[k] = part[own == k].sum(axis=0) // (own == k).sum()
        assert (entries == book).all()
        codes.append(nearest())
        error = error + np.square(part - entries[codes[-1]]).sum(axis=1)
    for place, i in enumerate(sorted(vectors)):
        assert tuple(got[i]) == (i, "kept", bytes(int(c[place]) for c in codes).hex(), error[place])


def test_whitened_vectors_match_eigenvectors(spark, vectors):
    flat = {i: np.append(v, 2.0) for i, v in vectors.items()}  # the last dimension never differs
    rows = finite_vectors(table(spark, flat)).select("vec_id", fixed_point(64, 1000).alias("vector"))
    got = {(r.vec_id, r.component): r for r in whitened_vectors(rows, components=11).collect()}
    values = {i: np.floor(64 * v).astype(int) + 1000 for i, v in flat.items()}
    distinct = np.unique(list(values.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    scale, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 11 * len(flat) and n < len(flat)
    for k in range(1, 12):
        column = np.array([got[i, k].whitened for i in flat], dtype=float)
        assert got[-50, k].explained == pytest.approx(scale[-k] / scale.sum(), abs=1e-12)
        if k == 11:
            assert np.isnan(column).all()
            continue
        want = np.array([(v - sums / n) @ directions[:, -k] for v in values.values()]) / np.sqrt(scale[-k])
        assert np.allclose(column, want * np.sign(column @ want), atol=1e-8)
    for i, v in values.items():
        assert got[i, 1].n == n and got[i, 1].deviation == int(((n * v - sums) ** 2).sum()) and got[i, 1].identity_error < 1e-9


def test_empty_and_single_rows(spark, vectors):
    for rows, count in (({}, 0), ({5: np.ones(4)}, 1)):
        given = finite_vectors(table(spark, rows))
        whole = given.select("vec_id", fixed_point(1).alias("vector"))
        assert nearest_neighbours(given, F.lit(True)).count() == 0
        assert compressed_vectors(whole)[0].count() == count
        assert [r.whitened for r in whitened_vectors(whole, 1).collect()] == [None] * count
