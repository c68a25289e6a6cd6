"""Profiles, samples and sketches: exact checks against brute force, error bounds for estimates."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelsift.operators.profiling import constant_columns, describe_numeric, exact_quantiles, histogram, value_counts
from reelsift.operators.rows import sample_rows
from reelsift.queries import catalog, infobox, ratings


@pytest.fixture(scope="module")
def rating_rows(sf001):
    return pq.read_table(f"{sf001}/ratings.parquet").to_pylist()


def test_approx_distinct_users_within_bound(spark, sf001, rating_rows):
    exact = len({r["userId"] for r in rating_rows if r["userId"] is not None})
    est = ratings.approx_distinct_users(spark, sf001).first().users_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_approx_raters_per_film_within_bound(spark, sf001, rating_rows):
    users = collections.defaultdict(set)
    for r in rating_rows:
        if r["movieId"] is not None:
            users[r["movieId"]].add(r["userId"])
    got = {r.movieId: r.raters_estimate for r in ratings.approx_raters_per_film(spark, sf001).collect()}
    assert set(got) == set(users)
    for m, us in users.items():
        exact = len(us - {None})
        assert abs(got[m] - exact) <= 0.15 * exact, m


def test_approx_quantiles_rank_error(spark, sf001, rating_rows):
    vals = sorted(r["rating"] for r in rating_rows if r["rating"] is not None)
    n = len(vals)
    got = {r.q: r.value for r in ratings.approx_rating_quantiles(spark, sf001).collect()}
    assert set(got) == {0.25, 0.5, 0.75}
    for q, v in got.items():
        assert v in vals
        assert sum(x <= v for x in vals) >= (q - 0.01) * n
        assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_heavy_hitters_bounds(spark, sf001, rating_rows):
    kept = [r["movieId"] for r in rating_rows if r["movieId"] is not None and r["rating"] is not None]
    n = len(kept)
    freq = collections.Counter(kept)
    got = {r.movieId: r.share_estimate for r in ratings.approx_ratings_per_film_top(spark, sf001).collect()}
    for m, f in freq.items():
        if f >= 0.01 * n:
            assert m in got
        if f < 0.005 * n:
            assert m not in got
    for m, s in got.items():
        assert abs(s - freq[m] / n) <= 0.001


def test_histogram_bins(spark):
    df = spark.createDataFrame([(x,) for x in [0.5, 1.0, 1.0, 2.75, 5.0, None]], "r double")
    got = [(r.bin, r.rows) for r in histogram(spark, df, "r", 10).orderBy("bin").collect()]
    vals, lo, hi = [0.5, 1.0, 1.0, 2.75, 5.0], 0.5, 5.0
    w = (hi - lo) / 10
    want = [(b, sum(1 for v in vals if lo + (b - 1) * w <= v < lo + b * w or (b == 10 and v == hi)))
            for b in range(1, 11)]
    assert got == want and sum(n for _, n in got) == 5
    one = spark.createDataFrame([(3.0,)], "r double")
    b = histogram(spark, one, "r", 10).orderBy("bin").collect()
    assert (b[0].lower, b[-1].upper, sum(r.rows for r in b)) == (2.5, 3.5, 1)
    assert histogram(spark, spark.createDataFrame([(None,)], "r double"), "r", 10).count() == 0


def test_sample_is_repeatable_and_split_independent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/catalog_raw.parquet")
    a = sorted(map(tuple, sample_rows(raw, 5, 7).collect()), key=repr)
    b = sorted(map(tuple, sample_rows(raw.repartition(5), 5, 7).collect()), key=repr)
    assert a == b and len(a) == 5
    assert catalog.catalog_sample_rows(spark, sf001).count() == 5
    all_rows = {tuple(r) for r in raw.collect()}
    assert set(a) <= all_rows


def test_value_counts_and_constants(spark):
    df = spark.createDataFrame([("a", None, [1]), ("a", None, [1]), ("b", None, [1]), (None, None, [1])],
                               "x string, y string, z array<int>")
    assert [tuple(r) for r in value_counts(df, "x").collect()] == [("a", 2), ("b", 1)]
    assert {r.column_name for r in constant_columns(df).collect()} == {"y", "z"}
    assert constant_columns(df.limit(0)).count() == 0


def test_first_rows_in_file_order(spark, sf001):
    want = pq.read_table(f"{sf001}/ratings.parquet").slice(0, 5).to_pylist()
    got = [r.asDict() for r in ratings.ratings_first_rows(spark, sf001).collect()]
    assert got == want


def _interpolated(values, p):
    xs = sorted(values)
    pos = (len(xs) - 1) * p
    lo, hi = int(pos // 1), -int(-pos // 1)
    return xs[lo] if lo == hi else (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


def test_exact_quantiles_match_sorting(spark):
    # Many distinct values, repeated values, negatives and nulls, spread over several ranges.
    values = [((i * 7919) % 1009) - 300.5 for i in range(3000)] + [42.0] * 500 + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs)
    want = [_interpolated([v for v in values if v is not None], p) for p in probs]
    assert got == pytest.approx(want, rel=1e-12, abs=1e-12)
    assert exact_quantiles(spark.createDataFrame([(1.5,)], "x double"), "x", [0.25, 0.5]) == [1.5, 1.5]
    assert exact_quantiles(spark.createDataFrame([(None,)], "x double"), "x", [0.5]) == [None]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_describe_agrees_with_built_in_aggregates(spark, request, folder):
    r = ratings._ratings(spark, request.getfixturevalue(folder))
    got = describe_numeric(r, "rating").collect()[0]
    x = F.col("rating")
    want = r.agg(F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), *(F.percentile(x, p) for p in (0.25, 0.5, 0.75)), F.max(x)).first()
    assert tuple(got) == pytest.approx(tuple(want), rel=1e-12)


def test_describe_few_or_many_values(spark):
    assert tuple(describe_numeric(spark.createDataFrame([(None,)], "x double"), "x").first()) == (0, *[None] * 7)
    assert tuple(describe_numeric(spark.createDataFrame([(3,)], "x int"), "x").first()) == (1, 3.0, None, 3, 3.0, 3.0, 3.0, 3)
    many = describe_numeric(spark.range(100_001).withColumnRenamed("id", "x"), "x").first()
    assert (many["count"], many["mean"], many["p25"], many["p50"], many["p75"], many["max"]) == (100_001, 50_000, 25_000, 50_000, 75_000, 100_000)


def test_films_are_deduplicated_without_moving_their_records(spark, sf001):
    plan = infobox.infobox_dedupe_first(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "min_by" not in plan and "min(ordinal" in plan
