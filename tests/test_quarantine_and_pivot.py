"""The quarantine report and the standalone rating pivot, against plain-Python models."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelsift.plans import infobox as ib
from reelsift.queries import infobox, ratings


def _reason(text):
    try:
        v = json.loads(text)
    except ValueError:
        return "not_json"
    if isinstance(v, dict):
        return None
    return "array" if isinstance(v, list) else "scalar"


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quarantine_report_matches_json_module(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/infobox_raw.parquet").to_pylist()
    want = sorted((r["ordinal"], r["source_file"], _reason(r["record"]), r["record"])
                  for r in rows if _reason(r["record"]) is not None)
    got = sorted(tuple(r) for r in infobox.quarantine_report(spark, data_dir).collect())
    assert got == want


def test_quarantine_reasons_on_built_rows(spark):
    # Made-up scraped rows: one valid object, then one of each kind of bad row.
    texts = ['{"a": 1}', '{"a": ', '[1, 2]', '"text"', "5", "null", "true", "{}"]
    df = spark.createDataFrame([(i, "f.json", t) for i, t in enumerate(texts)],
                               "ordinal bigint, source_file string, record string")
    got = {r.ordinal: r.reason for r in ib.quarantine_reasons(df).collect()}
    assert got == {1: "not_json", 2: "array", 3: "scalar", 4: "scalar", 5: "scalar", 6: "scalar"}


def test_rating_counts_pivot_matches_counting(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/ratings.parquet").to_pylist()
    counts = Counter((r["movieId"], r["rating"]) for r in rows
                     if r["movieId"] is not None and r["rating"] is not None and r["userId"] is not None)
    groups = {(r["movieId"], r["rating"]) for r in rows if r["movieId"] is not None and r["rating"] is not None}
    values = sorted({v for _, v in groups})
    films = {m for m, _ in groups}
    df = ratings.rating_counts_pivot(spark, data_dir)
    assert df.columns == ["movieId"] + [f"rating_{v}" for v in values]
    got = {r["movieId"]: [r[f"rating_{v}"] for v in values] for r in df.collect()}
    assert set(got) == films
    for m in films:
        assert got[m] == [counts.get((m, v), 0) for v in values], m
