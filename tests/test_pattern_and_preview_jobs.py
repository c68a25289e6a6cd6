"""Pattern coverage and review lists, the wide record table, file-order previews and the movies load.

Each job is checked against a plain-Python model over the whole test table.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from reelsift.queries import catalog, infobox, movies
from tests import brute

# The plain forms reviewed for box office texts, stated independently of the library.
PLAIN_WORD = r"\$\d+\.?\d*\s*[mb]illion"
PLAIN_GROUPED = r"\$\d{1,3}(?:,\d{3})+"


def _rows(data_dir):
    t = pq.read_table(f"{data_dir}/infobox_raw.parquet").to_pylist()
    return [(r["ordinal"], r["source_file"], r["record"]) for r in t]


def _texts(data_dir, key):
    return [(o, t) for o, t, _ in brute.field_rows(_rows(data_dir), key, lambda t: None)]


def _found(pattern, text):
    return re.search(pattern, text, flags=re.IGNORECASE) is not None


def _collapse(text):
    return re.sub(r"\$.*[-—–](?![a-z])", "$", text)


def _coverage(texts, patterns, either, neither):
    hits = [{name: _found(p, t) for name, p in patterns.items()} for t in texts]
    want = {name: sum(h[name] for h in hits) for name in patterns}
    if either:
        want[either] = sum(any(h.values()) for h in hits)
    want[neither] = sum(not any(h.values()) for h in hits)
    want["all"] = len(texts)
    return want


def _got(df):
    return {r.pattern: r.texts for r in df.collect()}


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_box_office_coverage_and_unmatched(spark, data_dir):
    texts = _texts(data_dir, "Box office")
    pats = {"word": PLAIN_WORD, "grouped": PLAIN_GROUPED}
    assert _got(infobox.box_office_pattern_coverage(spark, data_dir)) == _coverage(
        [t for _, t in texts], pats, "either", "neither")
    got = sorted(tuple(r) for r in infobox.box_office_unmatched(spark, data_dir).collect())
    assert got == sorted((o, t) for o, t in texts if not any(_found(p, t) for p in pats.values()))


def test_budget_coverage_and_unmatched(spark, data_dir):
    texts = [(o, _collapse(t)) for o, t in _texts(data_dir, "Budget")]
    pats = {"word": brute.WORD, "grouped": brute.GROUPED}
    assert _got(infobox.budget_pattern_coverage(spark, data_dir)) == _coverage(
        [t for _, t in texts], pats, "either", "neither")
    got = sorted(tuple(r) for r in infobox.budget_unmatched(spark, data_dir).collect())
    want = sorted((o, re.sub(r"\[\d+\]\s*", "", t)) for o, t in texts
                  if not any(_found(p, t) for p in pats.values()))
    assert got == want


def test_release_date_coverage_and_unmatched(spark, data_dir):
    texts = _texts(data_dir, "Release date")
    pats = {f"form_{i + 1}": p for i, p in enumerate(brute.FORMS)}
    assert _got(infobox.release_date_pattern_coverage(spark, data_dir)) == _coverage(
        [t for _, t in texts], pats, None, "none")
    got = sorted(tuple(r) for r in infobox.release_date_unmatched(spark, data_dir).collect())
    assert got == sorted((o, t) for o, t in texts if not any(_found(p, t) for p in pats.values()))


def test_running_time_coverage_and_unmatched(spark, data_dir):
    texts = _texts(data_dir, "Running time")
    plain = [t for _, t in texts if _found(r"^\d*\s*minutes$", t)]
    starts = [(o, t) for o, t in texts if re.match(r"\d*\s*m", t, flags=re.IGNORECASE)]
    want = {"plain_minutes": len(plain), "starts_with_m": len(starts),
            "other": len(texts) - len(starts), "all": len(texts)}
    assert _got(infobox.running_time_pattern_coverage(spark, data_dir)) == want
    got = sorted(tuple(r) for r in infobox.running_time_unmatched(spark, data_dir).collect())
    assert got == sorted(set(texts) - set(starts))


def test_wide_table_has_one_column_per_key(spark, data_dir):
    records = {o: d for o, _, text in _rows(data_dir) if (d := brute.parse(text)) is not None}
    keys = Counter(k for d in records.values() for k in d)
    folded = Counter(k.lower() for k in keys)
    plain_keys = [k for k in keys if folded[k.lower()] == 1]
    df = infobox.infobox_wide_table(spark, data_dir)
    assert set(plain_keys) <= set(df.columns)
    assert len(df.columns) == 1 + len(keys)
    rows = {r["ordinal"]: r.asDict() for r in df.collect()}
    assert set(rows) == set(records)
    for o, d in records.items():
        for k in plain_keys:
            cell, v = rows[o][k], d.get(k)
            if v is None:
                assert cell is None, (o, k)
            elif isinstance(v, str):
                assert cell == v, (o, k)
            else:
                assert json.loads(cell) == v, (o, k)


def test_catalog_first_rows_follow_file_order(spark, sf001):
    want = pq.read_table(f"{sf001}/catalog_raw.parquet").slice(0, 5).to_pylist()
    got = [r.asDict() for r in catalog.catalog_first_rows(spark, sf001).collect()]
    assert got == want
