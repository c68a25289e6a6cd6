"""Previews over empty files, fair samples, and record keys that clash with other columns."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from reelsift.operators.records import parse_records, records_to_table
from reelsift.operators.rows import first_rows_in_file_order, sample_rows
from reelsift.plans.infobox import sparse_key_records
from reelsift.queries import movies
from reelsift.sources.schemas import INFOBOX_SCHEMA


def test_first_rows_skip_empty_files(spark, scratch_dir):
    for i in range(9):
        pq.write_table(pa.table({"x": pa.array([i, 10 * i] if i > 6 else [], pa.int64())}), os.path.join(scratch_dir, f"{i}.parquet"))
    got = first_rows_in_file_order(spark.read.parquet(scratch_dir), 3).collect()
    assert [r.x for r in got] == [7, 70, 8]
    assert first_rows_in_file_order(spark.read.parquet(os.path.join(scratch_dir, "0.parquet")), 3).count() == 0


def test_equal_rows_are_sampled_as_often_as_others(spark):
    rows = spark.createDataFrame([("same", None)] * 100 + [(str(i), i) for i in range(100)], "a string, b int").coalesce(1).cache()
    drawn = Counter()
    for seed in range(40):
        got = sample_rows(rows, 10, seed).collect()
        assert len(got) == 10 and len({r.a for r in got if r.a != "same"}) == sum(r.a != "same" for r in got)
        drawn.update(r.a == "same" for r in got)
    assert 140 < drawn[True] < 260  # 200 expected of 400, six standard deviations
    assert sample_rows(rows, 500, 1).count() == 200
    assert sample_rows(rows.limit(0), 5, 1).count() == 0


def test_record_keys_equal_to_other_columns(spark):
    """Made-up records that hold keys named like columns the jobs add."""
    record = '{"Director": "A", "imdb_link": "tt0000001", "ordinal": 5, "alt_titles": "x", "Hangul": "y"}'
    raw = spark.createDataFrame([(1, "f", record)], INFOBOX_SCHEMA)
    wide = records_to_table(parse_records(raw), keep=["ordinal"]).first()
    assert wide["ordinal"] == 1 and wide["ordinal (2)"] == "5"
    assert "alt_titles" in sparse_key_records(raw).select("rec").selectExpr("map_keys(rec) k").first().k


def test_missing_scraped_dates(spark, sf0001):
    joined = movies.wiki_catalog_join(spark, sf0001).collect()
    got = movies.missing_scraped_dates(spark, sf0001)
    assert Counter(map(tuple, got.collect())) == Counter(
        tuple(r[c] for c in got.columns) for r in joined if r.release_date_wiki is None)
