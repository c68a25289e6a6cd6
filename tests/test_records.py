"""Record operators on small hand-built records, including odd ones (JSON null, clashing keys)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reelsift.functions.json_values import json_value_text
from reelsift.operators.cleaning import dedupe_keep_first, keep_first_with_window
from reelsift.operators.records import (
    explode_record,
    filter_by_keys,
    merge_synonym_keys,
    parse_records,
    records_to_table,
    unique_column_names,
)
from reelsift.plans import film_config as cfg


def _records(spark, recs):
    rows = [(i, "f.json", r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(recs)]
    return parse_records(spark.createDataFrame(rows, "ordinal long, source_file string, record string"))


def test_parse_marks_non_objects_invalid(spark):
    df = _records(spark, [{"a": 1}, "[1, 2]", '{"a": tru', '"text"', '  {"b": null}  ', '{"k": 1, "k": 2}'])
    got = {r.ordinal: (r.valid, r.n) for r in df.select("ordinal", "valid", F.size("rec").alias("n")).collect()}
    assert got == {0: (True, 1), 1: (False, None), 2: (False, None), 3: (False, None), 4: (True, 1), 5: (True, 1)}


def test_presence_is_not_non_null(spark):
    df = _records(spark, [{"Director": None, "imdb_link": "x"}, {"Directed by": "A", "imdb_link": None},
                          {"Director": "A", "imdb_link": "x", "No. of episodes": 3}, {"Director": "A"}])
    kept = filter_by_keys(df, any_of=cfg.DIRECTOR_KEYS, all_of=cfg.REQUIRED_KEYS, none_of=cfg.EXCLUDED_KEYS)
    assert sorted(r.ordinal for r in kept.collect()) == [0, 1]


def _merged_value(df, key):
    return [r.v for r in df.select(F.to_json(F.try_element_at("rec", F.lit(key))).alias("v")).collect()]


def test_synonym_precedence(spark):
    df = _records(spark, [
        {"Screenplay by": "A", "Story by": "B", "Writer(s)": "C"},
        {"Released": "A", "Release Date": "B", "Release date": "C"},
        {"Written by": None, "Writer(s)": "C"},
        {"Writer(s)": "C"},
        {"other": 1},
    ])
    merged = merge_synonym_keys(df, cfg.SYNONYMS)
    assert _merged_value(merged, "Writer(s)") == ['"B"', None, "null", '"C"', None]
    assert _merged_value(merged, "Release date") == [None, '"A"', None, None, None]
    keys = [sorted(r.k) for r in merged.select(F.map_keys("rec").alias("k")).collect()]
    assert keys[1] == ["Release date"]
    assert keys[4] == ["other"]


def test_dedupe_keeps_smallest_ordinal_regardless_of_partitioning(spark):
    rows = [(k, o, f"r{o}") for o, k in enumerate(["a", "b", "a", None, None, "a", "c", "b"])]
    df = spark.createDataFrame(rows, "key string, ordinal long, payload string")
    want = {(r.key, r.ordinal, r.payload) for r in keep_first_with_window(df, ["key"], "ordinal").collect()}
    for parts in (1, 3, 8):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        got = {(r.key, r.ordinal, r.payload) for r in dedupe_keep_first(shuffled, ["key"], "ordinal").collect()}
        assert got == want == {("a", 0, "r0"), ("b", 1, "r1"), (None, 3, "r3"), ("c", 6, "r6")}


def test_hot_key_dedupe_plan_aggregates_before_shuffle(spark):
    df = spark.range(0, 10000).select(F.lit("hot").alias("key"), F.col("id").alias("ordinal"),
                                      F.col("id").cast("string").alias("payload"))
    out = dedupe_keep_first(df, ["key"], "ordinal")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan
    assert [tuple(r) for r in out.collect()] == [("hot", 0, "0")]


def test_records_to_table_separates_case_clashes(spark):
    df = _records(spark, [{"Release Date": "a", "Release date": "b", "n": 5, "l": ["x", "y"], "z": None}])
    wide = records_to_table(df)
    assert wide.columns == ["Release Date", "Release date (2)", "l", "n", "z"]
    assert tuple(wide.first()) == ("a", "b", '["x","y"]', "5", None)


def test_explode_record_value_text(spark):
    df = _records(spark, [{"s": " x ", "a": ["p", "q"], "n": 12, "b": True, "z": None, "o": {"k": 1},
                           "m": [1, "s"], "e": []}])
    got = {r.key: (r.value_type, r.value_text) for r in explode_record(df, keep=["ordinal"]).collect()}
    assert got == {"s": ("string", " x "), "a": ("array", "p q"), "n": ("number", "12"),
                   "b": ("boolean", "true"), "z": ("null", None), "o": ("object", '{"k":1}'),
                   "m": ("array", '[1,"s"]'), "e": ("array", "")}


def test_column_names_stay_distinct_ignoring_case():
    keys = ["Title", "Title (2)", "title", "TITLE"]
    names = unique_column_names(keys)
    assert names[:2] == ["Title", "Title (2)"]
    assert len({n.lower() for n in names}) == len(keys)
    assert unique_column_names(["a", "b"]) == ["a", "b"]


def test_value_texts_join_lists_of_strings_only(spark):
    """Made-up values; a list with a null or a number in it keeps its JSON text."""
    values = {'["a","b"]': "a b", "[]": "", '["a",null]': '["a",null]', '["a",1]': '["a",1]', "[null]": "[null]", '"x "': "x ", "null": None, "true": "true"}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", json_value_text(F.parse_json("v")).alias("text")).collect()
    assert {r.v: r.text for r in got} == values
