"""Table-driven cases for the money, date and running-time parsers and the reconciliation rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelsift.functions.convert import epoch_to_timestamp, fill_zero_from, flag_to_boolean, to_number
from reelsift.functions.dates import release_date_value
from reelsift.functions.durations import running_time_value
from reelsift.functions.json_values import parse_object
from reelsift.functions.money import money_value
from reelsift.functions.text import extract_id

BUDGET_CASES = [
    ("$21.4 million", 21_400_000.0),
    ("$1.5 Billion", 1_500_000_000.0),
    ("$3 millon", 3_000_000.0),
    ("$12,345,678 (US)", 12_345_678.0),
    ("$10–12 million", 12_000_000.0),
    ("$10-$12 million", 12_000_000.0),
    ("$20 [3] million", 20_000_000.0),
    ("$5 million (1990–91)", None),
    ("$1,234 million", None),
    ("$1.234", 1.234),
    ("$1.234.567", None),
    ("$500", None),
    ("£4 million", None),
    ("$ 7 million", 7_000_000.0),
    ("Unknown", None),
]

DATE_CASES = [
    ("July 11, 1990 (US)", dt.date(1990, 7, 11)),
    ("1990-07-11", dt.date(1990, 7, 11)),
    ("1990/07/11", dt.date(1990, 7, 11)),
    ("11 July 1990", dt.date(1990, 7, 1)),
    ("July 4, 1990", dt.date(1990, 1, 1)),
    ("1990-07-04", dt.date(1990, 1, 1)),
    ("july 11, 1990", dt.date(1990, 1, 1)),
    ("February 30, 1990", None),
    ("TBA", None),
]

RUNNING_CASES = [
    ("102 minutes", 102.0),
    ("1 hour 30 minutes", 90.0),
    ("2h", 120.0),
    ("2 hours, 5 minutes", 120.0),
    ("90–95 minutes", 95.0),
    ("95 Minutes", 0.0),
    ("varies", 0.0),
]


def _apply(spark, cases, fn, typ):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", fn(F.col("t")).cast(typ).alias("v")).collect()}
    return [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases))]


def test_budget_cases(spark):
    for text, got, want in _apply(spark, BUDGET_CASES, lambda c: money_value(c, strip_footnotes=True), "double"):
        assert got == pytest.approx(want) if want is not None else got is None, text


def test_box_office_keeps_footnotes(spark):
    [(text, got, _)] = _apply(spark, [("$20 [3] million", None)], lambda c: money_value(c), "double")
    assert got is None, text


def test_float_scaling_matches_python(spark):
    [(_, got, _)] = _apply(spark, [("$8.2 million", None)], lambda c: money_value(c), "double")
    assert got == 8.2 * 10**6


def test_date_cases(spark):
    for text, got, want in _apply(spark, DATE_CASES, release_date_value, "date"):
        assert got == want, text


def test_running_time_cases(spark):
    for text, got, want in _apply(spark, RUNNING_CASES, running_time_value, "double"):
        assert got == want, text


def test_extract_id(spark):
    cases = [("/title/tt12345678/", "tt1234567"), ("https://x/find?q=a", None), ("TT1234567", None)]
    for text, got, want in _apply(spark, cases, lambda c: extract_id(c, r"tt\d{7}"), "string"):
        assert got == want, text


def test_fill_zero_from_truth_table(spark):
    df = spark.createDataFrame([(0.0, 5.0), (7.0, 5.0), (None, 5.0), (0.0, None)], "p double, f double")
    got = [r.v for r in df.select(fill_zero_from(F.col("p"), F.col("f")).alias("v")).collect()]
    assert got == [5.0, 7.0, None, None]


def test_flag_to_boolean(spark):
    df = spark.createDataFrame([("True",), ("False",), (None,), ("true",)], "v string")
    assert [r.b for r in df.select(flag_to_boolean(F.col("v")).alias("b")).collect()] == [True, False, False, False]


def test_epoch_is_zone_free(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0,), (1600000000,)], "s long")
        got = [r.t for r in df.select(epoch_to_timestamp(F.col("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(2020, 9, 13, 12, 26, 40)]


def test_only_a_single_json_object_parses(spark):
    texts = ['{"a":1}', ' {"a":[1,2]} ', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},{"b":2}', "[1]", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_object(F.col("t")).isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True, True] + [False] * 7


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", "-1.5", " 3e2 ", ".5", "5d", "12f", "NaN", "Infinity", "0x1p3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(to_number(F.col("t"), "double").alias("n"))
    assert [r.n for r in df.collect()] == [12.0, -1.5, 300.0, 0.5] + [None] * 7
