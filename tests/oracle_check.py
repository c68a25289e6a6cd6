"""Comparison of a Spark job's rows with a DuckDB SQL statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["infobox_raw", "catalog_raw", "ratings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, con, sql: str) -> None:
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
