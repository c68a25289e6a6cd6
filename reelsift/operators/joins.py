"""Joins that keep both sources' competing columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_with_suffixes(left: DataFrame, right: DataFrame, on: str,
                       suffixes: tuple[str, str] = ("_left", "_right"),
                       null_safe: bool = False, how: str = "inner") -> DataFrame:
    """Equi-join on ``on``; other columns present on both sides get a suffix per side.

    NULL keys never match unless ``null_safe`` is set.  The join strategy is left
    to the optimizer: adaptive execution turns it into a broadcast join when one
    side turns out small, and splits skewed partitions otherwise.
    """
    shared = (set(left.columns) & set(right.columns)) - {on}
    lren = {c: f"{c}{suffixes[0]}" for c in shared}
    rren = {c: f"{c}{suffixes[1]}" for c in shared}
    l2 = left.withColumnsRenamed(lren)
    r2 = right.withColumnsRenamed(rren).withColumnRenamed(on, "__rk")
    cond = l2[on].eqNullSafe(r2["__rk"]) if null_safe else l2[on] == r2["__rk"]
    return l2.join(r2, cond, how).drop("__rk")


def left_join_counts(left: DataFrame, counts: DataFrame, left_on: str, right_on: str,
                     fill: Sequence[str] = ()) -> DataFrame:
    """Left join per-key counts onto ``left``; unmatched rows get 0 in ``fill`` columns.

    The right key is dropped.  ``counts`` must hold one row per key, so the
    join never multiplies ``left`` rows.
    """
    r = counts.withColumnRenamed(right_on, "__rk")
    out = left.join(r, left[left_on] == r["__rk"], "left").drop("__rk")
    return out.select(*[F.coalesce(F.col(f"`{c}`"), F.lit(0)).alias(c) if c in fill else F.col(f"`{c}`")
                        for c in out.columns])
