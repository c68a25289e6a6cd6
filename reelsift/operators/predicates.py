"""Row filters with explicit NULL semantics.

Comparisons with NULL are neither true nor false in SQL.  Each filter states
how NULL is treated, so that negated conditions never lose rows silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.text import matches_pattern


def unmatched_patterns(df: DataFrame, col: str, patterns: Sequence[str]) -> DataFrame:
    """Rows whose text matches none of the (case-insensitive) patterns."""
    cond = F.lit(True)
    for p in patterns:
        cond = cond & ~matches_pattern(F.col(col), p)
    return df.filter(cond)


def out_of_domain(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is outside ``allowed``; NULL counts as outside."""
    return df.filter(~F.coalesce(F.col(col).isin(list(allowed)), F.lit(False)))


def column_mismatches(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two columns differ; a NULL on either side (or both) counts as a difference."""
    return df.filter(F.coalesce(F.col(a) != F.col(b), F.lit(True)))


def missing_values(df: DataFrame, col: str, blank: bool = True) -> DataFrame:
    """Rows where ``col`` is NULL, or (with ``blank``) the empty string."""
    cond = F.col(col).isNull()
    if blank:
        cond = cond | (F.col(col) == F.lit(""))
    return df.filter(cond)


def filter_below(df: DataFrame, col: str, limit: float) -> DataFrame:
    """Rows where ``col`` is strictly below ``limit``; NULL rows are excluded."""
    return df.filter(F.col(col) < F.lit(limit))


def date_conflict(a: str, after: str, b: str, before: str) -> Column:
    """``a`` strictly after ``after`` and ``b`` strictly before ``before``; NULL never qualifies."""
    return F.coalesce((F.col(a) > F.lit(after).cast("date")) & (F.col(b) < F.lit(before).cast("date")),
                      F.lit(False))


def date_conflicts(df: DataFrame, a: str, after: str, b: str, before: str) -> DataFrame:
    """Rows where ``a`` is after ``after`` while ``b`` is before ``before``."""
    return df.filter(date_conflict(a, after, b, before))


def drop_rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))
