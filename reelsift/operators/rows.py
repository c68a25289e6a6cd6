"""Previews and samples: first, last and middle rows, and a repeatable random sample.

All are distributed top-k selections: each partition keeps its best ``n`` rows
and only those are merged, so no step sorts or gathers the whole table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The ``n`` rows that come first in ``order_by`` order."""
    return df.orderBy(*order_by).limit(n)


def last_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The ``n`` rows that come last in ``order_by`` order, returned in ascending order."""
    return df.orderBy(*[F.col(c).desc() for c in order_by]).limit(n).orderBy(*order_by)


def slice_rows(df: DataFrame, start: int, stop: int, order_by: Sequence[str]) -> DataFrame:
    """Rows at positions ``start`` to ``stop - 1`` (from 0) in ``order_by`` order."""
    return df.orderBy(*order_by).offset(start).limit(max(stop - start, 0))


def rows_at_positions(df: DataFrame, key: str, start: int, stop: int, descending: bool = False) -> DataFrame:
    """Rows at positions ``start`` to ``stop - 1`` in order of the unique column ``key``.

    The positions are found on the key column alone (a distributed top-k over
    one narrow column), the at most ``stop - start`` keys are brought to the
    driver, and the wide rows are then read with an ``IN`` filter that the
    Parquet scan uses to skip row groups.  Wide columns are never read for
    rows outside the slice.
    """
    order = F.col(key).desc() if descending else F.col(key)
    keys = [r[0] for r in df.select(key).orderBy(order).offset(start).limit(max(stop - start, 0)).collect()]
    if not keys:
        return df.limit(0)
    return df.filter(F.col(key).isin(keys)).orderBy(key)


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (position within its Parquet file) to a file scan."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def first_rows_in_file_order(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a Parquet scan in file order, whatever the split of the files.

    The rows are found on file name and position alone, over all files, so that
    empty files in front do no harm; only their files are then read in full width.
    """
    cols = df.columns
    places = df.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = {r._file for r in first_rows(places.filter(F.col("_row") < n), n, ["_file", "_row"]).collect()}
    ordered = with_file_order(df).filter(F.col("_file").isin(*files) & (F.col("_row") < n))
    return first_rows(ordered, n, ["_file", "_row"]).select(*cols)


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` rows drawn without replacement, repeatable for a seed however the input is split.

    Every row, copies included, has the same chance: rows are drawn as if each
    had a random key and the smallest keys won.  Equal rows are counted by a
    digest first, and the smallest keys among ``m`` copies are drawn directly
    (the gaps between sorted exponential keys are exponential, with rates
    ``m``, ``m - 1``, ...), so no row is repeated to take part.  At most ``n``
    digests reach the driver; the rows themselves are read in a second scan.
    """
    cols = df.columns
    digest = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(cols)])), 256)

    def gap(copy: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_d", copy), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        return -F.log(uniform) / (F.col("_m") - copy)

    counts = df.groupBy(digest.alias("_d")).agg(F.count(F.lit(1)).alias("_m"))
    copies = counts.select("*", F.explode(F.sequence(F.lit(0), F.least(F.col("_m"), F.lit(n)).cast("int") - 1)).alias("_i"))
    key = F.aggregate(F.sequence(F.lit(0), F.col("_i")), F.lit(0.0), lambda total, copy: total + gap(copy))
    drawn = Counter(r._d for r in copies.select("_d", key.alias("_k")).orderBy("_k", "_d").limit(n).collect())
    if not drawn:
        return df.limit(0)
    times = F.create_map(*[F.lit(x) for pair in drawn.items() for x in pair])
    found = df.withColumn("_d", digest).filter(F.col("_d").isin(*drawn)).dropDuplicates(["_d"])
    return found.withColumn("_i", F.explode(F.sequence(F.lit(1), times[F.col("_d")]))).select(*[F.col(f"`{c}`") for c in cols])
