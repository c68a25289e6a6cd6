"""Row and column cleaning operators: dedupe, sparse-column pruning, projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelsift.session import run_folder


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep, per distinct ``keys`` (NULL counting as one value), the row with the smallest ``order_by``.

    Implemented as ``min_by`` aggregation rather than a ranked window: partial
    aggregation keeps one candidate per key per input partition before the
    shuffle, so a key holding a third of all rows costs no more than any other
    key, and no task ever holds a whole group.  ``order_by`` must be unique for
    the result to be independent of partitioning.
    """
    others = [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_by)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*").select(*df.columns)


def repeated_key_profile(df: DataFrame, key: str, value: Sequence[Column],
                         order_by: str | None = "ordinal") -> DataFrame:
    """Keys on two or more rows: ``records``, ``first_ordinal`` and ``distinct_values`` among their rows.

    The keys that repeat are found first from the key column alone (one
    partially aggregated count per key); only rows of those keys are then
    shuffled with their full values for the exact distinct count, so unique
    keys -- usually nearly all -- never move their wide values.
    """
    counts = (df.groupBy(key).agg(F.count(F.lit(1)).alias("records"),
                                  *([F.min(order_by).alias("first_ordinal")] if order_by else []))
                .filter(F.col("records") >= 2))
    rows = df.join(counts.select(key), key, "left_semi")
    distinct = rows.groupBy(key).agg(F.count_distinct(F.struct(*value)).alias("distinct_values"))
    return counts.join(distinct, key)


def keep_first_with_window(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Window-based form of ``dedupe_keep_first``: same result, but a whole group meets in one task."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def key_fill_profile(df: DataFrame, rec: str = "rec", max_null_fraction: float = 0.9) -> DataFrame:
    """Per key of the records: ``filled`` (non-null values) and ``kept`` (dense enough to keep).

    A key is kept when the records missing it (absent or JSON null) are strictly
    fewer than ``max_null_fraction`` of all records.  The record count rides
    along as a NULL-keyed row of the same aggregation, so the whole profile is
    one pass over the data.  The counts, a row per key, are written to the shared
    folder and then compared with that one row.
    """
    entries = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(1).alias("filled"))),
        F.transform(F.map_entries(F.col(rec)),
                    lambda e: F.struct(e["key"].alias("key"),
                                       F.when(F.is_variant_null(e["value"]), 0).otherwise(1).alias("filled"))))
    per_key = (df.select(F.explode(entries).alias("e"))
                 .groupBy(F.col("e.key").alias("key"))
                 .agg(F.sum("e.filled").cast("bigint").alias("filled")))
    folder = run_folder(df.sparkSession, "key-counts")
    per_key.write.parquet(folder)
    counts = df.sparkSession.read.parquet(folder)
    records = counts.filter(F.col("key").isNull()).select(F.col("filled").alias("_n"))
    return (counts.filter(F.col("key").isNotNull()).join(F.broadcast(records))
                  .select("key", "filled",
                          ((F.col("_n") - F.col("filled")) < F.lit(max_null_fraction) * F.col("_n")).alias("kept")))


def prune_sparse_columns(df: DataFrame, max_null_fraction: float = 0.9,
                         always_keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns whose NULL count is not strictly below ``max_null_fraction`` of the rows.

    One aggregate row (a count per column) is computed to decide the schema.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    n = counts["__n"]
    keep = [c for c in df.columns if c in always_keep or (n - counts[c]) < max_null_fraction * n]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def quoted(name: str) -> Column:
    """Column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")
