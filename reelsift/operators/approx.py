"""Approximate aggregates for the large, skewed ratings table.

Each runs as a single aggregation over mergeable sketches: partial sketches
are built per input partition and merged after a small shuffle, so memory is
bounded by the sketch size, not by the data or by a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, name: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values; ``rsd`` is the relative standard error."""
    return df.agg(F.approx_count_distinct(F.col(col), rsd).alias(name))


def approx_distinct_per_group(df: DataFrame, key: str, col: str, name: str = "estimate") -> DataFrame:
    """Per non-NULL ``key``, an estimate of distinct non-NULL ``col`` (0 when none).

    The sketch lists few values exactly and grows with them, so small groups are cheap and right.
    """
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), F.lit(12))), F.lit(0)).alias(name)))


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per probability with a value from the data whose rank error is at most ``1/accuracy``."""
    c = F.col(col)
    qs = list(probabilities)
    est = df.filter(c.isNotNull()).agg(F.percentile_approx(c, qs, accuracy).alias("v"))
    return (est.filter(F.col("v").isNotNull())
               .select(F.posexplode("v").alias("i", "value"))
               .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
                       F.col("value")))


def approx_heavy_hitters(df: DataFrame, col: str, min_share: float, report_share: float,
                         max_items: int = 10_000) -> DataFrame:
    """Values holding at least ``min_share`` of the non-NULL rows, with estimated shares.

    A frequent-items sketch (``approx_top_k``) tracks at most ``max_items``
    candidates per partition and merges them, so the pass never counts every
    value exactly.  Values whose estimated share reaches ``report_share`` are
    reported; choose it between the share that must be reported and the share
    that must not, with the sketch error below the gap.
    """
    c = F.col(col)
    k = max(1, int(1.0 / report_share) + 1)
    agg = df.filter(c.isNotNull()).agg(F.count(F.lit(1)).alias("n"),
                                       F.call_function("approx_top_k", c, F.lit(k), F.lit(max_items)).alias("top"))
    items = agg.select("n", F.explode("top").alias("t"))
    return (items.select(F.col("t.item").alias(col), (F.col("t.count") / F.col("n")).alias("share_estimate"))
                 .filter(F.col("share_estimate") >= F.lit(report_share)))
