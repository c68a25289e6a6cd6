"""Data-quality profiles: counts, frequencies, distributions and source agreement.

Every profile is an aggregation with partial (map-side) combine, so skewed
values are pre-aggregated before any shuffle and nothing row-sized reaches the
driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsift.session import run_folder


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def stage_row_counts(stages: dict[str, Column], df: DataFrame) -> DataFrame:
    """One row counting, per named stage, the rows meeting that stage's condition, in one pass."""
    return df.agg(*[F.count_if(cond).alias(name) for name, cond in stages.items()])


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL and non-NULL counts per column, one row per column, from a single aggregation."""
    cols = list(columns) if columns is not None else df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stacked = agg.select(F.col("__n"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_nulls")) for i, c in enumerate(cols)
    ])).alias("p"))
    return stacked.select(F.col("p.column_name").alias("column_name"),
                          (F.col("__n") - F.col("p.non_nulls")).alias("nulls"),
                          F.col("p.non_nulls").alias("non_nulls"))


def pattern_coverage(df: DataFrame, text: Column, patterns: dict[str, Column],
                     either: str | None = "either", neither: str = "none", total: str = "all") -> DataFrame:
    """Texts matching each named condition, plus ``either`` (any), ``neither`` (none) and ``total``.

    One aggregation computes every count; the result has one row per class.
    """
    any_match = F.lit(False)
    for cond in patterns.values():
        any_match = any_match | F.coalesce(cond, F.lit(False))
    classes = dict(patterns)
    if either:
        classes[either] = any_match
    classes[neither] = ~any_match
    classes[total] = F.lit(True)
    counts = df.filter(text.isNotNull()).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"c{i}")
                                               for i, c in enumerate(classes.values())])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("pattern"), F.col(f"c{i}").alias("texts")) for i, name in enumerate(classes)
    ])).alias("p")).select("p.*")


def value_counts(df: DataFrame, col: str, count_name: str = "count", dropna: bool = True) -> DataFrame:
    """Frequency of each value, most frequent first; NULL is left out unless ``dropna`` is False.

    Lists (arrays) are grouped as whole ordered values.
    """
    src = df.filter(_q(col).isNotNull()) if dropna else df
    return (src.groupBy(_q(col).alias(col)).agg(F.count(F.lit(1)).alias(count_name))
               .orderBy(F.col(count_name).desc(), _q(col)))


def value_counts_nested(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Frequency table with a NULL bucket; a list counts as one ordered value."""
    return value_counts(df, col, count_name, dropna=False)


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns holding exactly one distinct value across all rows, NULL counting as a value.

    A column is constant when it is entirely NULL, or has no NULL and its
    minimum equals its maximum.  One aggregation, no distinct counting.
    """
    cols = list(columns) if columns is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(cols):
        aggs += [F.count(_q(c)).alias(f"n{i}"), F.min(_q(c)).alias(f"lo{i}"), F.max(_q(c)).alias(f"hi{i}")]
    a = df.agg(*aggs)
    flags = [F.struct(F.lit(c).alias("column_name"),
                      ((F.col("__n") > 0) & ((F.col(f"n{i}") == 0) |
                                             ((F.col(f"n{i}") == F.col("__n")) &
                                              (F.col(f"lo{i}") == F.col(f"hi{i}"))))).alias("constant"))
             for i, c in enumerate(cols)]
    return (a.select(F.explode(F.array(*flags)).alias("f"))
             .filter("f.constant").select("f.column_name"))


def _counted_values(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of a column, without NULL: ``v`` and ``k``.

    Map tasks count before the shuffle, so a column with few values costs one narrow scan.
    """
    return df.filter(_q(col).isNotNull()).groupBy(_q(col).alias("v")).agg(F.count(F.lit(1)).alias("k"))


def _ranked_values(df: DataFrame, col: str) -> tuple[DataFrame, int, float | None]:
    """Values with the ranks of their first and last rows, counted from 0, the number of rows and their mean.

    The counted values are divided into ranges with running counts of their own; the totals
    of the ranges, a row per partition, make them ranks.  The running counts are written to the
    shared folder first, so both passes see the same ranges.
    """
    spark = df.sparkSession
    ranged = _counted_values(df, col).repartitionByRange("v").withColumn("part", F.spark_partition_id())
    running = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    folder = run_folder(spark, "ranked-values")
    ranged.withColumn("cum", F.sum("k").over(running)).write.parquet(folder)
    stored = spark.read.parquet(folder)
    totals = stored.groupBy("part").agg(F.sum("k").alias("n"), F.sum(F.col("k") * F.col("v").cast("double")).alias("s")).orderBy("part").collect()
    starts = list(itertools.accumulate((t.n for t in totals), initial=0))
    offsets = spark.createDataFrame([(t.part, start) for t, start in zip(totals, starts[:-1], strict=True)], "part int, start bigint")
    last = F.col("start") + F.col("cum") - 1
    ranked = stored.join(F.broadcast(offsets), "part")  # a row per partition
    mean = math.fsum(t.s for t in totals) / starts[-1] if totals else None
    return ranked.select("v", "k", (last - F.col("k") + 1).alias("first"), last.alias("last")), starts[-1], mean


def _quantile(rows: int, share: float) -> Column:
    """Aggregate over ranked values: the quantile at ``share``, interpolated between its neighbours."""
    place = max(rows - 1, 0) * share
    low, high = math.floor(place), math.ceil(place)
    at = [F.max(F.when((F.col("first") <= r) & (F.col("last") >= r), F.col("v").cast("double"))) for r in (low, high)]
    return at[0] if low == high else (high - place) * at[0] + (place - low) * at[1]


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max of a column.

    All come from one count per value.  The quartiles are exact and interpolate linearly between
    neighbours; no task holds all values, however many there are.  Without values, the count
    is 0 and the rest NULL.
    """
    ranked, rows, mean = _ranked_values(df, col)
    apart = F.col("v").cast("double") - F.lit(mean)
    deviation = F.sqrt(F.sum(F.col("k") * apart * apart) / (rows - 1)) if rows > 1 else F.lit(None).cast("double")
    return ranked.agg(F.lit(rows).cast("bigint").alias("count"), F.lit(mean).cast("double").alias("mean"), deviation.alias("std"),
                      F.min("v").alias("min"), *(_quantile(rows, p / 100).alias(f"p{p}") for p in (25, 50, 75)), F.max("v").alias("max"))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of a numeric column, interpolated like ``percentile``, for any number of distinct values."""
    ranked, rows, _ = _ranked_values(df, col)
    return list(ranked.agg(*(_quantile(rows, p).alias(f"q{i}") for i, p in enumerate(probs))).first())


def bin_start(number: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Lower bound of a bin, of ``bins`` equally wide ones from ``lo`` to ``hi``, numbered from 1."""
    return lo + (number - 1) * ((hi - lo) / bins)


def bin_of(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Number of the bin that holds ``value``; the last one holds ``hi`` too."""
    guess = F.least(F.greatest(F.floor((value - lo) / ((hi - lo) / bins)) + 1, F.lit(1)), F.lit(bins)).cast("int")
    # Align the bin with the stated bounds where floating point rounding disagrees.
    return (F.when((guess > 1) & (value < bin_start(guess, lo, hi, bins)), guess - 1)
             .when((guess < bins) & (value >= bin_start(guess + 1, lo, hi, bins)), guess + 1).otherwise(guess))


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max with their counts; the last bin is closed on the right.

    The table is read once, to count its rows per value; bounds and bins come from
    those counts, which are written to the shared folder.  Empty bins are included.  Equal bounds are widened by 0.5 on each side.
    """
    folder = run_folder(spark, "counted-values")
    _counted_values(df, col).write.parquet(folder)
    values = spark.read.parquet(folder)
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return edges.limit(0).select("bin", F.lit(None).cast("double").alias("lower"),
                                     F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("rows"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    bounds = F.lit(lo), F.lit(hi)

    def lower(b: Column) -> Column:
        return bin_start(b, *bounds, bins)

    counts = values.groupBy(bin_of(F.col("v"), *bounds, bins).alias("bin")).agg(F.sum("k").alias("rows"))
    return (edges.join(counts, "bin", "left")
                 .select("bin", lower(F.col("bin")).alias("lower"), lower(F.col("bin") + 1).alias("upper"),
                         F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def source_agreement(df: DataFrame, a: str, b: str, count_name: str = "pairs",
                     nulls_as_zero: bool = True) -> DataFrame:
    """How many rows share each combination of two sources' values (a 2-D count grid).

    With ``nulls_as_zero`` a NULL on either side is read as 0, as a scatter plot
    of the two columns would draw it.
    """
    ca, cb = _q(a), _q(b)
    if nulls_as_zero:
        ca, cb = F.coalesce(ca, F.lit(0)), F.coalesce(cb, F.lit(0))
    return df.groupBy(ca.alias(a), cb.alias(b)).agg(F.count(F.lit(1)).alias(count_name))


def agreement_grid(df: DataFrame, fields: dict[str, tuple[Column, Column]], bins: int = 10) -> DataFrame:
    """How many rows fall into each cell of a grid of two sources' value ranges, for several fields at once.

    ``fields`` names each field's two numeric columns.  Every axis has ``bins`` equal ranges from its
    least to its greatest value; all bounds come from one pass.  NULL has bin 0.  Returns a row per
    ``field``, ``a_bin`` and ``b_bin`` that hold rows, with both lower bounds (``a_lower``,
    ``b_lower``) and the number of rows (``pairs``), which sum to the rows of ``df``.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(name).alias("field"), a.cast("double").alias("a"), b.cast("double").alias("b"))
                                for name, (a, b) in fields.items())))
    values = df.select(cells.alias("v")).select("v.*")
    level = {x: F.when(F.min(x) == F.max(x), 0.5).otherwise(0.0) for x in "ab"}  # widens an axis of one value
    bounds = values.groupBy("field").agg(*(y for x in "ab" for y in (
        (F.min(x) - level[x]).alias(f"{x}_lo"), (F.max(x) + level[x]).alias(f"{x}_hi"))))
    ends = {x: (F.col(f"{x}_lo"), F.col(f"{x}_hi")) for x in "ab"}
    binned = values.join(F.broadcast(bounds), "field")  # a row per field
    binned = binned.select("field", *(y for pair in ends.values() for y in pair), *(
        F.when(F.col(x).isNotNull(), bin_of(F.col(x), *ends[x], bins)).otherwise(0).alias(f"{x}_bin") for x in "ab"))
    counts = binned.groupBy("field", "a_bin", "b_bin").agg(F.count("*").alias("pairs"), *(
        F.first(y).alias(f"{x}_{e}") for x in "ab" for y, e in zip(ends[x], ("lo", "hi"), strict=True)))
    return counts.select("field", "a_bin", "b_bin", *(
        F.when(F.col(f"{x}_bin") > 0, bin_start(F.col(f"{x}_bin"), *ends[x], bins)).alias(f"{x}_lower") for x in "ab"), "pairs")
