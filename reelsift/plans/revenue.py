"""Estimates of unknown film revenues, learned from the films whose revenue is known."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.session import written

AMOUNTS = ["budget", "runtime", "popularity", "vote_count", "vote_average"]
#: Keeps chance patterns out of the weights where nothing predicts the revenue.
REGULARISATION = 0.01


def _film_features(movies: DataFrame) -> DataFrame:
    """One row per film: the logarithm of its revenue, if known, and numbers that may predict it.

    Amounts count by their logarithm.  Unknown ones are 0, and a flag beside them says so, so
    they neither exclude a film nor pass for small amounts.
    """
    def known(column: str) -> Column:
        value = F.col(column).cast("double")
        return F.max(F.when((value > 0) & (value < float("inf")), value))
    films = movies.groupBy("kaggle_id").agg(*[known(c).alias(c) for c in ["revenue", *AMOUNTS]], F.max(F.year("release_date")).alias("year"))
    parts = [F.coalesce(F.ln(c), F.lit(0.0)).alias(c) for c in AMOUNTS]
    parts += [F.coalesce((F.col("year") - 2000) / 10, F.lit(0.0)).alias("year")]
    flags = [F.col(c).isNotNull().cast("double").alias(f"{c}_known") for c in [*AMOUNTS, "year"]]
    films = films.select("kaggle_id", F.ln("revenue").alias("log_revenue"), *parts, *flags)
    return VectorAssembler(inputCols=films.columns[2:], outputCol="features").transform(films).select("kaggle_id", "log_revenue", "features")


def _predicted(known: DataFrame, films: DataFrame) -> tuple[DataFrame, float]:
    """``films`` with a ``prediction`` learned from ``known`` and kept within its range; and the mean of ``known``."""
    low, high, mean = known.agg(F.min("log_revenue"), F.max("log_revenue"), F.avg("log_revenue")).first()
    model = LinearRegression(labelCol="log_revenue", regParam=REGULARISATION, solver="normal").fit(known)
    return model.transform(films).withColumn("prediction", F.greatest(F.lit(low), F.least(F.lit(high), "prediction"))), mean


def estimate_missing_revenue(movies: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """``(kaggle_id, estimated_revenue)`` for films of the movies table without a revenue above 0, in dollars.

    Also returns the root mean square errors, on the natural logarithm of revenue, of a model
    learned without a tenth of the known films on that tenth (``model``), and of the others' mean
    (``mean``).  Without any known revenue the estimates are null and there are no errors.
    """
    films = written(_film_features(movies), "film-features")
    known, unknown = films.where("log_revenue IS NOT NULL"), films.where("log_revenue IS NULL")
    if known.isEmpty():
        return unknown.select("kaggle_id", F.lit(None).cast("double").alias("estimated_revenue")), {}
    tenth = F.pmod(F.xxhash64("kaggle_id", F.lit("held out")), F.lit(10)) == 0
    kept, held = known.where(~tenth), known.where(tenth)
    errors = {}
    if not (kept.isEmpty() or held.isEmpty()):
        tested, mean = _predicted(kept, held)
        squares = tested.agg(F.avg((F.col("log_revenue") - F.col("prediction")) ** 2), F.avg((F.col("log_revenue") - mean) ** 2)).first()
        errors = dict(zip(("model", "mean"), map(math.sqrt, squares), strict=True))
    return _predicted(known, unknown)[0].select("kaggle_id", F.exp("prediction").alias("estimated_revenue")), errors
