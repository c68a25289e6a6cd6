"""Jobs over the film catalog: previews, domain checks, duplicates, the clean table and its profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.cleaning import repeated_key_profile
from reelsift.operators.predicates import out_of_domain
from reelsift.operators.profiling import null_profile, value_counts
from reelsift.operators.rows import first_rows_in_file_order, sample_rows
from reelsift.plans import catalog as cat
from reelsift.sources.readers import read_catalog_table

ADULT_FLAGS = ["True", "False"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog_table(spark, data_dir)


def catalog_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five catalog rows in file order."""
    return first_rows_in_file_order(_raw(spark, data_dir), 5)


def catalog_sample_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Five catalog rows drawn at random without replacement, repeatable for ``seed``."""
    return sample_rows(_raw(spark, data_dir), 5, seed)


def catalog_adult_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw adult flag text, most frequent first, NULL left out."""
    return value_counts(_raw(spark, data_dir), "adult", "rows")


def catalog_corrupt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose adult flag is neither True nor False (NULL included): the shifted rows."""
    return out_of_domain(_raw(spark, data_dir), "adult", ADULT_FLAGS).select("id", "adult", "budget", "popularity")


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more rows, with how many different full rows they form."""
    raw = _raw(spark, data_dir)
    prof = repeated_key_profile(raw, "id", [F.col(c) for c in raw.columns], order_by=None)
    return prof.select("id", F.col("records").alias("rows"), F.col("distinct_values").alias("distinct_rows"))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, non-adult catalog; fails on a kept row with a non-numeric id, budget or popularity."""
    return cat.clean_catalog(_raw(spark, data_dir))


def catalog_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of the converted video flag among clean catalog rows."""
    return cat.clean_catalog(_raw(spark, data_dir)).groupBy("video").agg(F.count(F.lit(1)).alias("rows"))


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and non-NULL counts for each column of the clean catalog."""
    return null_profile(cat.clean_catalog(_raw(spark, data_dir)))
