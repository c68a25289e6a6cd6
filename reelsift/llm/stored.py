"""Intermediate tables in the shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsift.session import run_folder


#: Shuffle files go as soon as a table is written, and whole texts reach Python workers a few at a time.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def stored(df: DataFrame, purpose: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder, and read it back, by ``schema`` if given."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    before = {key: spark.conf.get(key) for key in WRITE_CONF}
    try:
        for key, value in WRITE_CONF.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(schema or df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def partitions_of(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
