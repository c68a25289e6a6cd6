"""Versions of a group of tables that readers switch to all at once.

A new version is a folder of its own.  Publishing it adds one small file to the folder
``published`` by renaming, which either happens or doesn't; readers take the version that the
last file names.  Until then, and if a run breaks off, they find the old tables whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType


def _digest(df: DataFrame) -> list[Column]:
    """Row count and two sums of row hashes: they depend on every value and copy, but not on the order of rows."""
    parts = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        parts += [value if isinstance(field.dataType, AtomicType) else F.to_json(F.struct(value)), value.isNull()]
    sums = [F.sum(F.xxhash64(F.lit(salt), *parts).cast("decimal(38,0)")) for salt in ("first", "second")]
    return [F.count(F.lit(1)).alias("rows"), *(F.coalesce(x, F.lit(0)).cast("string").alias(f"sum_{i}") for i, x in enumerate(sums))]


def write_with_digest(df: DataFrame, path: str) -> tuple[int, str]:
    """Write a new table; returns the number and the digest of the rows, both taken from the write itself."""
    seen = Observation(f"digest-{uuid.uuid4().hex}")
    df.observe(seen, *_digest(df)).write.parquet(path)
    return seen.get["rows"], f"{seen.get['sum_0']}:{seen.get['sum_1']}"


def stored_digest(df: DataFrame) -> tuple[int, str]:
    """Number and digest of the rows of a table."""
    found = df.agg(*_digest(df)).first()
    return found.rows, f"{found.sum_0}:{found.sum_1}"


def _files(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/published")
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def published_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the published versions, oldest first."""
    fs, path = _files(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return [name.split("-", 1)[1] for name in sorted(names) if name[:1].isdigit()]


def publish_version(spark: SparkSession, folder: str, version: str) -> None:
    """Let readers find the tables of ``version`` from now on."""
    fs, path = _files(spark, folder)
    place = spark._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(path)
    ready = place(path, f"ready-{version}")
    fs.create(ready, True).close()
    number = len(published_versions(spark, folder))
    if not fs.rename(ready, place(path, f"{number:012d}-{version}")):
        raise RuntimeError(f"version {version} could not be published")


def current_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the version published last."""
    versions = published_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing is published under {folder}")
    return spark.read.parquet(f"{folder}/{versions[-1]}/{name}")
