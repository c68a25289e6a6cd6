"""Which vectors of a table take part in vector jobs, and their fixed-point form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(embeddings: DataFrame, *kept: str) -> DataFrame:
    """Rows with an id and a whole, finite ``embedding``: ``vec_id`` (long), the columns ``kept`` and ``vector`` (doubles).

    Left out are null and empty vectors, and those with a null, NaN or infinite component.
    All vectors returned have one length, that of most rows (the shorter one on a tie).
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    rows = embeddings.select(F.col("vec_id").cast("long"), *kept, vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual.length if usual else 0))


def fixed_point(scale: int, offset: int = 0) -> Column:
    """The components of ``vector`` as whole numbers: ``floor(scale * x) + offset``."""
    return F.transform("vector", lambda x: F.floor(x * scale) + F.lit(offset).cast("long"))
