"""Bounded units of work for comparing the members of groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def work_units(members: DataFrame, group: str, member: str, block: int, *kept: str) -> DataFrame:
    """Cut each group into blocks of about ``block`` members, with a unit for each pair of blocks.

    Returns ``unit``, ``member``, the columns ``kept``, ``block`` (the member's own) and ``across``: whether the
    unit holds two blocks.  Any two members of a group meet: in the unit across their
    blocks, or, within one block, in the unit of that block alone.
    """
    blocks = members.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 0")
    own = members.join(blocks, group).withColumn("block", F.pmod(F.hash(member), "blocks"))
    other = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.select(F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
                        member, *kept, "block", (F.col("block") != F.col("other")).alias("across"))


def by_unit(df: DataFrame, *order: str) -> DataFrame:
    return df.repartition("unit").sortWithinPartitions("unit", *order)


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join and cut sorted batches so that no unit is divided."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        unit = batch.column("unit").to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(unit, unit[-1]))
        if cut or kept and kept[0].column("unit")[0].as_py() != unit[0]:
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)
