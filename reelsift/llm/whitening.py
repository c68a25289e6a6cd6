"""Whiten vectors with distributed block matrices.

The centred rows form a ``BlockMatrix``.  Its transpose times itself is the scatter
matrix, which is small (a row and a column per dimension), so its eigenvectors are found
on the driver.  They make the whitening matrix, and a second block multiplication
projects all rows at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsift.llm.stored import stored

#: Entries of one block (half a megabyte), and blocks that one task multiplies.
BLOCK_ENTRIES, BLOCKS_PER_TASK = 1 << 16, 32
#: How Spark lays out a matrix in a table.
_MATRIX = MatrixUDT.sqlType().simpleString()


def _gather(height: int, width: int) -> Callable:
    """Turn up to ``height`` rows into one: a matrix of their ``centred`` values, zeros below them, and a list of their ``row``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, height):
                part = batch.slice(start, height)
                values = np.zeros(height * width)
                values[: part.num_rows * width] = part.column("centred").flatten().to_numpy()
                parts = {"type": pa.array([1], pa.int8()), "numRows": pa.array([height], pa.int32()),
                         "numCols": pa.array([width], pa.int32()), "colPtrs": pa.array([None], pa.list_(pa.int32())),
                         "rowIndices": pa.array([None], pa.list_(pa.int32())),
                         "values": pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values),
                         "isTransposed": pa.array([True])}
                rows = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("row"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task], pa.int32()), pa.array([place], pa.int32()), rows,
                     pa.StructArray.from_arrays(list(parts.values()), list(parts))], ["task", "place", "rows", "matrix"])
                place += 1
    return gather


def _blocks(rows: DataFrame, width: int) -> tuple[BlockMatrix, DataFrame]:
    """The ``centred`` values of all rows as one tall matrix, and which ``rows`` each ``block`` of it holds."""
    height = max(1, BLOCK_ENTRIES // width)
    kind = rows.schema["row"].dataType.simpleString()
    plain = f"task int, place int, rows array<{kind}>, matrix {_MATRIX}"
    schema = StructType.fromDDL(plain)
    schema["matrix"].dataType = MatrixUDT()
    table = stored(rows.select("centred", "row").mapInArrow(_gather(height, width), plain), "blocks", schema)
    tasks, places = table.agg(F.max("task"), F.max("place")).first()
    table = table.withColumn("block", F.col("task").cast("long") * (places + 1) + F.col("place"))
    entries = table.select(F.struct("block", F.lit(0).cast("long")).alias("at"), "matrix")
    matrix = callMLlibFunc("createBlockMatrix", entries, height, width, (tasks + 1) * (places + 1) * height, width)
    return BlockMatrix(matrix, height, width), table.select("block", "rows")


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself."""
    # The Python method multiplies a tall matrix in one task; the one it calls takes the number of tasks.
    tasks = -(-blocks.numRows() // (blocks.rowsPerBlock * BLOCKS_PER_TASK))
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _entry(row: str, column: str) -> Column:
    """An entry of the column ``matrix``, which may hold its rows or its columns one after the other."""
    return F.get("matrix.values", F.when(F.col("matrix.isTransposed"), F.col(row) * F.col("matrix.numCols") + F.col(column))
                 .otherwise(F.col(column) * F.col("matrix.numRows") + F.col(row)))


def whitened_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project whole-number vectors on their principal components, each scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector`` (array of longs, all of one length, none null).
    Means and covariances are taken over the distinct vectors, so that copies weigh once.
    Returns a row per row and component, numbered from 1 by falling variance: ``vec_id``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (exact: the sum over dimensions
    of ``(n * x - sum) ** 2``), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (the largest difference between the covariance of the
    whitened vectors and the identity matrix).  A direction in which the vectors don't
    differ has no scale: there ``whitened`` is null, and it doesn't count in ``identity_error``.
    """
    spark = vectors.sparkSession
    distinct = stored(vectors.select("vector").distinct(), "distinct-vectors")
    first = distinct.first()
    if first is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), "
                                         "whitened double, explained double, identity_error double")
    width = len(first.vector)
    n, *sums = distinct.agg(F.count("*"), *(F.sum(F.col("vector")[i]) for i in range(width))).first()
    n_long = F.lit(n).cast("long")
    above = F.zip_with("vector", F.array(*(F.lit(s).cast("long") for s in sums)), lambda x, s: x * n_long - s)
    centred = F.transform("above", lambda x: x / F.lit(float(n)))
    square = F.aggregate("above", F.lit(0).cast("decimal(38,0)"), lambda total, x: (
        total + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)"))

    fitted, _ = _blocks(distinct.select(F.lit(None).cast("long").alias("row"), above.alias("above")).withColumn("centred", centred), width)
    covariance = _scatter(fitted) / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    spread = float(np.trace(covariance))
    varied = values > spread * width * np.finfo(float).eps
    whitening = directions / np.sqrt(np.where(varied, values, np.inf))
    by = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(width, len(values), whitening.ravel(order="F").tolist()))], 1), width, len(values))
    identity = np.diag(varied.astype(float))
    error = float(np.abs(_scatter(fitted.multiply(by)) / n - identity).max()) if varied.any() else None

    rows = vectors.select("vec_id", above.alias("above")).select(F.struct("vec_id", square.alias("deviation")).alias("row"), centred.alias("centred"))
    matrix, held = _blocks(rows, width)
    projected = callMLlibFunc("getMatrixBlocks", matrix.multiply(by)._java_matrix_wrapper._java_model).toDF("at", "matrix")
    projected = stored(projected.select(F.col("at")["_1"].cast("long").alias("block"), "matrix"), "whitened",
                       StructType.fromDDL(f"block long, matrix {_MATRIX}"))
    shares = F.array(*(F.struct(F.lit(float(v) / spread if spread else None).cast("double").alias("explained"),
                                F.lit(bool(some)).alias("varied")) for v, some in zip(values, varied, strict=True)))
    return (held.join(projected, "block").select("matrix", F.posexplode("rows").alias("place", "row"))
            .select("*", F.posexplode(shares).alias("direction", "share"))
            .select("row.vec_id", (F.col("direction") + 1).alias("component"), n_long.alias("n"), "row.deviation",
                    F.when(F.col("share.varied"), _entry("place", "direction")).alias("whitened"),
                    "share.explained", F.lit(error).cast("double").alias("identity_error")))
