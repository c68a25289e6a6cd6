"""Nearest neighbours by largest inner product: multiprobe hashing with p-stable projections.

A vector gets one more component, so that all have the length of the longest and a large inner
product becomes a small distance.  Random Gaussian projections, each cut into cells of equal width,
put a vector into one bucket of each table.  A query looks into further buckets near its own,
in the order of the estimated chance that a neighbour is there.  How far it goes follows
from a sample of queries whose true neighbours are known; from these the number of
projections follows too, so that a query visits a bounded number of buckets on average.
The rows in visited buckets are ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.llm.stored import stored

TABLES, CELL = 2, 3.0
#: Vectors that a bucket should hold at least, and buckets that a query should visit at most, both on average.
BUCKET, VISITS = 4096, 64
#: Queries whose neighbours are looked up exactly to fit the search.
SAMPLE = 100
#: Numbers in the vectors that one task compares with others at a time: 8 MB.
UNIT_NUMBERS = 1 << 20


@dataclass(frozen=True)
class Hashing:
    """The projections of all tables, the cells they are cut into, and how far a query looks."""

    longest: float
    planes: np.ndarray  # table, component, projection
    shifts: np.ndarray  # table, projection
    closeness: float = 0.5  # usual cosine between a query and its neighbours, among vectors made equally long
    depth: float = 0.0  # lowest log chance of a visited bucket, against that of the best one

    @classmethod
    def of(cls, size: int, longest: float, count: int) -> Hashing:
        rng = np.random.default_rng(0)
        return cls(longest, rng.normal(size=(TABLES, size + 1, count)), rng.random((TABLES, count)) * CELL)

    def first(self, count: int) -> Hashing:
        return replace(self, planes=self.planes[:, :, :count], shifts=self.shifts[:, :count])

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Shifted projections by vector, table and projection.  Queries are scaled, which doesn't change their order of rows."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        scaled = vectors / (lengths if query else self.longest)
        rest = np.zeros_like(lengths) if query else np.sqrt(np.maximum(0, 1 - np.square(lengths / self.longest)))
        return np.einsum("vc,tcp->vtp", np.hstack([scaled, rest]), self.planes, optimize=True) + self.shifts

    def chances(self, at: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Log chance of each cell to hold the projection of a neighbour of queries projected to ``at``."""
        expected = self.closeness * (at - self.shifts) + self.shifts
        spread = np.sqrt(max(0.01, 1 - self.closeness ** 2)) / 1.702  # of the logistic curve closest to the normal one
        below, above = ((expected - edge) / spread for edge in (cells * CELL, (cells + 1) * CELL))
        share = 1 / (1 + np.exp(np.clip(above, -60, 60))) - 1 / (1 + np.exp(np.clip(below, -60, 60)))
        return np.log(np.maximum(share, 1e-30))


def _codes(table: int, cells: np.ndarray) -> np.ndarray:
    """One number per row of cells.  Should two buckets share one, a query only sees more rows."""
    code = np.full(len(cells), table + 1, np.int64)
    with np.errstate(over="ignore"):
        for column in cells.astype(np.int64).T:
            code = code * np.int64(6364136223846793005) + column
    return code


def visited(hashing: Hashing, at: np.ndarray) -> list[np.ndarray]:
    """Per query the codes of the buckets it looks into, likeliest first in each table."""
    cells = np.floor(at / CELL)[..., None] + np.arange(-3, 4)
    chance = hashing.chances(at[..., None].repeat(7, axis=3).transpose(0, 3, 1, 2), cells.transpose(0, 3, 1, 2)).transpose(0, 2, 3, 1)
    chance = chance - chance.max(axis=3, keepdims=True)
    found = []
    for own_cells, own_chance in zip(cells, chance, strict=True):
        codes = []
        for table in range(len(own_cells)):
            chosen, total = np.zeros((1, 0)), np.zeros(1)
            for options, step in zip(own_cells[table], own_chance[table], strict=True):
                sums = total[:, None] + step
                row, column = np.nonzero(sums >= hashing.depth)
                chosen, total = np.column_stack([chosen[row], options[column]]), sums[row, column]
            codes.append(_codes(table, chosen[np.argsort(-total, kind="stable")]))
        found.append(np.concatenate(codes))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` largest scores of each row, ties to the smaller id."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        row, column = np.nonzero(scores >= least[:, None])
    else:
        row, column = (x.ravel() for x in np.indices(scores.shape))
    order = np.lexsort([ids[column], -scores[row, column], row])
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def _fitted(classes: DataFrame, queries: DataFrame, hashing: Hashing, k: int, recall: float) -> Hashing:
    """Look up the neighbours of some queries among all vectors, and see how far they must look to find enough of them."""
    sample = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(SAMPLE).toPandas()
    vectors = np.array(sample["vector"].tolist())
    own = sample["query_id"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = _matrix(batch.column("vector")), batch.column("vec_id").to_numpy()
            scores = vectors @ rows.T
            scores[own[:, None] == ids] = -np.inf
            query, row = _best(scores, ids, k)
            at = hashing.project(rows[row]).reshape(len(row), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(scores[query, row]), pa.array(list(at), pa.list_(pa.float64()))], ["query", "score", "at"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    near = (classes.mapInArrow(compare, "query long, score double, at array<double>").where("score > -double('inf')")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).toPandas())
    if near.empty:
        return hashing.first(0)
    query = near["query"].to_numpy()
    lengths = np.linalg.norm(vectors, axis=1)[query] * hashing.longest
    hashing = replace(hashing, closeness=float(np.clip(near["score"] / lengths, 0, 1).mean()))
    at = hashing.project(vectors, query=True)
    found = np.array(near["at"].tolist()).reshape(len(near), TABLES, -1)
    for count in range(at.shape[2], -1, -1):
        fitted, start = hashing.first(count), at[:, :, :count]
        options = (np.floor(start / CELL)[:, None] + np.arange(-3, 4)[:, None, None])
        most = fitted.chances(start[:, None], options).max(axis=1)
        chance = (fitted.chances(start[query], np.floor(found[:, :, :count] / CELL)) - most[query]).sum(axis=2).max(axis=1)
        fitted = replace(fitted, depth=float(np.quantile(chance, 1 - recall, method="lower")) - 1e-9)
        if not count or np.mean([len(codes) for codes in visited(fitted, start)]) <= VISITS:
            return fitted


def _compare(k: int) -> Callable:
    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not rows.num_rows or not queries.num_rows:
            return kind.empty_table()
        vectors, ids = _matrix(rows.column("vector").combine_chunks()), rows.column("vec_id").to_numpy()
        copies = rows.column("ids").combine_chunks()
        starts, every = copies.offsets.to_numpy(), copies.values.to_numpy()
        tables = []
        for start in range(0, queries.num_rows, 256):
            part = queries.slice(start, 256)
            asked, own = _matrix(part.column("vector").combine_chunks()), part.column("query_id").to_numpy()
            query, row = _best(asked @ vectors.T, ids, k + 1)
            score = np.einsum("ij,ij->i", asked[query], vectors[row])
            times = starts[row + 1] - starts[row]
            place = np.repeat(starts[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
            query, score, found = np.repeat(query, times), np.repeat(score, times), every[place]
            other = found != own[query]
            query, score, found = query[other], score[other], found[other]
            order = np.lexsort([found, -score, query])
            query, score, found = query[order], score[order], found[order]
            keep = np.arange(len(query)) - np.searchsorted(query, query) < k
            tables.append(pa.table([own[query[keep]], found[keep], score[keep]], schema=kind))
        return pa.concat_tables(tables)
    return compare


def _search(held: DataFrame, visits: DataFrame, unit_rows: int, k: int) -> DataFrame:
    """Compare queries with the rows of their buckets, in units of bounded size on both sides."""
    rows = held.groupBy("code").agg(F.ceil(F.count("*") / unit_rows).alias("blocks"))
    asked = visits.groupBy("code").agg(F.ceil(F.count("*") / unit_rows).alias("query_blocks"))
    sizes = stored(rows.join(asked, "code"), "bucket-sizes")

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(key), own).alias("own")
        df = df.join(sizes, "code").select("*", mine, F.explode(F.sequence(F.lit(1), F.col(other))).alias("other"))
        return df.drop("blocks", "query_blocks")

    left = dealt(held, "vec_id", "blocks", "query_blocks").withColumn("unit", F.xxhash64("code", "own", "other"))
    right = dealt(visits, "query_id", "query_blocks", "blocks").withColumn("unit", F.xxhash64("code", F.col("other") - 1, F.col("own") + 1))
    found = left.select("unit", "vec_id", "ids", "vector").groupBy("unit").cogroup(
        right.select("unit", "query_id", "vector").groupBy("unit")).applyInArrow(_compare(k), "query_id long, vec_id long, score double")
    return stored(found, "found-neighbours")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """For each query the ``k`` other rows with the largest inner products.

    ``vectors`` has a unique ``vec_id`` (long) and ``vector`` (array of doubles, all finite and
    of one length); ``is_query`` tells the queries.  Zero vectors take no part.  Of all true
    neighbours about the share ``recall`` is found.  Returns ``query_id``, ``rank`` (from 1, ties
    to the smaller id), ``vec_id`` and ``score``: always ``k`` rows per query, or all others if there are fewer.

    Equal vectors are indexed once, with their ``k + 1`` smallest ids: no others can be among the ``k`` nearest.
    """
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    classes = stored(vectors.select("vec_id", "vector").withColumn("place", F.row_number().over(copies)).where(F.col("place") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                     .select(F.col("ids")[0].alias("vec_id"), "ids", "vector"), "vector-classes")
    queries = stored(vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "vector"), "queries")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest, size = classes.agg(F.count("*"), F.max(length), F.max(F.size("vector"))).first()
    if not count or queries.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashing = _fitted(classes, queries, Hashing.of(size, longest, max(0, ceil(log2(count / BUCKET)))), k, recall)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(hashing.project(_matrix(batch.column("vector"))) / CELL)
            for table in range(TABLES):
                yield pa.RecordBatch.from_arrays([pa.array(_codes(table, cells[:, table])), *batch.columns], ["code", *batch.schema.names])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                codes = visited(hashing, hashing.project(_matrix(part.column("vector")), query=True))
                times = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(codes)), *part.take(pa.array(times)).columns], ["code", *part.schema.names])

    held = classes.mapInArrow(index, "code long, vec_id long, ids array<long>, vector array<double>")
    visits = queries.mapInArrow(visit, "code long, query_id long, vector array<double>")
    unit_rows = max(1, UNIT_NUMBERS // size)
    found = _search(held, visits, unit_rows, k)
    # Queries whose buckets hold too few rows look into all buckets of one table.
    full = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k).select("query_id")
    short = stored(queries.join(full, "query_id", "left_anti"), "short-queries")
    if not short.isEmpty():
        whole = classes.withColumn("code", F.pmod(F.xxhash64("vec_id"), F.lit(ceil(count / unit_rows))))
        everywhere = short.withColumn("code", F.explode(F.sequence(F.lit(0), F.lit(ceil(count / unit_rows) - 1))))
        found = found.unionByName(_search(whole, everywhere, unit_rows, k))
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
