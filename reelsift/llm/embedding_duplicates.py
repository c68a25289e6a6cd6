"""Near-duplicate embeddings: cross-polytope hashing after fast Hadamard rotations.

A table hashes a vector by ``ROTATIONS`` random rotations (signs, then a Hadamard
transform, three times over), each giving the nearest signed axis.  Runner-up axes give
further probes, so a vector stands in several buckets of each table.  At a cosine of 0.9
two 64-dimensional vectors share a bucket of one table with a chance above 0.7, so with
``TABLES`` tables about three pairs in a million are missed; closer pairs fare better.
All pairs that share a bucket are verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.components import Forest, components
from reelsift.llm.stored import stored
from reelsift.llm.units import by_unit, whole_units, work_units

TABLES, ROTATIONS, PROBES, RUNNERS_UP = 10, 3, 8, 4
BLOCK = 512


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the row length is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each vector: TABLES x PROBES codes, those of one table side by side."""
    if not len(vectors):
        return np.zeros((0, TABLES * PROBES), np.int64)
    size = vectors.shape[1]
    width = max(8, 1 << (size - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :size] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    choices = np.array(list(product(range(RUNNERS_UP), repeat=ROTATIONS)))
    codes = []
    for table in range(TABLES):
        loss, code = 0.0, np.full(len(vectors), table * 1_000_003 + size, np.int64)[:, None]
        for rotation in range(ROTATIONS):
            signs = np.random.default_rng([table, rotation]).choice([-1.0, 1.0], (3, width))
            turned = padded
            for sign in signs:
                turned = _hadamard(turned * sign)
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :RUNNERS_UP]
            value = np.take_along_axis(turned, best, axis=1)
            loss = loss + (np.abs(value[:, :1]) - np.abs(value))[:, choices[:, rotation]]
            code = code * (2 * width) + (2 * best + (value > 0))[:, choices[:, rotation]]
        probes = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        codes.append(np.take_along_axis(code, probes, axis=1))
    return np.concatenate(codes, axis=1)


def _usable(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Positions and values of the finite nonzero vectors, by their length."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = column.value_lengths().fill_null(0).to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False)  # null components become NaN
    ends = np.cumsum(lengths)
    found = {}
    for size in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == size)
        vectors = values[(ends[rows] - size)[:, None] + np.arange(size)] + 0.0  # no negative zeros
        with np.errstate(over="ignore", invalid="ignore"):
            good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            scale = np.abs(vectors).max(axis=1, keepdims=True, initial=0.0)
        if good.any():
            found[size] = rows[good], vectors[good] / scale[good]
    return found


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1024):
            batch = whole.slice(start, 1024)
            keys: list = [None] * batch.num_rows
            codes: list = [None] * batch.num_rows
            for rows, vectors in _usable(batch.column("vector")).values():
                for i, vector, code in zip(rows.tolist(), vectors, bucket_codes(vectors), strict=True):
                    keys[i], codes[i] = blake2b(vector.tobytes(), digest_size=16).digest(), code
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(keys, pa.binary()), pa.array(codes, pa.list_(pa.int64())), batch.column("vector")],
                ["vec_id", "vector_key", "codes", "vector"])


def _close_pairs(unit: np.ndarray, vectors: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the similar pairs within each unit; each step compares every row with the one ``step`` on."""
    left, step = np.arange(len(unit)), 0
    while len(left):
        step += 1
        left = left[left + step < len(unit)]
        left = left[unit[left] == unit[left + step]]
        close = left[np.einsum("ij,ij->i", vectors[left], vectors[left + step]) >= least]
        yield close, close + step


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket that each pair shares in the first table where it shares any."""
    found = np.full(len(a), -1)
    for table in range(TABLES):
        left = np.flatnonzero(found < 0)
        mine, theirs = (x[left, table * PROBES: (table + 1) * PROBES] for x in (a, b))
        shared = np.where((mine[:, :, None] == theirs[:, None, :]).any(axis=2), mine, np.iinfo(np.int64).max).min(axis=1)
        some = shared < np.iinfo(np.int64).max
        found[left[some]] = shared[some]
    return found


def _verify(least: float) -> Callable:
    """Find the links of each unit.  A pair counts once: in the first bucket that its two vectors share."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            unit, code, ids, copies, block, across = (
                table.column(c).to_numpy() for c in ("unit", "code", "vec_id", "copies", "block", "across"))
            links, joined = np.zeros(len(ids), np.int64), Forest()
            for rows, given in _usable(table.column("vector").combine_chunks()).values():
                vectors = given / np.linalg.norm(given, axis=1, keepdims=True)
                close = [np.concatenate(side) for side in zip(*_close_pairs(unit[rows], vectors, least), strict=True)]
                if not close:
                    continue
                x, y = close
                right = (block[rows[x]] != block[rows[y]]) == across[rows[x]]
                x, y = x[right], y[right]
                used, place = np.unique(np.concatenate([x, y]), return_inverse=True)
                codes = bucket_codes(given[used])  # as for the stored codes: rounding decides between tied axes
                for first in range(0, len(x), 1 << 14):
                    part = slice(first, first + (1 << 14))
                    shared = _first_shared(codes[place[: len(x)][part]], codes[place[len(x):][part]])
                    here = shared == code[rows[x[part]]]
                    a, b = rows[x[part][here]], rows[y[part][here]]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    joined.join(ids[a].tolist(), ids[b].tolist())
            some = links > 0
            roots = pa.array([joined.root(i) for i in ids[some].tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), roots, pa.array(links[some])], ["a", "b", "links"])
    return verify


def similar_vectors(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    ``embeddings`` has a unique ``vec_id`` (long) and ``embedding`` (array of numbers).
    Returns one row per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` that links lead to) and ``kept``, whether that
    is the vector itself.  Null and zero vectors, and those with a null or non-finite
    component, link with nothing; nor do vectors of different lengths.  Equal vectors are
    handled as one and counted one by one.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    kind = vectors.schema["vector"].dataType.simpleString()
    signed = stored(vectors.mapInArrow(_sign, f"vec_id long, vector_key binary, codes array<long>, vector {kind}"), "vector-buckets")
    classes = stored(signed.where("vector_key is not null").groupBy("vector_key").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vector-classes")
    one = signed.join(classes.select(F.col("class_id").alias("vec_id"), "copies"), "vec_id")
    held = one.select("vec_id", F.explode("codes").alias("code"))
    shared = held.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select("code")
    meetings = stored(held.join(shared, "code"), "vector-meetings")
    units = work_units(meetings.withColumn("bucket", F.col("code")), "bucket", "vec_id", BLOCK, "code")
    found = stored(by_unit(units.join(one.select("vec_id", "copies", "vector"), "vec_id")).mapInArrow(
        _verify(least), "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    linked = components(found).withColumnRenamed("node", "class_id")
    labels = classes.join(counts, "class_id", "left").join(linked, "class_id", "left").select(
        "vector_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "class_id").alias("component_id"))
    result = signed.select("vec_id", "vector_key").join(labels, "vector_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
