"""Compress vectors to short codes: k-means codebooks per part, sped up by metric trees.

Vectors are cut into parts, and each part position has a codebook of its own.  The parts
of a few thousand vectors at a time form a metric tree, built once from the middle out:
about as many anchors as the square root of the parts, each with a tree of its own below,
and joined in pairs above.  Every ball of the tree holds the sum and the count of its parts.
In each round a ball hands the entries that could be nearest to its parts on to its two
halves.  A ball left with one entry is wholly its own: it adds its sum at once, however
many parts it holds.  This gives the same codebooks as comparing all parts with all entries.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.stored import stored

#: Vectors whose parts share a tree, and parts that a ball need not divide.
BLOCK, LEAF = 2048, 32


class Ball(NamedTuple):
    rows: np.ndarray
    total: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, ...] = ()


def _ball(points: np.ndarray, rows: np.ndarray, *halves: Ball) -> Ball:
    own = points[rows]
    total = own.sum(axis=0)
    centre = total / len(rows)
    return Ball(rows, total, centre, float(np.sqrt(np.square(own - centre).sum(axis=1).max())), halves)


def _anchors(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Divide rows among anchors.  Each new anchor is the row farthest from its own, and takes the rows nearer to it."""
    own = np.zeros(len(rows), np.int64)
    at = [points[rows[0]]]
    away = np.linalg.norm(points[rows] - at[0], axis=1)
    while len(at) <= isqrt(len(rows)) and away.max() > 0:
        new = points[rows[away.argmax()]]
        apart = np.linalg.norm(np.array(at) - new, axis=1)
        maybe = np.flatnonzero(2 * away >= apart[own])  # rows closer to their anchor than half way can't be nearer to the new one
        distance = np.linalg.norm(points[rows[maybe]] - new, axis=1)
        nearer = distance < away[maybe]
        own[maybe[nearer]], away[maybe[nearer]] = len(at), distance[nearer]
        at.append(new)
    return [rows[own == anchor] for anchor in range(len(at)) if (own == anchor).any()]


def ball_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """A metric tree over the rows of ``points``."""
    rows = np.arange(len(points)) if rows is None else rows
    groups = _anchors(points, rows) if len(rows) > LEAF else [rows]
    if len(groups) == 1:
        return _ball(points, rows)
    balls = [ball_tree(points, group) for group in groups]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    across = np.linalg.norm(centres[:, None] - centres, axis=2) + radii[:, None] + radii
    np.fill_diagonal(across, np.inf)
    for _ in range(len(balls) - 1):  # join the two balls that fit into the smallest one
        a, b = np.unravel_index(across.argmin(), across.shape)
        both = balls[a] = _ball(points, np.concatenate([balls[a].rows, balls[b].rows]), balls[a], balls[b])
        centres[a], radii[a] = both.centre, both.radius
        across[b], across[:, b] = np.inf, np.inf
        gone = np.isinf(across[a])
        across[a] = np.where(gone, np.inf, np.linalg.norm(centres - both.centre, axis=1) + radii + both.radius)
        across[:, a] = across[a]
    return both


class Codebook:
    """The entries of one part position, ready to be matched with balls."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries.astype(float)
        self.squares = np.square(self.entries).sum(axis=1)
        self.apart = np.linalg.norm(self.entries[:, None] - self.entries, axis=2)
        # Of equal entries the first one gets all parts.
        self.first = np.sort(np.unique(self.entries, axis=0, return_index=True)[1])

    def owners(self, ball: Ball, points: np.ndarray, candidates: np.ndarray | None = None) -> Iterator[tuple[Ball | np.ndarray, int | np.ndarray]]:
        """Balls with the entry that owns them, and rows of undivided balls with an entry each."""
        candidates = self.first if candidates is None else candidates
        distance = np.square(self.entries[candidates] - ball.centre).sum(axis=1)
        best = int(distance.argmin())
        # An entry is out if the ball lies on the nearest entry's side of the plane half way between the two.
        slack = 1e-9 * (1 + distance + distance[best])
        candidates = candidates[distance - distance[best] <= 2 * ball.radius * self.apart[candidates[best], candidates] + slack]
        if len(candidates) == 1:
            yield ball, int(candidates[0])
        elif ball.halves:
            for half in ball.halves:
                yield from self.owners(half, points, candidates)
        else:
            near = self.squares[candidates] - 2 * points[ball.rows] @ self.entries[candidates].T
            yield ball.rows, candidates[near.argmin(axis=1)]


def _grow(parts: int) -> Callable:
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            values = np.pad(values, ((0, 0), (0, -values.shape[1] % parts)))
            width = values.shape[1] // parts
            if width * int(np.abs(values).max()) ** 2 >= 1 << 50:
                raise ValueError("components are too large to be compared exactly")
            points = [np.ascontiguousarray(values[:, k * width: (k + 1) * width], dtype=float) for k in range(parts)]
            trees = pickle.dumps([(own.astype(np.int32), ball_tree(own)) for own in points])
            rows = pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table.column("row").combine_chunks())
            return pa.RecordBatch.from_arrays([rows, pa.array([trees], pa.binary())], ["rows", "trees"])

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                held.append(batch.slice(start, BLOCK))
                if sum(b.num_rows for b in held) >= BLOCK:
                    yield block()
                    held.clear()
        if held:
            yield block()
    return grow


def _sums(codebooks: np.ndarray) -> Callable:
    """Per part position and entry, the number and the sum of the parts nearest to it, one row for each that has any."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, (points, tree) in enumerate(pickle.loads(trees.as_py())):
                    for ball, entry in books[part].owners(tree, points):
                        if isinstance(ball, Ball):
                            totals[part, entry] += ball.total.astype(np.int64)
                            counts[part, entry] += len(ball.rows)
                        else:
                            np.add.at(totals[part], entry, points[ball])
                            np.add.at(counts[part], entry, 1)
        part, entry = np.nonzero(counts)
        sums = totals[part, entry]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * codebooks.shape[2], pa.int32()), sums.ravel())],
            ["part", "entry", "parts", "total"])
    return add


def _codes(codebooks: np.ndarray) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        for batch in batches:
            for place, trees in enumerate(batch.column("trees")):
                rows = batch.column("rows")[place].values
                codes, errors = np.zeros((len(rows), len(books)), np.uint8), np.zeros(len(rows), np.int64)
                for part, (points, tree) in enumerate(pickle.loads(trees.as_py())):
                    for ball, entry in books[part].owners(tree, points):
                        codes[ball.rows if isinstance(ball, Ball) else ball, part] = entry
                    errors += np.square(points - codebooks[part][codes[:, part]]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([rows, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], ["row", "code", "error"])
    return encode


def _updated(codebooks: np.ndarray, trees: DataFrame) -> np.ndarray:
    sums = trees.select("trees").mapInArrow(_sums(codebooks), "part int, entry int, parts long, total array<long>")
    merged = sums.select("part", "entry", "parts", F.posexplode("total").alias("place", "value")).groupBy(
        "part", "entry", "place").agg(F.sum("value").alias("value"), F.sum("parts").alias("parts"))
    found = merged.toPandas()
    codebooks = codebooks.copy()
    codebooks[found["part"], found["entry"], found["place"]] = found["value"] // found["parts"]
    return codebooks


def compressed_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Replace whole-number vectors by the indexes of their parts' nearest codebook entries.

    ``vectors`` has ``vec_id`` and ``vector`` (array of longs, all of one length, none null);
    if the parts can't be of equal length, zeros are added at the end.  Other columns are kept.
    A codebook starts as the parts of the vectors with the smallest ids, ``entries`` (256 at most)
    or as many as there are.  Each of ``rounds`` times every entry moves to the mean of the parts
    nearest to it, rounded down; entries without parts stay, and ties go to the lower index.

    Returns the rows with ``code`` (two hexadecimal digits per part) and ``error`` (the squared
    distance to the entries) instead of ``vector``, and the codebooks by part, entry and place.
    """
    rows = vectors.select(F.struct(*(c for c in vectors.columns if c != "vector")).alias("row"), "vector")
    kind = rows.schema["row"].dataType.simpleString()
    start = vectors.orderBy("vec_id").select("vector").limit(entries).toPandas()["vector"].tolist()
    codebooks = np.zeros((parts, 0, 0), np.int64)
    if start:
        values = np.array(start, np.int64)
        values = np.pad(values, ((0, 0), (0, -values.shape[1] % parts)))
        codebooks = np.ascontiguousarray(values.reshape(len(start), parts, -1).transpose(1, 0, 2))
    trees = stored(rows.mapInArrow(_grow(parts), f"rows array<{kind}>, trees binary"), "ball-trees")
    for _ in range(rounds if start else 0):
        codebooks = _updated(codebooks, trees)
    coded = trees.mapInArrow(_codes(codebooks), f"row {kind}, code string, error long")
    return coded.select("row.*", "code", "error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
