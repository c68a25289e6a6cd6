"""Connected components of an edge table, labelled by their smallest member."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.stored import stored


class Forest:
    """Sets of joined numbers, each under its smallest."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        up = self.up
        while (above := up.setdefault(x, x)) != x:
            up[x] = x = up[above]
        return x

    def join(self, left: list[int], right: list[int]) -> None:
        for a, b in zip(left, right, strict=True):
            a, b = self.root(a), self.root(b)
            if a != b:
                self.up[max(a, b)] = min(a, b)


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch's edges by as many or fewer that join the same nodes, each to its smallest."""
    for batch in batches:
        forest = Forest()
        forest.join(batch["a"].tolist(), batch["b"].tolist())
        rows = [(x, r) for x in forest.up if (r := forest.root(x)) != x]
        yield pd.DataFrame(rows, columns=["a", "b"]).astype("int64")


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (long columns ``a`` and ``b``, in any order) with its ``component_id``.

    In each round every node moves to its smallest neighbour and edges follow
    their ends, so the graph shrinks until no edge is left; a node's component is
    then where its moves ended.  All rounds are joins and partial minima, and each
    is written to the shared folder.  Null ends and self-loops are left out; nodes
    without another neighbour are not in the result.
    """
    schema = "a long, b long"
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    edges = stored(edges.mapInPandas(_forest, schema), "edges")
    moves = []
    while not edges.isEmpty():
        ends = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stored(ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to")), "moves")
        moves.append(move)
        left = move.select(F.col("node").alias("a"), F.col("to").alias("x"))
        right = move.select(F.col("node").alias("b"), F.col("to").alias("y"))
        edges = (edges.join(left, "a").join(right, "b").where("x != y")
                 .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
        edges = stored(edges.mapInPandas(_forest, schema), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    found = moves[-1].select("node", F.col("to").alias("component_id"))
    for move in reversed(moves[:-1]):
        later = found.select(F.col("node").alias("to"), F.col("component_id").alias("later"))
        found = move.join(later, "to", "left").select("node", F.coalesce("later", "to").alias("component_id"))
    return found
