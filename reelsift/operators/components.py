"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns ``a`` and ``b``) with the smallest node it is connected to: ``(node, component)``.

    Rounds of two steps hang every node's neighbours under the smallest of them: first the larger
    neighbours, then the smaller ones.  Each is a minimum per node and a join, and the rounds end
    once nothing moves, after about as many as the logarithm of the longest path.  Null ends and
    loops are left out.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("below"))
                    .where("a IS NOT NULL AND b IS NOT NULL AND node != below").distinct(), "edges")
    digest = None
    while digest != (digest := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "below").cast("decimal(38,0)"))).first()):
        ends = edges.unionAll(edges.select(F.col("below").alias("node"), F.col("node").alias("below")))
        least = ends.groupBy("node").agg(F.least("node", F.min("below")).alias("least"))
        hung = ends.where("below > node").join(least, "node").select(F.col("below").alias("node"), F.col("least").alias("below")).distinct()
        least = hung.groupBy("node").agg(F.min("below").alias("least"))
        moved = hung.join(least, "node").where("below != least").select(F.col("below").alias("node"), F.col("least").alias("below"))
        edges = written(moved.unionAll(least.select("node", F.col("least").alias("below"))).distinct(), "edges")
    roots = edges.select(F.col("below").alias("node"), F.col("below").alias("component")).distinct()
    return edges.select("node", F.col("below").alias("component")).unionAll(roots)
