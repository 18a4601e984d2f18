"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.session import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it reaches.

    Returns ``(node, component)``, one row per node with an edge to another node.
    Edges are moved to ever smaller neighbours until each component is one star, so
    the number of rounds grows with the logarithm of the longest chain.  Minima are
    aggregated before the shuffle: a node with very many edges is no single task.
    """
    tied = store(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    )
    while True:
        # Neighbours above a node move to the smallest node around it.
        around = tied.union(tied.select("to", "node"))
        lowest = around.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("lowest"))
        lifted = (
            around.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        )
        # A node keeps one edge, to its smallest neighbour; the others hang on that one too.
        best = lifted.groupBy("node").agg(F.min("to").alias("best"))
        moved = lifted.join(best, "node").where("to <> best").select(F.col("to").alias("node"), F.col("best").alias("to"))
        following = store(moved.union(best).distinct())
        if following.exceptAll(tied).isEmpty() and tied.exceptAll(following).isEmpty():
            roots = tied.select("to", "to").distinct()
            return tied.union(roots).toDF("node", "component")
        tied = following
