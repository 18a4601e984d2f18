"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it reaches.

    Returns ``(node, component)``, one row per node that has an edge to another
    node.  Nulls and self-loops are ignored.  Large-star and small-star steps
    alternate until the edges form one star per component: the number of rounds
    grows with the logarithm of the longest path.  A hub never gathers in one
    task: minima are pre-aggregated on the mappers, and each minimum joins back
    as a single row per node, so adaptive execution can split the hub's side.
    """
    stars = scratch.keep(
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("a is not null and b is not null and hi <> lo")
        .distinct()
    )
    while not _settled(stars):
        following = scratch.keep(_small_star(_large_star(stars)))
        scratch.drop(stars)
        stars = following
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _large_star(stars: DataFrame) -> DataFrame:
    """Connect each larger neighbour of a node to the node's smallest neighbour."""
    both = stars.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
        stars.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("hi"), F.least("least", "node").alias("lo"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = (
        stars.join(least, "hi")
        .where("lo <> least")
        .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    )
    return moved.union(least.select("hi", F.col("least").alias("lo"))).distinct()


def _settled(stars: DataFrame) -> bool:
    """Whether every node is either a centre or tied to exactly one centre."""
    ends = stars.select(F.col("hi").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        stars.select(F.col("lo").alias("node"), F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return nodes.where("below > 1 or (below = 1 and above = 1)").count() == 0
