"""Exact similarity links among texts that share a blocking key.

Texts that share a key, directly or through others, form a block.  Blocks larger
than ``PIECE`` are cut into pieces, and every two pieces meet in one task, so no
task holds a whole block and each text is sent once per piece, not once per pair.
A task returns links that span its groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.components import connected_components
from subscope.llm.scratch import Scratch

#: Texts of a block that one task holds of either side.
PIECE = 512


def blocks(keyed: DataFrame, scratch: Scratch) -> DataFrame:
    """Group the nodes of ``keyed(node, key)`` that share keys.

    Returns ``(node, block, piece, pieces)`` for nodes that share a key with
    another node.
    """
    first = (
        keyed.groupBy("key")
        .agg(F.min("node").alias("first"), F.count("*").alias("nodes"))
        .where("nodes > 1")
    )
    edges = (
        keyed.join(first.select("key", "first"), "key")
        .where("node <> first")
        .select(F.col("node").alias("a"), F.col("first").alias("b"))
    )
    members = connected_components(edges, scratch)
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / PIECE).alias("pieces"))
    return members.join(sizes, "component").select(
        "node",
        F.col("component").alias("block"),
        F.pmod(F.xxhash64("node"), "pieces").alias("piece"),
        "pieces",
    )


Search = Callable[[list[np.ndarray], list[np.ndarray] | None], Iterator[tuple[int, int]]]


def links(sets: DataFrame, search: Search) -> DataFrame:
    """Edges ``(a, b)`` that span the linked nodes of every block.

    ``sets`` has node, block, piece, pieces and shingles (a binary column of
    sorted 64-bit hashes).  ``search(left, right)`` yields index pairs of linked
    sets; ``right`` is None where the left sets are compared among themselves.
    """
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        "block",
        F.least("piece", "other").alias("low"),
        F.greatest("piece", "other").alias("high"),
        "piece",
        "node",
        "shingles",
    )
    keys = ["block", "low", "high"]

    def search_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, keys):
            if len(group) < 2:
                continue
            nodes = group["node"].to_numpy()
            held = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
            left = np.flatnonzero(group["piece"] == group["low"].iloc[0])
            if group["low"].iloc[0] == group["high"].iloc[0]:
                right, pairs = left, search(held, None)
            else:
                right = np.flatnonzero(group["piece"] == group["high"].iloc[0])
                if not len(left) or not len(right):
                    continue
                pairs = search([held[i] for i in left], [held[i] for i in right])
            forest = Forest(len(group))
            found = [(nodes[left[i]], nodes[right[j]]) for i, j in pairs if forest.join(left[i], right[j])]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    return (
        met.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(search_all, "a long, b long")
    )


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """One frame per run of equal keys; the rows arrive sorted by the keys."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        new[0] = bool(rest) and tuple(rest[-1][keys].iloc[-1]) != tuple(batch[keys].iloc[0])
        cuts = [0, *np.flatnonzero(new), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if start or new[0]:
                if rest:
                    yield pd.concat(rest, ignore_index=True)
                rest = []
            if end > start:
                rest.append(batch.iloc[start:end])
    if rest:
        yield pd.concat(rest, ignore_index=True)


class Forest:
    """Disjoint sets over 0..size-1."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        """Unite two sets; False when they were one already."""
        x, y = self.root(x), self.root(y)
        self.parent[x] = y
        return x != y
