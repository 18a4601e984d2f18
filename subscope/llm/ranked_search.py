"""Rank documents for short queries with an FP-tree of the documents.

A document is reduced to the terms that any query holds, most frequent first.  In a
tree over these lists, documents that begin alike share a path.  Every subtree keeps
the largest term frequencies and the smallest length penalty below it, which bound the
score of all its documents.  A depth-first search per query follows the most promising
branch first and leaves out those that cannot reach the best documents found so far.

Scores are integers, so equal documents have equal scores wherever they are computed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.llm.scratch import Scratch, documents

#: Queries that are searched together, and documents of one tree.
BLOCK, TREE = 1000, 4096
#: Documents below which a subtree is scored as a whole.
LEAF = 64
#: ASCII letters in lower case, digits as they are, and all other ASCII as blanks.
TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)

Query = tuple[np.ndarray, np.ndarray]


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII,
    with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def weight(size: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``size`` documents hold."""
    return math.floor(1000 * math.log((2 * size + 2) / (2 * holding + 1)))


def gains(weights: np.ndarray, counts: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Scores of rows of term counts; more occurrences or a smaller penalty never
    lower them, so the maxima and the minimum of a group bound its scores."""
    counts = counts.astype(np.int64)
    return (weights * ((1_000_000_000 * counts) // (1000 * counts + 12 * penalty[:, None]))).sum(axis=1)


class Tree:
    """FP-tree over documents given as term lists, most frequent term first.

    Documents are sorted by these lists, so that a subtree is a range of them.
    """

    def __init__(self, ids: np.ndarray, penalty: np.ndarray, lists: list[np.ndarray], counts: list[np.ndarray], width: int):
        paths = [x.astype(">u4").tobytes() for x in lists]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.ids, self.penalty = ids[order], penalty[order]
        self.paths = [lists[i] for i in order]
        self.counts = np.zeros((len(ids), width), np.int32)
        for row, i in enumerate(order):
            self.counts[row, lists[i]] = counts[i]
        self.nodes: list[tuple[int, int]] = []
        self.children: list[np.ndarray] = []
        self._grow(0, len(ids))
        starts = [self.counts[a:b].max(axis=0) for a, b in self.nodes]
        self.most = np.array(starts)
        self.least = np.array([self.penalty[a:b].min() for a, b in self.nodes])

    def _grow(self, start: int, end: int) -> None:
        """Number the subtrees of a range of documents, without recursion: a path may
        be as long as a document."""
        self.nodes.append((start, end))
        self.children.append(np.empty(0, np.int64))
        open_nodes = [(0, 0)]
        while open_nodes:
            node, depth = open_nodes.pop()
            start, end = self.nodes[node]
            if end - start <= LEAF:
                continue
            # Copies end together; shared terms lead on until the documents part.
            first, last = self.paths[start], self.paths[end - 1]
            while depth < min(len(first), len(last)) and first[depth] == last[depth]:
                depth += 1
            if depth >= len(last):
                continue
            after = np.array([p[depth] if len(p) > depth else -1 for p in self.paths[start:end]])
            cuts = [start, *(start + 1 + np.flatnonzero(np.diff(after))), end]
            below = range(len(self.nodes), len(self.nodes) + len(cuts) - 1)
            self.nodes.extend(zip(cuts, cuts[1:]))
            self.children.extend(np.empty(0, np.int64) for _ in below)
            self.children[node] = np.array(below)
            open_nodes.extend((child, depth + 1) for child in below)

    def search(self, query: Query, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``best``, pairs of (minus score, id), with this tree's documents."""
        held, weights = query
        todo = [(math.inf, 0)]
        while todo:
            bound, node = todo.pop()
            # A document with the last score could still win by its smaller id.
            least = -best[k - 1][0] if len(best) >= k else 1
            if bound < least:
                continue
            below = self.children[node]
            if len(below):
                bounds = gains(weights, self.most[np.ix_(below, held)], self.least[below])
                order = np.argsort(bounds, kind="stable")
                order = order[bounds[order] >= least]
                todo.extend(zip(bounds[order].tolist(), below[order].tolist()))
                continue
            start, end = self.nodes[node]
            scores = gains(weights, self.counts[start:end, held], self.penalty[start:end])
            rows = np.flatnonzero(scores >= least)
            if len(rows):
                found = zip((-scores[rows]).tolist(), self.ids[start:end][rows].tolist())
                best = sorted([*best, *found])[:k]
        return best


def rank_documents(docs: DataFrame, queries: DataFrame, scratch: Scratch, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each query, best first.

    ``docs`` has doc_id (long) and text, ``queries`` item_id and text; other columns are
    ignored.  Returns ``(item_id, rank, doc_id, score)`` for documents that share a
    term with the query; equal scores rank by ascending doc_id.  Scores weigh rare
    terms and short documents higher, as BM25 does, in whole numbers.

    A null text has no terms; queries without terms find nothing, and documents without
    terms do not count towards the statistics.  Documents without an id count there but
    are not listed.  Repeated documents are ranked like any others, repeated queries
    once.  An empty table on either side gives no rows.

    Queries are read in blocks of 1,000; for each, one pass over all texts keeps the
    documents' term counts, and the search reads those.
    """
    found = scratch.spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    asked = queries.select(F.col("item_id").cast("long"), "text").distinct()
    block = []
    for row in asked.toLocalIterator():
        block.append((row.item_id, Counter(terms(row.text))))
        if len(block) == BLOCK:
            found = found.union(_rank_block(docs, block, scratch, k))
            block = []
    return found.union(_rank_block(docs, block, scratch, k)) if block else found


def _rank_block(docs: DataFrame, block: list[tuple[int, Counter]], scratch: Scratch, k: int) -> DataFrame:
    names = {term: i for i, term in enumerate(sorted({term for _, query in block for term in query}))}
    reduced = scratch.keep(_reduced(docs, names))
    size, length = reduced.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    holding = dict.fromkeys(range(len(names)), 0)
    holding.update(reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    place = np.empty(len(names), np.int64)
    place[sorted(holding, key=lambda t: (-holding[t], t))] = np.arange(len(names))
    asked = []
    for _, query in block:
        known = [(names[t], n) for t, n in query.items() if holding[names[t]]]
        held = [(place[i], n * weight(size, holding[i])) for i, n in known]
        asked.append(tuple(np.array(x, np.int64) for x in zip(*held)) if held else None)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            for at in range(0, len(batch), TREE):
                part = batch.iloc[at : at + TREE]
                orders = [np.argsort(place[t]) for t in part["terms"]]
                n = part["length"].to_numpy(np.int64)
                tree = Tree(
                    part["doc_id"].to_numpy(np.int64),
                    75 + (25 * n * size) // length,
                    [place[t][o] for t, o in zip(part["terms"], orders)],
                    [c[o] for c, o in zip(part["counts"], orders)],
                    len(names),
                )
                best = [tree.search(q, k, b) if q else b for q, b in zip(asked, best)]
        rows = [(i, doc, -score) for i, listed in enumerate(best) for score, doc in listed]
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    listed = reduced.where("doc_id is not null and size(terms) > 0")
    tops = listed.coalesce(2 * scratch.spark.sparkContext.defaultParallelism).mapInPandas(
        search, "query int, doc_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ids = scratch.spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query int, item_id long")
    tops = scratch.keep(tops.withColumn("rank", rank).where(F.col("rank") <= k))
    return tops.join(ids, "query").select("item_id", "rank", "doc_id", "score")


def _reduced(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """``(doc_id, length, terms, counts)``: all terms of each document counted, and how
    often it holds each wanted one."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = terms(text)
                counts = Counter(filter(wanted.__contains__, found))
                rows.append((doc_id, len(found), [wanted[t] for t in counts], list(counts.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        reduce, "doc_id long, length long, terms array<int>, counts array<int>"
    )


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return rank_documents(documents(spark, folder), items, Scratch(spark, "ranked-search"))
