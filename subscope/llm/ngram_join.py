"""Similarity join on word n-grams by T-occurrence search.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  A text of n shingles can only link with texts that hold at least
T = threshold * n of them, so the search asks which texts occur in T or more of
the inverted lists of its shingles.  DivideSkip answers it: the short lists are
merged and counted, and only texts that occur in enough of them are looked up in
the few long lists by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.blocks import blocks, links
from subscope.llm.components import connected_components
from subscope.llm.scratch import Scratch, documents
from subscope.llm.shingles import MinHash, set_digest, shingle_set, text_slices, word_hashes

#: Chance that two linked texts share no blocking key.
MISSED = 1e-7
#: Weight of a binary search against a merge step when lists are divided.
PROBE_WEIGHT = 0.05


def ngram_components(
    docs: DataFrame, scratch: Scratch, width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word shingles overlap.

    ``docs`` has doc_id (long) and text; other columns are ignored.  Returns
    ``(doc_id, n_shingles, component_id)``, one row per row of ``docs``:
    component_id is the smallest doc_id reachable over links, and two documents
    link when 100 * intersection >= percent * union of their shingle sets.

    A null text, or one without words, has no shingles and forms a component of
    its own; fewer than ``width`` words make one shingle.  Repeated rows link with
    each other like any copies.  A row with a null doc_id takes part, and its
    component_id is null only if all of its component's ids are.

    Copies with equal sets are reduced to one before anything is compared, so
    large groups of exact copies cost one row each.
    """
    hashing = MinHash.for_recall(percent / 100, 5, MISSED)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(word_hashes(text), width)
                rows.append((doc_id, len(shingles), set_digest(shingles), hashing.keys(shingles)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "keys"]).astype(
                {"doc_id": "Int64"}
            )

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            found = [shingle_set(word_hashes(text), width) for text in batch["text"]]
            same = np.array([set_digest(s) for s in found], np.int64) == batch["node"].to_numpy()
            batch = batch.drop(columns="text").assign(shingles=[s.tobytes() for s in found])
            yield batch.loc[same, ["node", "block", "piece", "pieces", "shingles"]]

    docs = docs.select("doc_id", "text")
    described = scratch.keep(
        docs.mapInPandas(describe, "doc_id long, n_shingles long, node long, keys array<long>")
    )
    distinct = described.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")
    )
    found = scratch.keep(blocks(distinct.select("node", F.explode("keys").alias("key")), scratch))
    of_blocks = found.join(distinct.select("node", "doc_id"), "node")
    texts = (
        of_blocks.withColumnRenamed("doc_id", "of")
        .join(docs, F.col("of").eqNullSafe(F.col("doc_id")))
        .select("node", "block", "piece", "pieces", "text")
        .mapInPandas(sets, "node long, block long, piece long, pieces long, shingles binary")
    )
    edges = links(texts, lambda left, right: divide_skip(left, right, percent))
    linked = scratch.keep(connected_components(edges, scratch))
    return _with_components(described, linked)


def first_of_each_group(docs: DataFrame, scratch: Scratch, **rule: int) -> DataFrame:
    """``docs`` with one row per group of ``ngram_components``.

    The row with the smallest doc_id stays; of several such rows, the one whose text
    has the smallest hash, then one of its copies.  Rows without words are no copies
    of each other and stay.  ``rule`` sets the shingle width and the similarity.  All
    columns are kept as they are.
    """
    # Rows are told apart by id and text, since ids may be null or repeat.
    key = F.xxhash64("doc_id", "text")
    nodes = docs.select(key.alias("doc_id"), "text", F.col("doc_id").alias("id"))
    groups = ngram_components(nodes.select("doc_id", "text"), scratch, **rule)
    ids = nodes.select("doc_id", "id").distinct()
    order = F.struct(F.col("id").isNull(), "id", "doc_id")
    groups = scratch.keep(groups.where("n_shingles > 0").distinct().join(ids, "doc_id"))
    firsts = groups.groupBy("component_id").agg(F.min(order).alias("first"))
    later = groups.select("doc_id").join(
        firsts.select(F.col("first.doc_id").alias("doc_id")), "doc_id", "left_anti"
    )
    later = later.select(F.col("doc_id").alias("later"))
    kept = docs.join(later, key == later.later, "left_anti")
    return _one_of_equal_rows(kept, scratch)


def _one_of_equal_rows(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop further rows with the same id and text, where the text has words."""
    kept = scratch.keep(docs)
    repeated = (
        kept.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .groupBy("doc_id", F.xxhash64("text").alias("key"))
        .count()
        .where("count > 1")
        .select(F.xxhash64("doc_id", "key").alias("repeated"))
    )
    key = F.xxhash64(kept.doc_id, F.xxhash64(kept.text))
    # The columns of ``docs`` travel as one, so their names clash with none of these.
    row = F.struct(*(kept[c] for c in kept.columns)).alias("row")
    marked = kept.join(repeated, key == repeated.repeated, "left").select(row, repeated.repeated.alias("mark"))
    once = marked.where("mark is null")
    return once.union(marked.where("mark is not null").dropDuplicates(["mark"])).select("row.*")


def _with_components(described: DataFrame, linked: DataFrame) -> DataFrame:
    """Name each component after its smallest doc_id."""
    least = described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    grouped = least.join(linked, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    of_node = grouped.join(names, "component").select("node", "component_id")
    return described.select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")
    ).join(of_node, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def divide_skip(
    left: list[np.ndarray], right: list[np.ndarray] | None, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield (i, j) for the linked sets left[i] and right[j].

    ``right`` None compares the left sets among themselves, each pair once.
    """
    held = left if right is None else right
    sizes = np.array([len(s) for s in held], np.int64)
    owner = np.repeat(np.arange(len(held)), sizes)
    values = np.concatenate(held)
    order = np.lexsort((owner, values))
    values, owner = values[order], owner[order]
    terms, starts = np.unique(values, return_index=True)
    ends = np.append(starts[1:], len(values))
    # (list, text) pairs in one sorted array: a long list is probed by binary search.
    entries = np.repeat(np.arange(len(terms)), ends - starts) * len(held) + owner
    for i, query in enumerate(left):
        least = -(-percent * len(query) // 100)
        at = np.searchsorted(terms, query)
        at[at == len(terms)] = 0
        at = at[terms[at] == query]
        if len(at) < least:
            continue
        lengths = ends[at] - starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        longest = min(least - 1, int(least / (PROBE_WEIGHT * np.log2(lengths.max() + 1) + 1)))
        short, long = at[: len(at) - longest], at[len(at) - longest :]
        merged = np.concatenate([owner[starts[t] : ends[t]] for t in short])
        counts = np.bincount(merged, minlength=len(held))
        candidates = np.flatnonzero(counts >= least - longest)
        if right is None:
            candidates = candidates[candidates > i]
        if not len(candidates):
            continue
        probes = (long[:, None] * len(held) + candidates).ravel()
        where = np.searchsorted(entries, probes)
        where[where == len(entries)] = 0
        hits = (entries[where] == probes).reshape(len(long), len(candidates)).sum(axis=0)
        common = counts[candidates] + hits
        union = len(query) + sizes[candidates] - common
        for j in candidates[100 * common >= percent * union]:
            yield i, int(j)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return ngram_components(
        documents(spark, folder), Scratch(spark, "ngram-join"), width=4, percent=85
    )
