"""Repeated paragraphs across documents, by MinHash banding.

One pass over the texts cuts two kinds of paragraphs.  Lines meet where a MinHash
band collides, and exact Jaccard similarity decides.  Short paragraphs of ten words
start where the words themselves say so, across line breaks, so that a passage
copied into the middle of other text gives the same ones again.  They have six
five-word shingles at most: two that differ share 5 of 7, less than 0.8, so only
equal ones are similar and they need no bands.

Connected paragraphs are one passage: its first occurrence stays, the rest are
removals.  Neighbouring short paragraphs are joined into stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.llm.blocks import blocks, links
from subscope.llm.characters import code_points
from subscope.llm.components import connected_components
from subscope.llm.scratch import Scratch, documents
from subscope.llm.shingles import MinHash, set_digest, shingle_set, shingles, text_slices, word_hashes

#: Chance that two similar lines share no band.
MISSED = 1e-3
#: Words of a short paragraph.
SHORT = 10
#: Neighbouring places of which at least one starts a short paragraph: a repeated
#: passage of SHORT + NEAR - 1 words always holds one.
NEAR = 15

PARAGRAPHS = "doc_id long, body long, paragraph int, start int, end int, word int, node long, keys array<long>"


def sliding(extreme: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Minimum or maximum of every ``size`` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = extreme(values[:-step], values[step:])
        width += step
    return values


def least_of_neighbours(hashes: np.ndarray, size: int) -> np.ndarray:
    """Places whose hash is the least of some ``size`` neighbours."""
    size = min(size, len(hashes))
    edge = np.zeros(size - 1, hashes.dtype)
    least = np.concatenate([edge, sliding(np.minimum, hashes, size), edge])
    return np.flatnonzero(sliding(np.maximum, least, size) == hashes)


def jaccard_links(
    left: list[np.ndarray], right: list[np.ndarray] | None, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield (i, j) for sets of at least ``percent`` Jaccard similarity.

    ``right`` None compares the left sets among themselves, each pair once.
    """
    held = left if right is None else right
    sizes = np.array([len(s) for s in held])
    order = np.argsort(values := np.concatenate(held), kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(held)), sizes)[order]
    for i, own in enumerate(left):
        start, end = np.searchsorted(values, own), np.searchsorted(values, own, "right")
        lengths = end - start
        places = np.arange(lengths.sum()) + np.repeat(start - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(owner[places], minlength=len(held))
        close = np.flatnonzero(100 * common >= percent * (len(own) + sizes - common))
        for j in close[close > i] if right is None else close:
            yield i, int(j)


def cut(docs: DataFrame, min_words: int = 20, width: int = 5, percent: int = 80) -> DataFrame:
    """Lines and short paragraphs of ``docs(doc_id, text)``.

    ``node`` names the shingles, ``body`` the text, and ``keys`` holds the MinHash
    bands of a line; it is null for a short paragraph.  Texts and lines under
    ``min_words`` words give none, null and empty texts included.
    """
    hashing = MinHash.for_recall(percent / 100, 2, MISSED)
    names = [field.split()[0] for field in PARAGRAPHS.split(", ")]

    def paragraphs(text: str) -> Iterator[tuple[np.ndarray, list[np.ndarray | None]]]:
        """Yield the columns from ``paragraph`` to ``node``, and the keys."""
        hashes = word_hashes(text)
        if len(hashes) < min_words:
            return
        points = code_points(text)
        inside = np.zeros(len(points) + 2, bool)
        inside[1:-1] = (points != 32) & (points - np.uint32(9) > 4)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end, breaks = edges[::2], edges[1::2], np.flatnonzero(points == 10)
        # Word at which each line starts; lines without words start where the next one does.
        opens = np.concatenate([[0], np.searchsorted(start, breaks), [len(start)]])
        number = np.flatnonzero(opens[1:] - opens[:-1] >= min_words)
        if len(number):
            first = opens[number]
            sets = [shingle_set(hashes[a:b], width) for a, b in zip(first, opens[number + 1])]
            bounds = np.concatenate([[-1], breaks, [len(points)]])
            nodes = [set_digest(own) for own in sets]
            yield (
                np.array([number, bounds[number] + 1, bounds[number + 1], first, nodes]),
                [hashing.keys(own) for own in sets],
            )
        whole = shingles(hashes, SHORT)
        word = least_of_neighbours(whole, NEAR)
        line = np.searchsorted(breaks, start[word])
        yield (
            np.array([line, start[word], end[word + SHORT - 1], word, whole[word].view(np.int64)]),
            [None] * len(word),
        )

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in frames:
            for part in text_slices(batch):
                texts = enumerate(part["text"].fillna(""))
                found = [(row, *cuts) for row, text in texts for cuts in paragraphs(text)]
                if found:
                    # One frame for many texts: making a frame costs more than cutting a text.
                    rows, columns, keys = zip(*found)
                    of = np.repeat(rows, [len(own) for own in keys])
                    held = [part["doc_id"].astype("Int64").array[of], part["body"].to_numpy()[of]]
                    held += [*np.concatenate(columns, axis=1), pd.Series(chain.from_iterable(keys), dtype=object)]
                    yield pd.DataFrame(dict(zip(names, held)))

    return _with_body(docs).mapInPandas(describe, PARAGRAPHS)


def _with_body(docs: DataFrame) -> DataFrame:
    """The texts with a hash that tells those without a doc_id apart."""
    return docs.select("doc_id", F.xxhash64("text").alias("body"), "text")


def repeated_lines(
    docs: DataFrame, cuts: DataFrame, scratch: Scratch, width: int = 5, percent: int = 80
) -> DataFrame:
    """Lines of ``docs(doc_id, text)`` that occur more than once; ``cuts`` is their ``cut``.

    Returns ``(doc_id, paragraph, start, end, passage_doc, passage_paragraph,
    n_copies, removed)``: the line's number and its code points (end exclusive),
    where the passage occurs first, how often it occurs, and whether this is a
    later occurrence.  Order is by doc_id, then line; a null doc_id comes last.

    Repeated rows are copies of each other; of rows that agree in doc_id and line,
    one stays.  Other columns are ignored.
    """

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["node", "block", "piece", "pieces", "shingles"]
        for frame in frames:
            rows = []
            for text, wanted in zip(frame["text"], frame["wanted"]):
                for one in wanted:
                    own = shingle_set(word_hashes(text[one["start"] : one["end"]]), width)
                    if set_digest(own) == one["node"]:
                        rows.append((*(one[name] for name in names[:4]), own.tobytes()))
            yield pd.DataFrame(rows, columns=names)

    found = cuts.where("keys is not null")
    distinct = found.groupBy("node").agg(
        F.min(F.struct("doc_id", "body", "start", "end")).alias("at"), F.first("keys").alias("keys")
    )
    members = scratch.keep(blocks(distinct.select("node", F.explode("keys").alias("key")), scratch))
    wanted = (
        members.join(distinct.select("node", "at.*"), "node")
        .groupBy(F.col("doc_id").alias("of"), F.col("body").alias("of_body"))
        .agg(F.collect_list(F.struct("node", "block", "piece", "pieces", "start", "end")).alias("wanted"))
    )
    texts = (
        wanted.join(_with_body(docs), F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("of_body") == F.col("body")))
        .select("text", "wanted")
        .where("text is not null")
        .mapInPandas(sets, "node long, block long, piece long, pieces long, shingles binary")
        .dropDuplicates(["node"])
    )
    edges = links(texts, lambda left, right: jaccard_links(left, right, percent))
    linked = scratch.keep(connected_components(edges, scratch))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "paragraph")
    passages = (
        found.groupBy("node")
        .agg(F.min(order).alias("first"), F.count("*").alias("copies"))
        .join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    repeated = (
        passages.groupBy("component")
        .agg(F.min("first").alias("first"), F.sum("copies").alias("n_copies"))
        .where("n_copies > 1")
    )
    of_node = passages.select("node", "component").join(repeated, "component").drop("component")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("paragraph") == F.col("first.paragraph"))
    return found.join(of_node, "node").select(
        "doc_id",
        "paragraph",
        "start",
        "end",
        F.col("first.doc_id").alias("passage_doc"),
        F.col("first.paragraph").alias("passage_paragraph"),
        "n_copies",
        (~is_first).alias("removed"),
    )


def repeated_stretches(cuts: DataFrame) -> DataFrame:
    """Stretches of text made of short paragraphs that occur more than once.

    ``cuts`` comes from ``cut``; the columns are those of ``repeated_lines``.  A
    stretch names the line where it starts, the document and line where its first
    words occur first, and how often its most frequent paragraph occurs.  Repeats
    inside one text count too; one that overlaps its first occurrence belongs to it.
    Of a passage's edges, fewer than NEAR words each may stay outside.  Repeated rows
    give the same stretches as one of them.
    """
    found = cuts.where("keys is null").drop("keys")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "word", "body", "paragraph")
    repeated = found.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("body") == F.col("first.body"))
    in_text = Window.partitionBy("doc_id", "body").orderBy("word")
    before = F.lag(F.struct("word", "removed", "passage_doc")).over(in_text)
    follows = (
        (F.col("word") - before["word"] <= NEAR)
        & (F.col("removed") == before["removed"])
        & F.col("passage_doc").eqNullSafe(before["passage_doc"])
    )
    return (
        found.join(repeated, "node")
        .select(
            "doc_id",
            "body",
            "word",
            "paragraph",
            "start",
            "end",
            F.col("first.doc_id").alias("passage_doc"),
            F.col("first.paragraph").alias("passage_paragraph"),
            F.col("copies").alias("n_copies"),
            (~(same_text & (F.col("word") - F.col("first.word") < SHORT))).alias("removed"),
        )
        .withColumn("opens", F.when(follows, 0).otherwise(1))
        .withColumn("stretch", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "body", "stretch", "removed", "passage_doc")
        .agg(
            F.min("paragraph").alias("paragraph"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min_by("passage_paragraph", "word").alias("passage_paragraph"),
            F.max("n_copies").alias("n_copies"),
        )
        .select("doc_id", "paragraph", "start", "end", "passage_doc", "passage_paragraph", "n_copies", "removed")
    )


def repeated_paragraphs(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Text of ``docs(doc_id, text)`` that repeats across or within the documents.

    Rows are near copies of whole lines and stretches of repeated words wherever they
    stand.  The two can overlap: what goes is the union of the spans marked ``removed``.
    """
    cuts = scratch.keep(cut(docs))
    return repeated_lines(docs, cuts, scratch).unionByName(repeated_stretches(cuts))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_paragraphs(documents(spark, folder), Scratch(spark, "paragraph-dedup"))
