"""Quality rules on repetition inside a text, from a suffix array over its words.

Neighbours in the suffix array share their longest common prefixes; the intervals
of that array are the maximal repeated word sequences.  The spans of all repeats
of some length are united, and a text is rejected when they cover too much of it
or when one repeat is too long.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.scratch import documents

#: Words of several texts that are sorted together; a longer text is sorted alone.
BATCH = 250_000

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)


def repeat_lengths(words: np.ndarray) -> np.ndarray:
    """For each position, how many words from there on also start elsewhere.

    ``words`` holds an id per word.  Suffixes are sorted by prefix doubling, which
    leaves out those already told apart; the ranks of every doubling then give the
    longest common prefix of neighbours.
    """
    size = len(words)
    _, inverse, counts = np.unique(words, return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - counts)[inverse].astype(np.int32)
    levels, open_, step = [rank], np.flatnonzero(counts[inverse] > 1), 1
    while len(open_):
        beyond = open_ + step
        second = np.where(beyond < size, rank[np.minimum(beyond, size - 1)], -1).astype(np.int64)
        key = rank[open_].astype(np.int64) * (size + 1) + second + 1
        order = np.argsort(key, kind="stable")
        at, key = open_[order], key[order]
        group = rank[at]
        places = np.arange(len(at))
        new = np.append(True, key[1:] != key[:-1])
        new_group = np.append(True, group[1:] != group[:-1])
        ahead = np.maximum.accumulate(np.where(new, places, 0))
        ahead -= np.maximum.accumulate(np.where(new_group, places, 0))
        rank = rank.copy()
        rank[at] = group + ahead
        levels.append(rank)
        alone = new & np.append(new[1:], True)
        open_ = np.sort(at[~alone])
        step *= 2
    order = np.empty(size, np.int64)
    order[rank] = np.arange(size)
    common = np.zeros(size + 1, np.int64)
    pairs = np.flatnonzero(levels[0][order[:-1]] == levels[0][order[1:]])
    left, right = order[pairs], order[pairs + 1]
    for level in range(len(levels) - 1, -1, -1):
        inside = np.maximum(left, right) < size
        same = inside.copy()
        same[inside] = levels[level][left[inside]] == levels[level][right[inside]]
        common[pairs[same] + 1] += 1 << level
        left[same] += 1 << level
        right[same] += 1 << level
    longest = np.zeros(size, np.int64)
    longest[order] = np.maximum(common[:-1], common[1:])
    return longest


def covered(longest: np.ndarray, least: int, most: int | None = None) -> np.ndarray:
    """Which positions lie in a repeat of at least ``least`` words (of ``most`` at most)."""
    at = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + np.minimum(longest[at], most or len(longest)), -1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: list[bytes], repeat_words: int) -> np.ndarray:
    """Per text: words, words in repeated three-word windows, words covered by
    repeats of ``repeat_words`` or more, and the longest repeat."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    flat = np.fromiter((ids[w] for words in split for w in words), np.int64, sizes.sum())
    # Each text gets ids of its own and an end mark, so nothing repeats across texts.
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    marked = np.full(len(owner), len(ids), np.int64)
    inside = np.ones(len(owner), bool)
    inside[ends] = False
    marked[inside] = flat
    longest = repeat_lengths(owner * (len(ids) + 1) + marked)
    per_text = lambda mask: np.bincount(owner[mask], minlength=len(texts))
    most = np.maximum.reduceat(longest, ends - sizes)
    return np.column_stack(
        [sizes, per_text(covered(longest, 3, 3)), per_text(covered(longest, repeat_words)), most]
    )


def batches_of(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of texts of about BATCH words, judged by their bytes."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > 6 * BATCH:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def repetition_rules(
    text: Column, repeat_words: int = 8, max_covered: float = 0.3, max_repeat: int = 100
) -> Column:
    """Judge a text column; a struct with the fields of ``RESULT``.

    Words are runs without ASCII white space.  A text fails the basic rules with
    fewer than 50 words, or when over half of its words lie in three-word windows
    found twice or more.  It is kept when it passes them, repeats of
    ``repeat_words`` or more words cover at most the share ``max_covered`` of it,
    and its longest repeat has at most ``max_repeat`` words.  A null text counts as
    empty: no words, not kept.
    """

    @F.pandas_udf(RESULT)
    def judge(column: pd.Series) -> pd.DataFrame:
        texts = column.fillna("")
        raw = [text.encode("utf-8", "surrogatepass") for text in texts]
        parts = [measure(run, repeat_words) for run in batches_of(raw)]
        found = np.concatenate(parts) if parts else np.empty((0, 4), np.int64)
        n_words, n_repeat, n_covered, longest = found.T
        lines = [[line for line in text.split(b"\n") if line.strip()] for text in raw]
        failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
        return pd.DataFrame(
            {
                "n_words": n_words,
                "word_chars": [len(text) - sum(map(text.count, WHITE)) for text in texts],
                "n_symbols": [sum(map(text.count, SYMBOLS)) for text in texts],
                "n_dup_lines": [len(own) - len(set(own)) for own in lines],
                "n_repeat_words": n_repeat,
                "n_covered_words": n_covered,
                "longest_repeat": longest,
                "base_failed": failed,
                "kept": ~failed & (n_covered <= max_covered * n_words) & (longest <= max_repeat),
            }
        )

    return judge(text)


def judge_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """``repetition_rules`` for every row of ``docs(doc_id, text)``.

    One row per row: null doc_ids and repeated rows pass through, other columns
    are ignored.
    """
    return docs.select("doc_id", repetition_rules(F.col("text"), **limits).alias("found")).select(
        "doc_id",
        *(F.col(f"found.{field.split()[0]}") for field in RESULT.split(", ")),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return judge_documents(documents(spark, folder))
