"""The n-gram join against all-pairs comparison."""

import random

import numpy as np
import pytest

from subscope.llm import blocks
from subscope.llm.ngram_join import divide_skip, ngram_components
from subscope.llm.scratch import Scratch
from tests.llm.helpers import docs, prose


def brute(rows, width, percent):
    """(doc_id, n_shingles, component_id) by comparing every pair."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        w = min(width, len(words))
        sets.append({tuple(words[k : k + w]) for k in range(len(words) - w + 1)} if w else set())
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted(
        ((d, len(s), least.get(root(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str
    )


def edited(words, seed, edits):
    draw = random.Random(seed)
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("piece", [512, 4])
def test_components_equal_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(blocks, "PIECE", piece)
    base, passage = prose(1, 120), prose(2, 60)
    rows = [(i, edited(base, i, i % 5)) for i in range(1, 40)]
    rows += [(100 + i, " ".join(prose(100 + i, 30) + passage)) for i in range(30)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "one two"), (204, "One  two"), (205, "two one")]
    rows += [(206, " ".join(base)), (206, " ".join(base)), (None, " ".join(base)), (None, "alone here")]
    rows += [(207, "a b c d e f g h"), (208, "a b c d e f g h i"), (209, " ".join(prose(5, 30_000)))]
    found = ngram_components(docs(spark, rows), Scratch(spark, "test"), width=4, percent=85)
    assert sorted(map(tuple, found.collect()), key=str) == brute(rows, 4, 85)


def test_no_documents(spark):
    assert ngram_components(docs(spark, []), Scratch(spark, "test")).count() == 0


def test_search_finds_exactly_the_linked_pairs():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 60, draw.integers(1, 60)).astype(np.uint64)) for _ in range(120)]
    close = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 60 * len(np.union1d(a, b))
    want = {(i, j) for i in range(120) for j in range(i + 1, 120) if close(sets[i], sets[j])}
    assert want and set(divide_skip(sets, None, 60)) == want
    want = {(i, j) for i in range(50) for j in range(70) if close(sets[i], sets[50 + j])}
    assert want and set(divide_skip(sets[:50], sets[50:], 60)) == want
