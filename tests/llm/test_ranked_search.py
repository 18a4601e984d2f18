"""Ranked search against scoring every document; all text is made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from subscope.llm import ranked_search
from subscope.llm.scratch import Scratch
from tests.llm.helpers import docs, prose

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _score_all(rows, items, k=20):
    held = [(i, Counter(_terms(t))) for i, t in rows]
    size = sum(bool(c) for _, c in held)
    length = sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 75 + (25 * counts.total() * size) // length
            score = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1)))
                * ((10**9 * counts[t]) // (1000 * counts[t] + 12 * m))
                for t in _terms(text) if counts[t]
            )
            if score and doc is not None:
                scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def _rank(spark, rows, items, k=20):
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    found = ranked_search.rank_documents(docs(spark, rows), asked, Scratch(spark, "test"), k)
    return sorted(tuple(r) for r in found.collect())


def test_equals_scoring_every_document(spark, monkeypatch):
    """Copies, near copies and documents that begin alike, in more than one block."""
    monkeypatch.setattr(ranked_search, "BLOCK", 7)
    draw = random.Random(4)
    texts = [" ".join(prose(i, draw.choice([1, 5, 60, 300]), 400)) for i in range(900)]
    texts += [texts[3]] * 300 + [texts[5] + f" W{i}, été {i}" for i in range(200)]
    rows = list(enumerate(texts))
    items = [(i, " ".join(prose(1000 + i, 30, 400)) + " Été w3 W3") for i in range(12)]
    assert _rank(spark, rows, items) == _score_all(rows, items)


def test_subtrees_are_left_out(monkeypatch):
    """The bounds spare most documents once good ones are found."""
    import numpy as np

    draw = np.random.default_rng(1)
    lists = [np.sort(draw.choice(50, 8, replace=False)) + 50 * (i % 20) for i in range(4000)]
    tree = ranked_search.Tree(
        np.arange(4000), np.full(4000, 100), lists, [np.ones(8, int)] * 4000, 1000
    )
    scored = []
    gains = ranked_search.gains
    monkeypatch.setattr(ranked_search, "gains", lambda w, c, p: scored.append(len(c)) or gains(w, c, p))
    found = tree.search((lists[77], np.full(8, 9)), 5, [])
    assert found[0][1] == 77 and sum(scored) < 1000


def test_odd_rows(spark):
    long = "alpha beta " * 50_000
    rows = [(1, None), (2, ""), (3, " ,;"), (4, "Alpha"), (4, "Alpha"), (None, "alpha beta"), (5, long), (6, "ALPHA ß")]
    items = [(1, "alpha, beta"), (1, "alpha, beta"), (2, None), (3, "?"), (4, "unseen"), (None, "ß")]
    found = _rank(spark, rows, [i for i in items if i[0] is not None])
    assert found == _score_all(rows, [items[0]])
    assert [tuple(r)[1:3] for r in _rank(spark, rows, items[-1:])] == [(1, 6)]
    assert _rank(spark, [], items[:1]) == [] and _rank(spark, rows, []) == []
