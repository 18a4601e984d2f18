"""Benchmark items hidden in made-up documents."""

import random

from pyspark.sql import functions as F

from subscope.llm import decontaminate
from subscope.llm.decontaminate import block_masks, find_items, fingerprint
from subscope.llm.scratch import Scratch
from tests.llm.helpers import docs, prose


def test_fingerprint_is_the_majority_of_each_bit(spark):
    draw = random.Random(1)
    rows = [([draw.randrange(-(2**63), 2**63) for _ in range(n)],) for n in (1, 2, 5, 30, 301)]
    found = spark.createDataFrame(rows, "x array<long>").select("x", fingerprint(F.col("x")).alias("p")).collect()
    for row in found:
        want = sum(1 << b for b in range(60) if 2 * sum(v >> b & 1 for v in row.x) > len(row.x))
        assert row.p == want


def test_blocks_meet_within_the_radius():
    draw, masks = random.Random(2), set(block_masks())
    for _ in range(300):
        flips = sum(1 << b for b in draw.sample(range(60), decontaminate.RADIUS))
        assert any((block, flips & (4095 << 12 * block)) in masks for block in range(5))


def test_items_are_found_where_they_are(spark, monkeypatch):
    items = [(i, " ".join(prose(i, 20 + 3 * i))) for i in range(8)] + [(8, "too short"), (9, None), (10, items_twice := " ".join(prose(3, 29)))]
    text = {i: t.split() for i, t in items if t}
    edited = list(text[7]); edited[-2] = "changed"
    half = text[6][:20] + prose(99, 18)
    rows = [
        (1, " ".join(prose(50, 200) + text[2] + prose(51, 100))),
        (2, " ".join(text[5]).upper()),
        (3, " ".join(prose(52, 40) + edited + prose(53, 40))),
        (4, " ".join(prose(54, 300) + half)),
        (5, None), (6, ""), (7, "a b c"), (None, " ".join(text[1])),
        (8, " ".join(prose(55, 30_000) + text[0])), (2, " ".join(text[5]).upper()), (9, items_twice),
    ]
    known = spark.createDataFrame(items, "item_id long, text string")
    want = [(1, 2, 200), (2, 5, 0), (3, 7, 40), (8, 0, 30_000), (9, 3, 0), (9, 10, 0), (None, 1, 0)]
    for most in (1_000_000, 100):
        monkeypatch.setattr(decontaminate, "ANCHORS", most)
        found = find_items(docs(spark, rows), known, Scratch(spark, "test")).collect()
        assert sorted(((r.doc_id, r.item_id, r.first_word) for r in found), key=str) == sorted(want, key=str)
    assert find_items(docs(spark, []), known, Scratch(spark, "test")).count() == 0
    assert find_items(docs(spark, rows), known.limit(0), Scratch(spark, "test")).count() == 0
