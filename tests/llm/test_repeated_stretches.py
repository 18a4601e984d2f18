"""Stretches of repeated words against a count of every sequence."""

from collections import defaultdict

import pandas as pd

from subscope.llm import paragraph_dedup
from subscope.llm.paragraph_dedup import NEAR, SHORT, cut, document_passages, repeated_stretches
from tests.llm.helpers import docs, prose


def covered(rows, size=20):
    """Characters of non-blank text inside sequences that repeat, and inside later occurrences."""
    places = defaultdict(list)
    for doc_id, text in rows:
        at, words = 0, []
        for word in (text or "").split():
            at = text.index(word, at)
            words.append((at, at + len(word), word.lower()))
            at += len(word)
        for k in range(len(words) - size + 1):
            places[tuple(w for _, _, w in words[k : k + size])].append((doc_id, k, words[k][0], words[k + size - 1][1]))
    repeats, later = set(), set()
    for found in places.values():
        first = min(found)
        for doc_id, k, start, end in found if len(found) > 1 else []:
            repeats |= {(doc_id, c) for c in range(start, end)}
            if doc_id != first[0] or k - first[1] >= size:
                later |= {(doc_id, c) for c in range(start, end)}
    return repeats, later


def sample():
    passage, short = prose(1, 50), prose(2, 20)
    rows = [(i, " ".join(prose(10 + i, 70) + passage + prose(40 + i, 90))) for i in range(6)]
    rows += [(10, "\n".join(" ".join(passage[k : k + 8]) for k in range(0, 50, 8)))]
    rows += [(11 + i, " ".join(prose(80 + i, 33 + i) + short + prose(90 + i, 30))) for i in range(5)]
    rows += [(20, " ".join(prose(3, 30) + short[:19])), (21, "Ünïcode 😀\r\n" + " ".join(short).upper())]
    rows += [(22, "so " * 90), (23, ""), (24, " ".join(prose(4, 40) * 3)), (25, " ".join(passage[10:] + short))]
    return rows


def test_stretches_lie_in_repeats_and_miss_only_edges(spark):
    rows = sample()
    found = repeated_stretches(cut(docs(spark, [*rows, (26, None)]))).collect()
    spans = [{(r.doc_id, c) for c in range(r.start, r.end)} for r in found]
    repeats, _ = covered(rows, SHORT)
    assert set().union(*spans) <= repeats
    removed = set().union(*(s for s, r in zip(spans, found) if r.removed))
    assert removed <= covered(rows, SHORT)[1]
    texts = dict(rows)
    whole = covered(rows, SHORT + NEAR - 1)[1]
    for doc_id in {d for d, _ in whole}:
        left = [c for d, c in whole - removed if d == doc_id]
        words = "".join(texts[doc_id][c] for c in sorted(left)).split()
        assert len(words) < 2 * NEAR and len(left) < len([c for d, c in whole if d == doc_id])


def test_passage_inside_longer_lines(spark, tmp_path):
    docs(spark, sample()).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_passages(spark, str(tmp_path)).where("removed").collect()
    assert {1, 2, 3, 4, 5, 10, 12, 13, 14, 15} <= {r.doc_id for r in found}


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(prose(5, 40))
    found = repeated_stretches(cut(docs(spark, [(1, text), (1, text), (None, "x " + text), (None, None)]))).collect()
    assert sorted((str(r.doc_id), r.n_copies, r.removed) for r in found) == [("1", 3, False), ("None", 3, True)]
    assert repeated_stretches(cut(docs(spark, []))).count() == 0


def test_many_texts_are_cut_into_one_frame(monkeypatch):
    """Frames are costly to make, so their number must not grow with the number of texts."""

    class Plan:
        def select(self, *columns):
            return self

        def mapInPandas(self, describe, schema):
            return describe

    monkeypatch.setattr(paragraph_dedup, "_with_body", Plan().select)
    describe = paragraph_dedup.cut(Plan())
    texts = [" ".join(f"w{i}x{k}" for k in range(25)) for i in range(200)]
    batch = pd.DataFrame({"doc_id": range(200), "body": range(200), "text": texts})
    made = []
    plain = pd.DataFrame.__init__
    monkeypatch.setattr(pd.DataFrame, "__init__", lambda self, *a, **k: (made.append(1), plain(self, *a, **k))[1])
    found = list(describe(iter([batch])))
    assert len(found) == 1 and len(made) < 10
    assert set(found[0]["doc_id"]) == set(range(200))
    assert found[0]["keys"].notna().sum() == 200
