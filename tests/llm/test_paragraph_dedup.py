"""Repeated paragraphs against comparison of all pairs of lines."""

import pytest

from subscope.llm import blocks
from subscope.llm.paragraph_dedup import cut, repeated_lines, repeated_paragraphs
from subscope.llm.scratch import Scratch
from tests.llm.helpers import docs, prose
from tests.llm.test_ngram_join import edited


def brute(rows):
    lines = []
    for doc_id, text in rows:
        for number, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            if len(words) >= 20:
                lines.append((doc_id, number, {tuple(words[k : k + 5]) for k in range(len(words) - 4)}))
    group = list(range(len(lines)))
    for i, (_, _, a) in enumerate(lines):
        for j, (_, _, b) in enumerate(lines[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, number, _) in enumerate(lines):
        same = [(d is None, d, n) for (d, n, _), g in zip(lines, group) if g == group[i]]
        if len(same) > 1:
            first = min(same)
            out.append((doc_id, number, first[1], first[2], len(same), (doc_id, number) != first[1:]))
    return sorted(out, key=str)


@pytest.mark.parametrize("piece", [512, 3])
def test_passages_equal_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(blocks, "PIECE", piece)
    passage, other = prose(1, 60), prose(2, 120)
    rows = [(i, "\n".join([" ".join(prose(100 + i, 40)), edited(passage, i, i % 3), "a short line"])) for i in range(25)]
    rows += [(30 + i, edited(other, i, i % 4) + "\r\n\n" + " ".join(prose(200 + i, 25))) for i in range(12)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, " ".join(prose(5, 20_000))), (None, " ".join(passage))]
    rows += [(64, "Ünïcode 😀 " + " ".join(other)), (64, "Ünïcode 😀 " + " ".join(other))]
    table = docs(spark, rows)
    found = repeated_lines(table, cut(table), Scratch(spark, "test")).collect()
    got = [(r.doc_id, r.paragraph, r.passage_doc, r.passage_paragraph, r.n_copies, r.removed) for r in found]
    assert sorted(got, key=str) == brute(rows)
    texts = dict(rows)
    for row in found:
        assert texts[row.doc_id][row.start : row.end] == texts[row.doc_id].split("\n")[row.paragraph]


def test_no_documents(spark):
    assert repeated_paragraphs(docs(spark, []), Scratch(spark, "test")).count() == 0
