"""Repetition rules against direct counting."""

import random
import re

import numpy as np

from subscope.llm.repetition import covered, judge_documents, repeat_lengths
from tests.llm.helpers import docs, prose


def brute_lengths(words):
    out = []
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            k = 0
            while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        out.append(best)
    return out


def test_repeat_lengths_equal_comparison_of_all_suffixes():
    draw = random.Random(2)
    for case in range(120):
        words = [draw.randrange(1 + case % 7) for _ in range(draw.randrange(1, 60))]
        assert repeat_lengths(np.array(words)).tolist() == brute_lengths(words)


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated), failed,
    )


def test_counts_and_verdicts(spark):
    clean, passage = prose(1, 300), " ".join(prose(2, 120))
    rows = [
        (1, " ".join(clean)),
        (2, "\n".join([" ".join(clean), passage, " ".join(clean[:40]), passage])),  # one long repeat
        (3, "spam and eggs " * 50),
        (4, None), (5, ""), (6, " \n \t\v\f\r"), (7, "é ü # <b> |x|\né ü # <b> |x|\r\n　 \x1c"),
        (8, " ".join(clean)), (8, " ".join(clean)), (None, "few words"),
        (9, " ".join(prose(3, 40_000, 10**6))),
    ]
    found = judge_documents(docs(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id != 9:
            text = next(t for i, t in rows if i == row.doc_id)
            got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
            assert got == expected(text), row
    kept = {row.doc_id for row in found if row.kept}
    assert kept == {1, 8, 9}
    assert next(r.longest_repeat for r in found if r.doc_id == 2) == 120
    assert judge_documents(docs(spark, [])).count() == 0


def test_covered_unites_spans():
    assert covered(np.array([0, 3, 2, 1, 0, 2, 1, 0]), 2).tolist() == [False, True, True, True, False, True, True, False]
