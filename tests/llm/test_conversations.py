"""Conversation repair; all turns are made up, and damaged on purpose."""

from __future__ import annotations

import itertools
import re

import pytest

from subscope.llm.conversations import cheapest, edited, repair, repair_conversations

COLUMNS = "conv_id long, turn int, role string, text string, fault string, held int"


def _every_way(turns: str, inserts: int = 3):
    """All edit sequences with a bounded number of insertions, by brute force."""
    size = len(turns) // 2
    for edits in itertools.product("KRD", repeat=size):
        for new in itertools.product(range(inserts + 1), repeat=size + 1):
            if sum(new) <= inserts:
                yield "I" * new[0] + "".join(e + "I" * n for e, n in zip(edits, new[1:]))


def _least(turns: str):
    best = None
    for audit in _every_way(turns):
        at, cost, choices = 0, 0, []
        for edit in audit:
            if edit == "I":
                cost, choices = cost + 2, [*choices, "ua"]
                continue
            initial, fault = turns[2 * at : 2 * at + 2]
            at += 1
            if edit == "D":
                cost += 3
                continue
            if fault == "x":
                break
            cost += (fault == "t") + 2 * (edit == "R")
            choices.append("ua" if edit == "R" else initial)
        else:
            if any(re.fullmatch("(s?(ua)+)?", "".join(x)) for x in itertools.product(*choices)):
                best = min(best or (cost, audit), (cost, audit))
    return best


@pytest.mark.parametrize("size", range(4))
def test_cheapest_equals_brute_force(size):
    marks = [role + fault for role in "sua-" for fault in "-tx"]
    for turns in itertools.product(marks[:: 1 if size < 3 else 2], repeat=size):
        joined = "".join(turns)
        assert repair(joined) == _least(joined), joined


def test_pieces_equal_one_search():
    turns = ("u-a-" * 9 + "a-s-utuxa-a-") * 9
    whole = cheapest(turns, "", ("", "a"))
    assert len(turns) // 2 > 128 and repair(turns) == whole
    assert len(edited(turns, whole[1])) == sum(edit != "D" for edit in whole[1])


def _repaired(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS)
    return {r.conv_id: r for r in repair_conversations(table).collect()}


def test_conversations(spark):
    found = _repaired(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?\n "),
        (2, 0, "system", "Be kind."), (2, 4, "assistant", "No"), (2, 4, "assistant", "No"), (2, 5, "user", " \t"),
        (3, None, None, None), (None, 1, "user", "Alone."),
        (4, 0, "user", "A."), (4, 1, "user", "B."), (4, 1, "user", "A."), (4, 3, "tool", "C!"),
    ])
    assert {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 1, 1, 1, 2, *_least("s-ataxux")),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
        4: (1, 0, 1, 0, 3, *_least("u-uxu---")),
    }
    assert [tuple(t) for t in found[None].turns] == [("user", "Alone."), ("assistant", "")]
    assert [tuple(t) for t in found[1].turns] == [("user", "Hi."), ("assistant", "Yes?\n ")]


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000)]
    found = _repaired(spark, rows[:777] + rows[778:])[1]
    assert (found.gaps, found.illegal, found.cost, len(found.turns)) == (1, 1, 2, 5000)
    assert _repaired(spark, []) == {}
