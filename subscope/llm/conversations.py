"""Repair the turn order of conversations with as few edits as possible.

A well-formed conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns can be kept, given another role, deleted or
inserted.  Every way to edit is a path through a lattice whose nodes are (turns
consumed, role of the last turn written); a bidirectional Dijkstra search finds the
cheapest one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: The role that must follow each role; "" is the start of a conversation.
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
#: Last roles with which a conversation may end.
ENDS = ("", "a")
#: Turns that one search covers; longer conversations are searched piece by piece.
PIECE = 64
BLANKS = " \t\n\x0b\x0c\r"

Edits = tuple[int, str]


def steps(turns: str, node: tuple[int, str]) -> Iterator[tuple[int, str, tuple[int, str]]]:
    """Edits possible at a node, as (cost, initial of the edit, next node).

    ``turns`` has two characters per turn: the role's initial, and ``t`` for a
    truncated turn, ``x`` for one that must go, or ``-``.
    """
    at, last = node
    role = FOLLOWING[last]
    yield INSERT, "I", (at, role)
    if 2 * at == len(turns):
        return
    initial, fault = turns[2 * at : 2 * at + 2]
    yield DELETE, "D", (at + 1, last)
    if fault != "x":
        extra = TRUNCATED if fault == "t" else 0
        yield REROLE + extra, "R", (at + 1, role)
        if initial == role or (initial, last) == ("s", ""):
            yield extra, "K", (at + 1, initial)


@lru_cache(maxsize=50_000)
def cheapest(turns: str, start: str, ends: tuple[str, ...]) -> Edits | None:
    """Least cost and least audit that lead from one role to one of ``ends``.

    Both searches settle nodes by (cost, turns covered, audit), so a node's first
    label is its best: equal costs are only reached by covering more turns.  They go
    on while a path through unsettled nodes could cost as little as the best found.
    """
    size = len(turns) // 2
    into: dict[tuple[int, str], list[tuple[int, str, tuple[int, str]]]] = {}
    for node in ((at, last) for at in range(size + 1) for last in FOLLOWING):
        for cost, edit, after in steps(turns, node):
            into.setdefault(after, []).append((cost, edit, node))
    forward: dict[tuple[int, str], Edits] = {}
    backward: dict[tuple[int, str], Edits] = {}
    ahead = [(0, 0, "", (0, start))]
    behind = [(0, 0, "", (size, end)) for end in ends]
    best: Edits | None = None
    while ahead and behind and (best is None or ahead[0][0] + behind[0][0] <= best[0]):
        met = []
        cost, covered, audit, node = heapq.heappop(ahead)
        if node not in forward:
            forward[node] = cost, audit
            if node in backward:
                met.append((cost + backward[node][0], audit + backward[node][1]))
            for more, edit, after in steps(turns, node):
                heapq.heappush(ahead, (cost + more, after[0], audit + edit, after))
                if after in backward:
                    met.append((cost + more + backward[after][0], audit + edit + backward[after][1]))
        cost, covered, audit, node = heapq.heappop(behind)
        if node not in backward:
            backward[node] = cost, audit
            if node in forward:
                met.append((forward[node][0] + cost, forward[node][1] + audit))
            for more, edit, before in into.get(node, ()):
                heapq.heappush(behind, (cost + more, size - before[0], edit + audit, before))
                if before in forward:
                    met.append((forward[before][0] + more + cost, forward[before][1] + edit + audit))
        best = min(met + ([best] if best else []), default=None)
    return best


def repair(turns: str) -> Edits:
    """Cost and audit of the cheapest repair; of equal costs, the least audit.

    Pieces of a long conversation are searched between every two roles and joined,
    so memory and time grow with its length, not with its square.
    """
    if len(turns) <= 2 * PIECE:
        return cheapest(turns, "", ENDS)
    reached: dict[str, Edits] = {"": (0, "")}
    for at in range(0, len(turns), 2 * PIECE):
        ways: dict[str, list[Edits]] = {}
        for start, (cost, audit) in reached.items():
            for end in FOLLOWING:
                found = cheapest(turns[at : at + 2 * PIECE], start, (end,))
                if found:
                    ways.setdefault(end, []).append((cost + found[0], audit + found[1]))
        reached = {end: min(options) for end, options in ways.items()}
    return min(reached[end] for end in ENDS if end in reached)


def edited(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The repaired turns as (position of the original turn, new role); the position
    is null for an inserted turn, the role for a kept one."""
    result, at, last = [], 0, ""
    for edit in audit:
        if edit == "K":
            last = turns[2 * at]
            result.append((at, None))
        elif edit in "IR":
            last = FOLLOWING[last]
            result.append((None if edit == "I" else at, NAMES[last]))
        at += edit != "I"
    return result


PLAN = "cost long, audit string, repaired array<struct<at: int, role: string>>"


def _repairs(turns: pd.Series) -> pd.DataFrame:
    rows = []
    for one in turns:
        cost, audit = repair(one)
        rows.append((cost, audit, [{"at": at, "role": role} for at, role in edited(one, audit)]))
    return pd.DataFrame(rows, columns=["cost", "audit", "repaired"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair each conversation of ``rows(conv_id, turn, role, text)``.

    Returns one row per conv_id: ``gaps`` (turn numbers missing between the first and
    the last), the turns that are ``blank``, ``duplicate`` (role and text seen
    earlier) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end) by their first
    fault, ``illegal`` (neighbours whose roles may not follow each other), ``cost``
    and ``audit`` (an initial per edit: Keep, Rerole, Delete, Insert) of the cheapest
    repair, and ``turns``, the repaired conversation as an array of (role, text).

    Turns are read by number, nulls first, then by role and text.  Blank and duplicate
    turns are always deleted; a truncated turn that stays costs 1.  A null role or
    text counts as empty, a null conv_id as a conversation of its own, and repeated
    rows are duplicates.  An empty table gives no rows.  Other columns are ignored.

    A conversation is held as one value, like a text; only the roles' initials and
    faults of its turns reach Python.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    ended = F.rtrim(text, F.lit(BLANKS))
    turns = rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), ended.alias("ended"))
    # One exchange serves this window and the grouping.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    turns = turns.repartition("conv_id").withColumn("seen", seen)
    fault = (
        F.when(F.col("ended") == "", "blank")
        .when(F.col("seen") > 1, "duplicate")
        .when(~F.right("ended", F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    held = turns.withColumn("fault", fault).groupBy("conv_id").agg(
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "seen", "fault"))).alias("held"),
    )
    numbers = F.array_compact(F.array_distinct("held.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    initials = F.array_join(F.transform("held", lambda t: _initial(t.role)), "")
    marks = F.transform("held", lambda t: F.concat(_initial(t.role), _mark(t.fault)))
    legal = "sequence(1, size(held) - 1), i -> substring(initials, i, 2) not in ('su', 'ua', 'au')"
    found = (
        held.withColumn("initials", initials)
        .withColumn("illegal", F.when(F.size("held") > 1, F.expr(f"size(filter({legal}))")).otherwise(0))
        .withColumn("plan", F.pandas_udf(_repairs, PLAN)(F.array_join(marks, "")))
    )

    def written(turn: Column) -> Column:
        original = F.try_element_at("held", turn["at"] + 1)
        return F.struct(
            F.coalesce(turn["role"], original["role"]).alias("role"),
            F.coalesce(original["text"], F.lit("")).alias("text"),
        )

    return found.select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        F.col("illegal").cast("long").alias("illegal"),
        "plan.cost",
        "plan.audit",
        F.transform("plan.repaired", written).alias("turns"),
    )


def _initial(role: Column) -> Column:
    """First letter of a role; ``-`` for roles that no conversation may hold."""
    first = F.left(role, F.lit(1))
    return F.when(first.isin("s", "u", "a"), first).otherwise("-")


def _mark(fault: Column) -> Column:
    return F.when(fault.isNull(), "-").when(fault == "truncated", "t").otherwise("x")
