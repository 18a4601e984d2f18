"""Churn risk judged by what happened later, and shared audiences by brute force."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from subscope.plans.audience import audience_overlap
from subscope.plans.churn import churn_risk
from subscope.sources.tables import Tables
from tests.conftest import data_root


@pytest.mark.parametrize("as_of", ["2021-05-31", "2021-06-20"])
def test_leavers_outrank_stayers_and_later_rows_do_not_matter(spark, as_of):
    t = Tables(spark, os.path.join(data_root(), "sf0.1"))
    subs, viewing = t.subscription_days, t.viewing_days
    scores = dict(map(tuple, churn_risk(subs, viewing, as_of).collect()))
    day = dt.date.fromisoformat(as_of)

    def active(on):
        rows = subs.where((F.col("report_date") == on) & (F.col("closing_active_ind") == 1))
        return {r.user_id for r in rows.select("user_id").distinct().collect()}

    assert scores.keys() == active(day) and all(0 <= s <= 1 for s in scores.values())
    stay = scores.keys() & active(day + dt.timedelta(30))
    leavers, stayers = ([scores[u] for u in group] for group in (scores.keys() - stay, stay))
    assert len(leavers) >= 100 and len(stayers) >= 100
    won = sum((a > b) + (a == b) / 2 for a in leavers for b in stayers)
    assert won / (len(leavers) * len(stayers)) >= 0.7

    past = subs.where(F.col("report_date") <= day), viewing.where(F.col("date") <= day)
    repeated = [rows.union(rows) for rows in past]
    assert dict(map(tuple, churn_risk(*repeated, as_of).collect())) == scores


def test_no_history_gives_even_odds(spark, sf001):
    t = Tables(spark, sf001)
    scores = churn_risk(t.subscription_days, t.viewing_days, "2021-01-03").collect()
    assert scores and {r.churn_risk for r in scores} == {0.5}


def test_shared_viewers_equal_all_pairs(spark):
    """One account watched every series, more than a piece holds."""
    names = [f"Série {i} ★" for i in range(40)]
    watched = {"all": set(names)} | {f"u{i}": {names[(i * k) % 40] for k in range(1, 6)} for i in range(30)}
    rows = [(u, s, 5.0) for u, held in watched.items() for s in held]
    rows += rows[:50] + [("u1", "", 5.0), ("u1", None, 5.0), ("u2", "Unseen", 0.0), ("u3", "Unseen", None)]
    table = spark.createDataFrame(rows, "user_id string, series_name string, total_total_minutes double")
    found = {(r.series_a, r.series_b): tuple(r)[2:] for r in audience_overlap(table, piece=7).collect()}
    viewers = {s: {u for u, held in watched.items() if s in held} for s in names}
    assert len(found) == 40 * 39 // 2
    for a, b in combinations(sorted(names), 2):
        both, na, nb = len(viewers[a] & viewers[b]), len(viewers[a]), len(viewers[b])
        assert found[a, b] == pytest.approx((na, nb, both, both / (na + nb - both), both * 31 / (na * nb)))
