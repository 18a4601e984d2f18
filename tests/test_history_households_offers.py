"""Subscription history load by load, households by search, and what offers are worth."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import defaultdict

from pyspark.sql import functions as F

from subscope.plans.history import merge_history_load, read_history
from subscope.plans.households import households
from subscope.plans.recommendations import best_offers, next_series
from subscope.sources.tables import Tables
from tests.conftest import data_root


def test_history_is_the_same_in_any_order_of_loads(spark, scratch):
    schema = (
        "subscription_id string, report_date date, user_id string, subs_product string, subs_payment_provider string, "
        "subs_paid_ind int, cancelled_subs_ind int, closing_active_ind int"
    )
    start = dt.date(2021, 1, 28)

    def load(product, *days):
        return spark.createDataFrame([("s", start + dt.timedelta(d), "u", product, None, 1, 0, 1) for d in days], schema)

    loads = [load("a", 0, 1, 2), load("a", 4, 5, 6), load("a", 3, 5), load("b", 7), load("a", 8, 10)]
    results = []
    for name, order in {"forth": loads, "back": loads[::-1], "again": [*loads, loads[0], loads[2]]}.items():
        for one in order:
            merge_history_load(spark, f"{scratch}/{name}", one)
        rows = read_history(spark, f"{scratch}/{name}").collect()
        results.append(
            sorted(((r.valid_from - start).days, (r.valid_to - start).days, r.subs_product, r.is_current) for r in rows)
        )
    assert results[0] == [(0, 6, "a", False), (7, 7, "b", False), (8, 8, "a", False), (10, 10, "a", True)]
    assert results[0] == results[1] == results[2]


def test_long_chains_and_crowded_devices(spark):
    chain = [(f"c{(i * 37) % 60:02}", f" d{k} ") for i in range(60) for k in (i, i + 1)]
    crowd = [(f"x{i}", "tv") for i in range(200)] + [("x7", "tv\n"), ("x7", "phone")]
    alone = [("y", None), ("z", " "), ("w", "own"), ("w", "own")]
    table = spark.createDataFrame(chain + crowd + alone, "user_id string, ecid string")
    found = {r.user_id: tuple(r)[1:] for r in households(table).collect()}
    assert len(found) == 263
    assert {found[u] for u, _ in chain} == {("c00", 60, 61)}
    assert {found[u] for u, _ in crowd} == {("x0", 200, 2)}
    assert (found["y"], found["z"], found["w"]) == (("y", 1, 0), ("z", 1, 0), ("w", 1, 1))


def test_offers_hit_as_often_as_the_most_popular_series(spark):
    content = Tables(spark, os.path.join(data_root(), "sf0.1")).content_viewing
    day = dt.date(2021, 5, 31)
    past = content.where(F.col("date") <= day)
    offers = defaultdict(list)
    for r in next_series(content, day).orderBy("user_id", "rank").collect():
        offers[r.user_id].append(r.series)
        assert r.rank == len(offers[r.user_id])

    def watched(rows):
        held = defaultdict(set)
        for r in rows.where("total_total_minutes > 0").select("user_id", "series_name").distinct().collect():
            held[r.user_id] |= {r.series_name} - {None, ""}
        return held

    before = watched(past)
    after = watched(content.where(F.col("date").between(day + dt.timedelta(1), day + dt.timedelta(30))))
    assert offers.keys() <= before.keys()
    viewers = defaultdict(int)
    for names in before.values():
        for name in names:
            viewers[name] += 1
    order = sorted(viewers, key=lambda s: (-viewers[s], s))
    hits = plain = 0
    for user, names in before.items():
        new = [s for s in order if s not in names][:10]
        assert len(set(offers[user])) == len(new) and not names & set(offers[user])
        hits += len(after[user] & set(offers[user]))
        plain += len(after[user] & set(new))
    assert plain < 100 or hits >= 0.9 * plain


def test_offers_stay_within_groups_of_viewers(spark):
    """Two made-up groups without a common series; one is far larger."""
    rows = [
        (f"{group}{u}", f"{group}-{(u * k) % 30}", dt.date(2021, 5, 1), 5.0)
        for group, size in (("big", 200), ("small", 40))
        for u in range(1, size)
        for k in range(1, 8)
    ]
    rows += [("new", None, dt.date(2021, 5, 1), 5.0), ("late", "big-1", dt.date(2021, 6, 1), 5.0)]
    schema = "user_id string, series_name string, date date, total_total_minutes double"
    found = next_series(spark.createDataFrame(rows, schema), "2021-05-31").collect()
    assert {r.user_id for r in found} == {r[0] for r in rows} - {"late"}
    within = [r.series.startswith(r.user_id.rstrip("0123456789")) for r in found if r.user_id != "new"]
    assert sum(within) >= 0.9 * len(within)
    assert [r.rank for r in found if r.user_id == "new"] == list(range(1, 11))


def test_offers_are_the_same_in_any_groups(spark):
    """Scores of 30 made-up viewers, in many small groups and in one, against plain sums."""
    score = {(a, b): (a * b * 7) % 5 for a in range(1, 24) for b in range(1, 24)} | {(a, a): -1000 for a in range(1, 24)}
    watched = {f"u{i}": sorted({(i * k) % 23 + 1 for k in range(i % 7)}) for i in range(30)} | {"all": list(range(1, 24))}
    viewers = spark.createDataFrame(list(watched.items()), "user_id string, watched array<int>")
    speaks_for = spark.createDataFrame([(*k, v) for k, v in score.items()], "series int, place long, score long")
    expected = set()
    for user, own in watched.items():
        sums = sorted((-sum(score[a, b] for a in own), b) for b in range(1, 24) if b not in own)
        expected |= {(user, rank, b, -total) for rank, (total, b) in enumerate(sums[:5], 1)}
    for some, cells in ((2, 100), (100, 10_000)):
        found = best_offers(viewers, speaks_for, 23, 5, some, cells).select("user_id", "rank", "place", "score")
        assert {tuple(r) for r in found.collect()} == expected


def test_offers_store_little_per_watched_series(spark):
    """Stored tables must not hold a row for each user and series."""
    content = spark.range(400 * 50).selectExpr(
        "concat('user-', id div 50) as user_id",
        "concat('series ', id % 50) as series_name",
        "date'2021-05-01' as date",
        "5.0D as total_total_minutes",
    )

    def stored():
        files = glob.glob(spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/**/part-*", recursive=True)
        return sum(map(os.path.getsize, files))

    before = stored()
    next_series(content, "2021-05-31")
    assert stored() - before < 400 * 50 * 10
