"""Queries without an exact SQL statement: approximate counts, interval
merging, lifecycle flags and social posts, checked against brute force."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from subscope.plans import capabilities, lifecycle, segments, social, subscriptions
from subscope.sources.tables import read_table


def test_distinct_viewers_approx_within_five_percent(spark, sf001):
    got = {(r.month_end, r.network): r.approx_viewers for r in segments.distinct_viewers_approx_by_network(spark, sf001).collect()}
    cv = read_table(spark, sf001, "content_viewing").where(F.col("total_total_minutes") > 0)
    exact = cv.groupBy(F.last_day("date").alias("m"), F.lower(F.trim("source_network")).alias("n")).agg(
        F.countDistinct("user_id").alias("c")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        assert abs(got[(r.m, r.n)] - r.c) <= 0.05 * r.c


def test_approx_median_rank_error(spark, sf001):
    got = segments.approx_median_minutes_by_segment(spark, sf001).collect()
    mv = segments.monthly_viewing_per_user(spark, sf001).collect()
    groups: dict = {}
    for r in mv:
        groups.setdefault((r.month_end, r.segment), []).append(r.minutes)
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.month_end, r.segment)])
        assert r.users == len(vals)
        allowed = max(1, 0.01 * len(vals))
        # Sums of doubles may differ in the last bit between two runs.
        m = r.approx_median_minutes
        ranks = [i + 1 for i, v in enumerate(vals) if abs(v - m) <= 1e-9 * max(1.0, abs(v))]
        assert ranks and min(abs(k - len(vals) / 2) for k in ranks) <= allowed + 0.5


def brute_spans(rows):
    """Merge intervals per user by repeated pairwise union (quadratic, small)."""
    far = dt.datetime(9999, 12, 31)
    per_user: dict = {}
    for uid, gid, a, b in rows:
        if b is not None and b < a:
            continue
        per_user.setdefault(uid, set()).add((gid, a, b))
    out = set()
    for uid, grants in per_user.items():
        spans = [[a, b or far, {g}, b is None] for g, a, b in grants]
        merged = True
        while merged:
            merged = False
            for i in range(len(spans)):
                for j in range(i + 1, len(spans)):
                    x, y = spans[i], spans[j]
                    if x[0] <= y[1] and y[0] <= x[1]:
                        spans[i] = [min(x[0], y[0]), max(x[1], y[1]), x[2] | y[2], x[3] or y[3]]
                        del spans[j]
                        merged = True
                        break
                if merged:
                    break
        for a, b, gs, open_ in spans:
            out.add((uid, a, None if open_ else b, len(gs)))
    return out


def test_intervals_merged_matches_brute_force(spark, sf001):
    g = read_table(spark, sf001, "capability_grants")
    rows = [(r.user_id, r.user_capability_id, r.active_from, r.active_to) for r in g.collect()]
    got = {tuple(r) for r in capabilities.capability_intervals_merged(spark, sf001).collect()}
    assert got == brute_spans(rows)


def test_intervals_merged_edge_cases(spark):
    t = lambda d: dt.datetime(2021, 1, d)
    # Made-up grants: touching, overlapping, separate, open, reversed, repeated.
    rows = [
        ("u", "g1", t(1), t(5)), ("u", "g2", t(5), t(8)), ("u", "g2", t(5), t(8)),
        ("u", "g3", t(10), None), ("u", "g4", t(12), t(13)), ("u", "bad", t(20), t(19)),
        ("v", "h1", t(3), t(4)), ("v", "h2", t(6), t(7)),
    ]
    df = spark.createDataFrame(rows, "user_id string, user_capability_id string, active_from timestamp, active_to timestamp")
    got = {tuple(r) for r in capabilities.merge_intervals(df).collect()}
    assert got == brute_spans(rows) == {
        ("u", t(1), t(8), 2), ("u", t(10), None, 2), ("v", t(3), t(4), 1), ("v", t(6), t(7), 1),
    }


def test_intervals_merged_spread_over_tasks_matches_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2021, 1, 1)
    rows = []
    # Made-up grants: one user holds a third of them, plus a null user id.
    for i in range(900):
        uid = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        start = base + dt.timedelta(hours=rnd.randrange(0, 24 * 400))
        length = rnd.choice([0, 1, 5, 30, 200, -3])
        end = None if rnd.random() < 0.02 else start + dt.timedelta(hours=length)
        rows.append((uid, f"g{i % 700}", start, end))
    df = spark.createDataFrame(
        rows, "user_id string, user_capability_id string, active_from timestamp, active_to timestamp"
    ).repartition(7)
    got = {tuple(r) for r in capabilities.merge_intervals(df).collect()}
    assert got == brute_spans(rows)


FAR = dt.date(9999, 12, 31)
NAMES = ["Partner Free 3mo", "Partner Free 1mo", "Partner Converted Monthly", "Partner Paid", "Staff Preview", None]


def lifecycle_by_hand(grants, first, last):
    """Flags per (grant, day) straight from each user's other grants."""
    out = {}
    valid = [g for g in grants if (g["name"] or "").startswith("Partner") and (g["end"] is None or g["end"] >= g["start"])]
    for user in {g["user"] for g in valid}:
        own = sorted((g for g in valid if g["user"] == user), key=lambda g: (g["created"], g["end"] or FAR, g["id"]))
        for i, g in enumerate(own):
            created, end = g["created"], g["end"] or FAR
            ends = [x["end"] or FAR for x in own[:i]]
            after = own[i + 1] if i + 1 < len(own) else None
            converted = after["created"] if after and after["name"].startswith("Partner Converted") else None
            trial = re.match(r"Partner Free (\d+)mo", g["name"])
            eligible = None
            if trial:
                month = g["start"].month - 1 + int(trial[1])
                year, month = g["start"].year + month // 12, month % 12 + 1
                eligible = dt.date(year, month, min(g["start"].day, calendar.monthrange(year, month)[1]))
                eligible = min(eligible, converted or eligible)
            later = any(x["created"] <= end < (x["end"] or FAR) for x in own if x is not g)
            day = max(created, first)
            while day <= last:
                new, back = day == created and not ends, day == created and bool(ends) and max(ends) < created
                flags = (
                    new, back, day == created and any(e > created for e in ends), new or back, day == end,
                    day == end and not later, created < day <= end, created <= day < end,
                    eligible is not None and day >= eligible, bool(trial) and day == end == converted,
                )
                out[g["id"], day] = tuple(map(int, flags))
                day += dt.timedelta(1)
    return out


def test_lifecycle_flags_follow_the_users_history(spark):
    draw, grants = random.Random(6), []
    date = lambda: dt.date(2021, 1, 1) + dt.timedelta(draw.randrange(40))
    for i in range(150):
        start = date()
        end = draw.choice([None, *(start + dt.timedelta(d) for d in (-1, 0, 1, 5, 9, 31))])
        grants.append({"id": f"g{i:03}", "user": f"u{draw.randrange(40)}", "name": draw.choice(NAMES), "start": start, "end": end, "created": start})
    noon = lambda day: day and dt.datetime(day.year, day.month, day.day, 17, tzinfo=dt.timezone.utc)
    rows = [(g["id"], g["user"], g["name"], noon(g["start"]), noon(g["end"]), noon(g["created"])) for g in grants]
    columns = "user_capability_id string, user_id string, capability_name string, active_from timestamp, active_to timestamp, created_timestamp timestamp"
    profiles = spark.createDataFrame([("u1", " Cord Cutter"), ("u1", "cord cutter"), ("u2", " ")], "user_id string, cord_status string")
    window = ("2021-01-04", "2021-03-20")
    found = lifecycle.lifecycle(spark.createDataFrame(rows + rows[:5], columns), profiles, window).collect()
    want = lifecycle_by_hand(grants, dt.date(2021, 1, 4), dt.date(2021, 3, 20))
    assert {(r.user_capability_id, r.date): tuple(r)[5:] for r in found} == want and len(found) == len(want)
    assert all(sum(flags[k] for flags in want.values()) for k in range(9))
    assert {r.segment for r in found if r.user_id == "u1"} == {"cord cutter"} and {r.segment for r in found if r.user_id == "u2"} == {None}


def test_returning_users_are_found(spark, sf001):
    assert lifecycle.capability_lifecycle_daily(spark, sf001).where("reinstate = 1").count() > 0


EMOJI = re.compile("[\U0001F000-\U0001FAFF☀-➿⬀-⯿︀-️‍]+")


def test_social_posts_match_parsed_json(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    resp = pq.read_table(os.path.join(folder, "social_responses.parquet")).to_pylist()
    want = {}
    for r in sorted(resp, key=lambda r: (r["requested_at"], r["response_id"])):
        if r["endpoint"] != "posts":
            continue
        for p in json.loads(r["body"])["data"]["posts"]:
            yt = r["platform"] == "yt"
            text = p.get("description") if yt else p.get("content")
            want[p["id"]] = (
                r["platform"],
                None if text is None else EMOJI.sub(" ", text),
                p.get("insights_post_clicks") if r["platform"] == "fb" else None,
                p.get("video_views") if yt else p.get("insights_video_views"),
                p.get("interactions"),
            )
    got = {
        r.post_id: (r.platform, r.content, r.post_clicks, r.video_views, r.interactions)
        for r in social.social_post_metrics(spark, folder).collect()
    }
    assert want and got == want


def test_churn_rate_edge_cases(spark):
    d = lambda m, day: dt.date(2021, m, day)
    # Made-up subscription days: a repeated row, a null user, a null source,
    # a user who left without opening the month, and a
    # mid-month active day that opens nothing.
    cols = "user_id string, report_date date, closing_active_ind int, churn_ind int, source string, subs_campaign_id string, subs_payment_provider string, subs_paid_ind int, subs_product string"
    rows = [
        ("u1", d(1, 31), 1, 0, "WEB", None, None, 1, "Limited-Ads "),
        ("u1", d(1, 31), 1, 0, "WEB", None, None, 1, "Limited-Ads "),
        ("u1", d(2, 10), 0, 1, "WEB", None, None, 1, "limited-ads"),
        ("u2", d(1, 31), 1, 0, "WEB", None, None, 1, "limited-ads"),
        ("u2", d(2, 28), 1, 0, "WEB", None, None, 1, "limited-ads"),
        (None, d(1, 31), 1, 0, "WEB", None, None, 1, "limited-ads"),
        ("u3", d(1, 31), 1, 0, None, None, None, 1, "COMMERCIAL-FREE"),
        ("u4", d(2, 5), 0, 1, "IAP", None, None, 1, "bundle"),
        ("u5", d(1, 15), 1, 0, "WEB", None, None, 1, "limited-ads"),
    ]
    got = {tuple(r) for r in subscriptions.churn_rate(spark.createDataFrame(rows, cols)).collect()}
    assert got == {
        (d(2, 28), "WEB", "Limited Ads", 2, 1, 0.5),
        (d(2, 28), "Null", "Commercial Free", 1, 0, 0.0),
    }  # u4 left without opening the month and is in neither count


def test_interval_gaps_match_lag_window(spark, sf001):
    subs = read_table(spark, sf001, "subscription_days")
    spans = subs.groupBy("subscription_id", "user_id").agg(
        F.min("report_date").alias("first_day"), F.max("report_date").alias("last_day")
    )
    before = F.lag("last_day").over(Window.partitionBy("user_id").orderBy("first_day", "subscription_id"))
    gap = (F.datediff("first_day", before) - 1).alias("gap")
    plain = {tuple(r) for r in spans.select("*", gap, gap > 0).collect()}
    assert {tuple(r) for r in subscriptions.interval_gaps(subs).collect()} == plain
    assert any(r[4] is not None for r in plain)
