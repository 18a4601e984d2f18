"""Intervals in force against a nested loop, and rolling viewers against exact counts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from subscope.operators.intervals import days_in_force, in_force
from subscope.plans.active_viewers import active_viewers_rolling, add_to_summaries, rolling_viewers
from subscope.sources.tables import Tables

FIRST, LAST = dt.date(2021, 1, 10), dt.date(2021, 6, 20)


def test_days_in_force_equal_nested_loop(spark):
    """One user holds thousands of intervals."""
    draw = random.Random(2)

    def day():
        return dt.date(2020, 12, 1) + dt.timedelta(draw.randrange(240))

    spans = [(draw.choice(["a", "b", "c"]), day(), draw.choice([None, day()])) for _ in range(30)]
    for _ in range(3000):
        start = day()
        spans.append(("many", start, start + dt.timedelta(draw.randrange(3)) if start.day % 7 else start))
    spans.append(("none", None, day()))
    table = spark.createDataFrame(spans, "user string, start date, end date")
    held = days_in_force(table, ["user"], FIRST, LAST)
    assert held.count() == held.select("user", "month_end").distinct().count()
    dates = spark.createDataFrame([(FIRST - dt.timedelta(20) + dt.timedelta(i),) for i in range(220)], "date date")
    found = dates.join(held, F.last_day("date") == F.col("month_end")).where(in_force(F.col("days"), F.col("date")))
    assert {(r.user, r.date) for r in found.select("user", "date").collect()} == {
        (user, FIRST + dt.timedelta(i))
        for i in range((LAST - FIRST).days + 1)
        for user, start, end in spans
        if start and start <= FIRST + dt.timedelta(i) <= (end or LAST)
    }


def test_rolling_viewers_are_near_exact_counts(spark, sf001, scratch):
    content = Tables(spark, sf001).content_viewing
    found = {(r.date, r.brand): tuple(r)[2:] for r in active_viewers_rolling(spark, sf001).collect()}
    rows = content.select("date", "app_brand", "user_id", "total_total_minutes").collect()
    brands = {r.app_brand for r in rows} | {"TOTAL"}
    first, last = min(r.date for r in rows), max(r.date for r in rows)
    assert len(found) == len(brands) * ((last - first).days + 1)
    seen = {}
    for r in rows:
        if (r.total_total_minutes or 0) > 0:
            for brand in (r.app_brand, "TOTAL"):
                seen.setdefault((r.date, brand), set()).add(r.user_id)
    for (date, brand), counts in found.items():
        for length, count in zip((1, 7, 28), counts):
            days = (date - dt.timedelta(i) for i in range(length))
            exact = len(set().union(*(seen.get((d, brand), ()) for d in days)))
            assert abs(count - exact) <= max(1, exact * 0.05)

    # The same summaries come from loads that overlap and arrive in another order.
    late = F.pmod(F.xxhash64("user_id"), F.lit(3)) == 0
    for load in (content.where(~late), content.where(late), content.where(late)):
        add_to_summaries(spark, load, f"{scratch}/summaries")
    again = rolling_viewers(spark.read.parquet(f"{scratch}/summaries")).collect()
    differing = [r for r in again if any(abs(a - b) > max(1, b * 0.02) for a, b in zip(tuple(r)[2:], found[r.date, r.brand]))]
    assert len(again) == len(found) and not differing
