"""Exact distributed ranking, ntile and median against plain references."""

from __future__ import annotations

import random
import statistics

import pytest
from subscope.operators.stats import exact_median, median_and_mean


def as_set(rows):
    return sorted(tuple(str(x) for x in r) for r in rows)


def skewed_rows(n: int, seed: int):
    """Made-up rows: one hot group holding a third of them, many ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        v = rnd.choice([0.0, 10.0, 30.0, rnd.random() * 100])
        rows.append((g, v, f"u{i:05d}"))
    return rows


@pytest.mark.parametrize("seed", [3, 4, 5, 6])
def test_exact_median_matches_statistics(spark, seed):
    rows = skewed_rows(5001, seed) + [("single", 5.0, "s"), ("nulls", None, "n")]
    df = spark.createDataFrame(rows, "g string, v double, k string")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    groups: dict = {}
    for g, v, _ in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: statistics.median(vs) for g, vs in groups.items()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12, abs=1e-12)


def test_exact_median_of_repeated_values(spark):
    rows = [("g", float(i % 97), f"k{i}") for i in range(20000)]
    df = spark.createDataFrame(rows, "g string, v double, k string")
    got = exact_median(df, ["g"], "v").collect()[0].median
    assert got == statistics.median([r[1] for r in rows])


def test_exact_median_spread_over_partitions(spark):
    """Many distinct values span partitions; in another group 60 % are equal."""
    rnd = random.Random(11)
    rows = [("g", rnd.random() * 1000, f"k{i}") for i in range(20001)]
    rows += [("h", 0.0 if i % 5 < 3 else float(i), f"h{i}") for i in range(3000)]
    rows += [("even", float(i), f"e{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double, k string")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in ("g", "h", "even"):
        assert got[g] == statistics.median([r[1] for r in rows if r[0] == g])


def test_median_and_mean_wide(spark):
    rows = [("a", 1.0, 10.0), ("a", 3.0, 30.0), ("b", 2.0, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    out = median_and_mean(df, ["g"], {"x": "x", "y": "y"})
    got = {r.g: r.asDict() for r in out.collect()}
    assert got["a"]["median_x"] == 2.0 and got["a"]["mean_y"] == 20.0
    assert got["b"]["median_y"] is None and got["b"]["mean_x"] == 2.0
