"""Column helpers on small made-up rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from subscope.functions.dates import format_in_zone, months_crossed, parse_utc, week_end_sunday
from subscope.functions.labels import arm_of_code, plan_of_product, provider_label, usage_bucket
from subscope.functions.text import path_level, query_param, query_param_count, strip_emoji


def test_query_param_rules(spark):
    rows = [
        ("product=&product=a_b&xproduct=z",),
        ("xproduct=z&adCsid=strm%2Fweb%2F",),
        ("product",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "q string")
    got = df.select(
        query_param(F.col("q"), "product").alias("p"),
        query_param(F.col("q"), "adCsid").alias("c"),
        query_param_count(F.col("q"), "product").alias("n"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("a_b", None, 2),
        (None, "strm%2Fweb%2F", 0),
        (None, None, 1),
        (None, None, None),
    ]


def test_path_levels(spark):
    df = spark.createDataFrame([("Home||grid|row-1",), ("home/grid",), (None,)], "p string")
    got = df.select(*[path_level(F.col("p"), "|", i).alias(f"l{i}") for i in range(3)]).collect()
    assert [tuple(r) for r in got] == [("Home", "", "grid"), ("home/grid", None, None), (None, None, None)]


def test_strip_emoji_keeps_other_scripts(spark):
    # Made-up post text with emoji runs, CJK and curly quotes.
    df = spark.createDataFrame([("Who’s 🔥🔥 家の物語 🏠➡️🏡 done",)], "t string")
    got = df.select(strip_emoji(F.col("t"))).first()[0]
    assert got == "Who’s   家の物語   done"


def test_labels(spark):
    df = spark.createDataFrame(
        [(" Monthly-Limited-Ads ", "71830412", 10.0, None, None, "x")],
        "p string, icc string, m double, src string, camp string, pp string",
    )
    r = df.select(
        plan_of_product(F.col("p")),
        arm_of_code(F.col("icc")),
        usage_bucket(F.col("m")),
        provider_label(F.col("src"), F.col("camp"), F.col("pp")),
    ).first()
    assert tuple(r) == ("Limited Ads", "A5", "10-30", "Null")
    edges = spark.createDataFrame([(x,) for x in (9.99, 30.0, 60.0, 100.0, 100.01)], "m double")
    assert [r[0] for r in edges.select(usage_bucket(F.col("m"))).collect()] == [
        "<10", "10-30", "30-60", "60-100", "100+",
    ]


def test_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 31), dt.date(2021, 2, 1), dt.date(2021, 3, 7))], "a date, b date, c date"
    )
    r = df.select(months_crossed(F.col("a"), F.col("b")), week_end_sunday(F.col("c")), week_end_sunday(F.col("b"))).first()
    assert tuple(r) == (1, dt.date(2021, 3, 7), dt.date(2021, 2, 7))


def test_zone_helpers_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2021-03-14 09:30:00",)], "t string")
        r = df.select(
            F.unix_seconds(parse_utc(F.col("t"), "yyyy-MM-dd HH:mm:ss")).alias("e"),
            format_in_zone(parse_utc(F.col("t"), "yyyy-MM-dd HH:mm:ss"), "HH:mm", "America/New_York").alias("ny"),
        ).first()
        assert r.e == 1615714200 and r.ny == "05:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
