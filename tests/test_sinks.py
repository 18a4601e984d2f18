"""Writes that must be repeatable: reruns and reloaded batches add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from subscope.plans import capabilities, eventlog, experiment, segments, subscriptions
from subscope.sources.tables import read_table
from tests.compare import compare_rows


def test_app_event_ingest_rerun_adds_nothing(spark, sf001, scratch):
    events = read_table(spark, sf001, "app_events")
    out = os.path.join(scratch, "events")
    eventlog.write_app_event_ingest(events, out)
    first = spark.read.parquet(f"{out}/events").count()
    eventlog.write_app_event_ingest(events, out)
    assert spark.read.parquet(f"{out}/events").count() == first
    valid = eventlog.app_event_ingest_validated(spark, sf001).count()
    assert first == valid
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    # Loads holding a part of one day leave the rest of it in place.
    days = [r.dt for r in spark.read.parquet(f"{out}/events").select("dt").distinct().collect()]
    one_day = sorted(days)[0]
    eventlog.write_app_event_ingest(events.where(F.col("dt") == one_day), out)
    assert spark.read.parquet(f"{out}/events").count() == first
    halves = os.path.join(scratch, "halves")
    for part in (0, 1):
        eventlog.write_app_event_ingest(events.where(F.pmod(F.xxhash64("uuid"), F.lit(2)) == part), halves)
    assert spark.read.parquet(f"{halves}/events").count() == first
    assert spark.read.parquet(f"{halves}/quarantine").count() == quarantine.count()
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_grant_upserts_in_load_order(spark, sf001, scratch):
    grants = read_table(spark, sf001, "capability_grants")
    path = os.path.join(scratch, "grants")
    loads = sorted(
        {(r.batch_year, r.batch_month, r.batch_day) for r in grants.select("batch_year", "batch_month", "batch_day").distinct().collect()}
    )
    # Merge the loads in three slices, then the last slice again.
    cut = [loads[: len(loads) // 3], loads[len(loads) // 3 : 2 * len(loads) // 3], loads[2 * len(loads) // 3 :]]
    for part in cut + [cut[-1]]:
        keys = spark.createDataFrame(part, "batch_year string, batch_month string, batch_day string")
        capabilities.upsert_grants_load(spark, path, grants.join(keys, ["batch_year", "batch_month", "batch_day"], "left_semi"))
    got = capabilities.read_grants_current(spark, path)
    want = capabilities.capability_grants_current(spark, sf001)
    assert not compare_rows(got.collect(), want.select(*got.columns).collect(), got.columns)


def test_late_loads_rewrite_only_their_partitions(spark, sf001, scratch):
    subs = read_table(spark, sf001, "subscription_days")
    path = os.path.join(scratch, "subs")
    load = subscriptions.load_date()
    first = subs.where(load < F.lit("2021-04-01").cast("date"))
    rest = subs.where(load >= F.lit("2021-04-01").cast("date"))
    subscriptions.merge_subscription_load(spark, path, first)
    subscriptions.merge_subscription_load(spark, path, rest)
    subscriptions.merge_subscription_load(spark, path, rest)
    got = spark.read.parquet(path)
    want = subscriptions.subscription_days_merge_late_loads(spark, sf001)
    assert not compare_rows(got.select(*want.columns).collect(), want.collect(), want.columns)


def test_assignment_and_trait_exports(spark, sf001, scratch):
    report = experiment.write_assignment(spark, sf001, os.path.join(scratch, "assignment"))
    ab = read_table(spark, sf001, "ab_assignment")
    dropped = ab.where(F.col("ecid").isNull() | (F.trim("ecid") == "")).count()
    assert report.first().dropped_null_ecid == dropped
    experiment.write_trait_export(spark, sf001, os.path.join(scratch, "traits"))
    csv = spark.read.option("header", True).csv(os.path.join(scratch, "traits"))
    assert csv.columns == ["ecid", "test_group"]
    assert csv.count() == experiment.ab_trait_export(spark, sf001).count()


def test_json_pages_keep_every_row(spark, scratch):
    """Pages bound the file size only: all rows come back, none over the page size."""
    import glob
    import json

    from subscope.plans.eventlog import write_json_pages

    df = spark.range(2500).selectExpr("id", "cast(id % 7 as string) as k").repartition(3)
    out = f"{scratch}/pages"
    write_json_pages(df, out, page_rows=400)
    files = glob.glob(f"{out}/*.json")
    sizes = [sum(1 for _ in open(f)) for f in files]
    assert max(sizes) <= 400 and sum(sizes) == 2500
    ids = sorted(json.loads(line)["id"] for f in files for line in open(f))
    assert ids == list(range(2500))
    write_json_pages(df.limit(10), out, page_rows=400)
    assert sum(sum(1 for _ in open(f)) for f in glob.glob(f"{out}/*.json")) == 10


def test_loaded_segments_are_stored(spark, sf001, scratch):
    profiles = read_table(spark, sf001, "viewer_profiles")
    segments.write_segments(profiles, f"{scratch}/segments")
    assert spark.read.parquet(f"{scratch}/segments").count() == profiles.count()
