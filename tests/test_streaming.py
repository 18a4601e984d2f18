"""Incremental jobs: several files, restarts from the checkpoint, replays.

Input files are cut from the real feed table by the test, in file-time order,
so later runs see later export files.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from subscope.sources.tables import read_table
from subscope.streaming import errors as error_stream
from subscope.streaming import signups as stream
from tests.compare import compare_rows


def split_table(src: str, name: str, dest: str, parts: int, sort_col: str) -> list[str]:
    """Write ``parts`` files ``<name>-<i>.parquet`` holding consecutive slices."""
    t = pq.read_table(os.path.join(src, f"{name}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(sort_col, "ascending")]))
    size = (t.num_rows + parts - 1) // parts
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"{name}-{i}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def stage(files: list[str], landing: str, upto: int) -> None:
    """Make the first ``upto`` files visible in the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for p in files[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture()
def feed_parts(sf001, scratch):
    files = split_table(sf001, "signup_feed", os.path.join(scratch, "parts"), 3, "file_name")
    return files, os.path.join(scratch, "landing"), os.path.join(scratch, "job")


def test_error_stream_restart(spark, sf001, scratch):
    files = split_table(sf001, "app_events", os.path.join(scratch, "ev"), 3, "received_timestamp")
    landing, job = os.path.join(scratch, "ev-landing"), os.path.join(scratch, "ev-job")
    glob = "app_events-*.parquet"
    for upto in (1, 2, 3):
        stage(files, landing, upto)
        error_stream.run_error_events_stream(spark, landing, job, glob)
    got = error_stream.error_stream_result(spark, job).collect()
    ev = read_table(spark, sf001, "app_events").where(F.col("type") == "error")
    want = (
        ev.groupBy(
            F.timestamp_seconds(F.floor(F.unix_seconds("received_timestamp") / 3600) * 3600).alias("h"),
            F.col("payload.code"),
        )
        .agg(F.countDistinct("uuid"))
        .collect()
    )
    assert not compare_rows(got, want, ["hour_start", "code", "errors"])
    finished = spark.read.parquet(f"{job}/hours")
    assert finished.count() == finished.select("hour_start", "code").distinct().count()
    # Files arrive in received-time order, so an emitted pair is final.
    final = {(r.hour_start, r.code): r.errors for r in got}
    sent = {(r.hour_start, r.code): r.errors for r in finished.collect()}
    assert sent and all(final[k] == v for k, v in sent.items())


def test_files_read_out_of_order_correct_closed_hours(spark, sf001, scratch):
    """The last slice of each table is read first; closed hours still end up right."""
    feed = split_table(sf001, "signup_feed", os.path.join(scratch, "parts"), 2, "file_name")[::-1]
    landing, job = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    events = split_table(sf001, "app_events", os.path.join(scratch, "ev"), 2, "received_timestamp")[::-1]
    for upto in (1, 2):
        stage(feed, landing, upto)
        stage(events, landing, upto)
        stream.run_hourly_stream_counts(spark, landing, job, "signup_feed-*.parquet")
        error_stream.run_error_events_stream(spark, landing, job + "-errors", "app_events-*.parquet")
    final = {r.hour_start: (r.signups, r.contacts) for r in stream.hourly_stream_result(spark, job).collect()}
    closed = {r.hour_start: (r.signups, r.contacts) for r in stream.closed_hours(spark, job).collect()}
    assert min(final) in closed and all(final[h] == v for h, v in closed.items())
    final = {(r.hour_start, r.code): r.errors for r in error_stream.error_stream_result(spark, job + "-errors").collect()}
    ended = {(r.hour_start, r.code): r.errors for r in error_stream.finished_hours(spark, job + "-errors").collect()}
    assert min(h for h, _ in final) in {h for h, _ in ended} and all(final[k] == v for k, v in ended.items())
