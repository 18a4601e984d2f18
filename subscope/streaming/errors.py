"""Streaming count of app error events per received hour and error code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions.dates import floor_hour
from subscope.sources.tables import read_table_stream
from subscope.streaming.incremental import (
    latest_per_key,
    read_batches,
    rows_with_keys,
    run_available,
    write_batch,
)

LOG = "app_events"


def error_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "code").agg(F.countDistinct("uuid").alias("errors"))


def run_error_events_stream(
    spark: SparkSession,
    folder: str,
    job: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> int:
    """Read the event log as a stream and keep one row per error event
    (``uuid``) with its received hour and code.  After each micro-batch the
    (hour, code) pairs whose hour is finished - the stream's received time
    has moved past its end - are appended to ``<job>/hours``, once when the hour
    ends and again when a file read later adds to it; :func:`finished_hours`
    reads the latest count of each pair.

    Repeated uuids are exact copies with the same received time, so the
    de-duplication against earlier batches only reads stored rows of the
    hours a batch touches, and counting only those of the hours being closed
    (a range filter the Parquet scan applies to the hour-sorted batch files).
    Open pairs and the time horizon come from small per-batch tables.  A
    restart resumes from ``<job>/checkpoint`` and a replayed batch overwrites
    its own output, so nothing is counted twice."""
    rows_path = f"{job}/rows"
    seen_path = f"{job}/seen"
    horizon_path = f"{job}/horizon"
    hours_path = f"{job}/hours"
    hour_key = F.floor(F.unix_seconds("hour_start") / 3600).cast("long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (
            batch.where(F.col("type") == "error")
            .select(
                "uuid",
                floor_hour(F.col("received_timestamp")).alias("hour_start"),
                F.col("payload.code").alias("code"),
                "received_timestamp",
            )
            .dropDuplicates(["uuid"])
            .withColumn("hour_key", hour_key)
        )
        # One micro-batch feeds several reads and writes: compute it once.
        fresh = rows.persist()
        prior = read_batches(spark, rows_path, before=batch_id)
        if prior is not None:
            touched = fresh.select("hour_key")
            rows = fresh.join(
                rows_with_keys(prior, touched, "hour_key").select("hour_key", "uuid"),
                ["hour_key", "uuid"],
                "left_anti",
            ).persist()
        write_batch(rows, rows_path, batch_id, sort_by="hour_key")
        write_batch(rows.select("hour_key", "code").distinct(), seen_path, batch_id)
        write_batch(
            rows.agg(F.max("received_timestamp").alias("received_timestamp")),
            horizon_path,
            batch_id,
        )
        rows.unpersist()
        fresh.unpersist()

        # Latest received time seen so far, as a scalar subquery.
        horizon = read_batches(spark, horizon_path).agg(F.max("received_timestamp")).scalar()
        # Pairs of this batch count as open again: a late file corrects them.
        seen = read_batches(spark, seen_path)
        open_pairs = seen.groupBy("hour_key", "code").agg(F.max("batch_id").alias("latest"))
        emitted = read_batches(spark, hours_path, before=batch_id)
        if emitted is not None:
            done = emitted.select(hour_key.alias("hour_key"), "code")
            open_pairs = open_pairs.join(
                done,
                (open_pairs.hour_key == done.hour_key)
                & open_pairs.code.eqNullSafe(done.code)
                & (open_pairs.latest < batch_id),
                "left_anti",
            )
        closing = open_pairs.where(F.col("hour_key") * 3600 + 3600 <= F.unix_seconds(horizon))
        stored = rows_with_keys(read_batches(spark, rows_path), closing, "hour_key")
        counts = error_counts(stored).withColumn("hour_key", hour_key)
        finished = counts.join(
            closing,
            (counts.hour_key == closing.hour_key) & counts.code.eqNullSafe(closing.code),
            "left_semi",
        ).drop("hour_key")
        write_batch(finished, hours_path, batch_id)

    return run_available(
        read_table_stream(spark, folder, LOG, glob, max_files), handle, f"{job}/checkpoint"
    )


def error_stream_result(spark: SparkSession, job: str) -> DataFrame:
    """Exact counts per (hour_start, code) over every error event stored so far."""
    return error_counts(read_batches(spark, f"{job}/rows"))


def finished_hours(spark: SparkSession, job: str) -> DataFrame:
    """Latest count of every (hour_start, code) pair whose hour has ended."""
    return latest_per_key(read_batches(spark, f"{job}/hours"), ["hour_start", "code"])


def error_events_stream_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Error counts per received hour and code kept by the streaming job."""
    from subscope.session import scratch_path

    job = scratch_path(spark, "error-stream")
    run_error_events_stream(spark, folder, job)
    return error_stream_result(spark, job)
