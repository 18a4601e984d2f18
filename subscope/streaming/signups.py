"""Streaming sign-up jobs over the landed export feed.

All jobs take the folder holding the feed files, a glob selecting them and a
job folder (checkpoint plus output tables).  Rerunning a job on the same job
folder resumes from its checkpoint: files already processed are skipped and a
replayed micro-batch overwrites its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions.dates import BUSINESS_ZONE, as_date, local_date, parse_utc
from subscope.functions.text import norm_email
from subscope.plans.signups import (
    LATENESS_SECONDS,
    TIME_FORMAT,
    earliest,
    external,
    hourly_counts,
    new_or_earlier,
    signup_rows,
    with_lateness,
)
from subscope.sources.tables import read_table_stream
from subscope.streaming.incremental import (
    latest_per_key,
    read_batches,
    rows_with_keys,
    run_available,
    write_batch,
)

FEED = "signup_feed"


def _feed(spark: SparkSession, folder: str, glob: str | None, max_files: int | None) -> DataFrame:
    return read_table_stream(spark, folder, FEED, glob, max_files)


# ---------------------------------------------------------------------------
# Contact sink: admit each contact once, snapshot today's count per run
# ---------------------------------------------------------------------------


def run_hourly_signup_ingest(
    spark: SparkSession,
    folder: str,
    job: str,
    glob: str | None = None,
    run_ts: dt.datetime | None = None,
    max_files: int | None = None,
) -> int:
    """Admit new contacts into ``<job>/contacts`` and append a snapshot row
    ``(run_ts, distinct external contacts joined on the run's New York date)``
    to ``<job>/snapshots`` after each micro-batch; a run that finds no new
    file writes a zero snapshot row.  Returns the number of micro-batches.

    A stored contact that turns out to have signed up earlier is stored again with
    that time; :func:`contact_sink` reads the earliest."""
    contacts = f"{job}/contacts"
    snapshots = f"{job}/snapshots"
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    if run_ts.tzinfo is None:  # else it would be read in the driver's own zone
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    ts_col = F.lit(run_ts).cast("timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink = read_batches(spark, contacts, before=batch_id)
        write_batch(new_or_earlier(signup_rows(batch), sink), contacts, batch_id)
        stored = earliest(read_batches(spark, contacts))
        today = stored.where(F.col("joined_date") == local_date(ts_col, BUSINESS_ZONE))
        snap = external(today).agg(F.countDistinct("email").alias("contacts")).select(
            ts_col.alias("run_ts"), "contacts"
        )
        write_batch(snap, snapshots, batch_id)

    n = run_available(_feed(spark, folder, glob, max_files), handle, f"{job}/checkpoint")
    if n == 0:
        zero = spark.range(1).select(
            ts_col.alias("run_ts"), F.lit(0).cast("long").alias("contacts")
        )
        zero.write.mode("append").parquet(f"{snapshots}/batch_id=-1")
    return n


def contact_sink(spark: SparkSession, job: str) -> DataFrame:
    """The contact sink of an ingest job: one row per e-mail at its first sign-up."""
    return earliest(read_batches(spark, f"{job}/contacts"))


# ---------------------------------------------------------------------------
# Consent: the latest sign-up or unsubscribe of each contact
# ---------------------------------------------------------------------------


def run_contact_consent(
    spark: SparkSession,
    folder: str,
    job: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Keep each contact's latest sign-up or unsubscribe in the state store.

    Every micro-batch writes the contacts it touched to ``<job>/consent`` and those
    whose status changed, or is new, to ``<job>/changes``.  An older event in a later
    file changes nothing; in the same second an unsubscribe wins."""
    event = F.lower(F.trim("event"))
    events = _feed(spark, folder, glob, max_files).select(
        norm_email(F.col("email")).alias("email"),
        parse_utc(F.col("timestamp"), TIME_FORMAT).alias("last_event_at"),
        F.when(event == "signup", "subscribed").when(event == "unsubscribe", "unsubscribed").alias("status"),
    )
    # 'unsubscribed' is the greater of the two.
    latest = (
        events.where("email is not null and last_event_at is not null and status is not null")
        .groupBy("email")
        .agg(F.max(F.struct("last_event_at", "status")).alias("last"))
        .select("email", "last.*")
    )
    consent = f"{job}/consent"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, consent, batch_id)
        touched = spark.read.parquet(f"{consent}/batch_id={batch_id}")
        known = read_batches(spark, consent, before=batch_id)
        before = latest_per_key(known, ["email"]).select("email", F.col("status").alias("before"))
        changed = touched.join(before, "email", "left").where("before is null or before <> status")
        write_batch(changed.select("email", "before", "status", "last_event_at"), f"{job}/changes", batch_id)

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{job}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def consent_table(spark: SparkSession, job: str) -> DataFrame:
    """Who may be mailed after all files read so far."""
    stored = latest_per_key(read_batches(spark, f"{job}/consent"), ["email"])
    return stored.select("email", "status", "last_event_at")


# ---------------------------------------------------------------------------
# Hourly counts by event time with a one-hour lateness allowance
# ---------------------------------------------------------------------------


def run_hourly_stream_counts(
    spark: SparkSession,
    folder: str,
    job: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> int:
    """Keep the sign-up rows that arrived in time, and after each micro-batch
    emit the counts of every hour that is closed: no export file timed later can
    still count for it.  An hour is emitted again when a file that was timed
    earlier but read later adds to it; :func:`closed_hours` reads the latest.

    Stored rows are keyed by (file_name, line_no), so a replayed file adds
    nothing.  Each batch's rows are written sorted by hour, and a micro-batch
    only reads stored rows of the hours it touches (to drop repeats) and of
    the hours it closes (to count them), through a range filter the Parquet
    scan applies to row-group statistics.  Which hours are still open comes
    from two small tables (hours seen, hours emitted) and the feed's time
    horizon from a one-row-per-batch table, so no batch rescans the history."""
    rows_path = f"{job}/rows"
    seen_path = f"{job}/seen"
    horizon_path = f"{job}/horizon"
    hours_path = f"{job}/hours"
    hour_key = F.floor(F.unix_seconds("hour_start") / 3600).cast("long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_lateness(signup_rows(batch)).where(
            F.col("event_ts").isNotNull() & F.col("on_time")
        )
        rows = rows.select(
            hour_key.alias("hour_key"), "hour_start", "file_name", "line_no", "email", "file_ts"
        ).dropDuplicates(["file_name", "line_no"])
        # One micro-batch feeds several reads and writes: compute it once.
        fresh = rows.persist()
        prior = read_batches(spark, rows_path, before=batch_id)
        if prior is not None:
            touched = fresh.select("hour_key")
            rows = fresh.join(
                rows_with_keys(prior, touched, "hour_key").select("file_name", "line_no"),
                ["file_name", "line_no"],
                "left_anti",
            ).persist()
        write_batch(rows, rows_path, batch_id, sort_by="hour_key")
        write_batch(rows.select("hour_key").distinct(), seen_path, batch_id)
        write_batch(rows.agg(F.max("file_ts").alias("file_ts")), horizon_path, batch_id)
        rows.unpersist()
        fresh.unpersist()

        # Latest file time seen so far, as a scalar subquery.
        horizon = read_batches(spark, horizon_path).agg(F.max("file_ts")).scalar()
        # Hours of this batch count as open again: a late file corrects them.
        seen = read_batches(spark, seen_path)
        open_hours = seen.groupBy("hour_key").agg(F.max("batch_id").alias("latest"))
        emitted = read_batches(spark, hours_path, before=batch_id)
        if emitted is not None:
            done = emitted.select(hour_key.alias("hour_key"))
            open_hours = open_hours.join(
                done,
                (open_hours.hour_key == done.hour_key) & (open_hours.latest < batch_id),
                "left_anti",
            )
        closing = open_hours.where(
            F.col("hour_key") * 3600 + 3600 + LATENESS_SECONDS < F.unix_seconds(horizon)
        )
        stored = rows_with_keys(read_batches(spark, rows_path), closing, "hour_key")
        write_batch(hourly_counts(stored), hours_path, batch_id)

    return run_available(_feed(spark, folder, glob, max_files), handle, f"{job}/checkpoint")


def hourly_stream_result(spark: SparkSession, job: str) -> DataFrame:
    """Counts per hour over every row kept so far (closed and still open hours)."""
    return hourly_counts(read_batches(spark, f"{job}/rows"))


def closed_hours(spark: SparkSession, job: str) -> DataFrame:
    """Latest counts of every closed hour."""
    return latest_per_key(read_batches(spark, f"{job}/hours"), ["hour_start"])


# ---------------------------------------------------------------------------
# Approximate running distinct contacts per business day
# ---------------------------------------------------------------------------


def run_running_distinct_approx(
    spark: SparkSession,
    folder: str,
    job: str,
    glob: str | None = None,
    rsd: float = 0.01,
    max_files: int | None = None,
) -> int:
    """Streaming aggregation: an HyperLogLog++ sketch per joined date kept in
    the state store; each micro-batch writes the days it updated."""
    rows = external(signup_rows(_feed(spark, folder, glob, max_files))).where(
        F.col("event_ts").isNotNull()
    )
    agg = rows.groupBy("joined_date").agg(
        F.approx_count_distinct("email", rsd).alias("approx_contacts")
    )
    out = f"{job}/days"
    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, out, bid))
        .option("checkpointLocation", f"{job}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return 0


def running_distinct_result(spark: SparkSession, job: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{job}/days"), ["joined_date"])


# ---------------------------------------------------------------------------
# Daily counts, each export file processed once
# ---------------------------------------------------------------------------


def run_daily_signup_counts(
    spark: SparkSession,
    folder: str,
    job: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> int:
    """Keep distinct (joined_date, e-mail) pairs of external sign-ups; each
    micro-batch recounts only the days it touched, so rerunning a day replaces
    its row.  Pairs are distinct, so lines that arrive twice count once, and an
    export file may be spread over several batches."""
    pairs_path = f"{job}/pairs"
    span_path = f"{job}/span"
    days_path = f"{job}/days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = signup_rows(batch).where(F.col("event_ts").isNotNull())
        pairs = external(rows).select("joined_date", "email").distinct()
        span = rows.agg(F.min("joined_date").alias("lo"), F.max("joined_date").alias("hi"))
        write_batch(pairs, pairs_path, batch_id)
        write_batch(span, span_path, batch_id)
        stored = read_batches(spark, pairs_path)
        touched = pairs.select("joined_date").distinct()
        counts = (
            stored.join(touched, "joined_date", "left_semi")
            .select("joined_date", "email")
            .distinct()
            .groupBy("joined_date")
            .agg(F.count(F.lit(1)).alias("email_count"))
        )
        write_batch(counts, days_path, batch_id)

    return run_available(_feed(spark, folder, glob, max_files), handle, f"{job}/checkpoint")


def daily_counts_result(spark: SparkSession, job: str) -> DataFrame:
    """Latest count per day, zero-filled between the first and last sign-up day."""
    counts = latest_per_key(read_batches(spark, f"{job}/days"), ["joined_date"])
    span = read_batches(spark, f"{job}/span")
    spine = span.agg(F.min("lo").alias("_lo"), F.max("hi").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("joined_date")
    )
    return spine.join(counts, "joined_date", "left").select(
        "joined_date", F.coalesce("email_count", F.lit(0)).cast("long").alias("email_count")
    )


def as_of_day(day: str) -> dt.datetime:
    """Noon UTC of ``day`` - a run time whose New York date is ``day``."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, 17, 0, 0)


# ---------------------------------------------------------------------------
# One-call runs over a folder: run the job in a fresh job folder under the
# session's checkpoint root and return its final result.
# ---------------------------------------------------------------------------


def hourly_signup_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts admitted by the incremental ingest over every file in ``folder``."""
    from subscope.session import scratch_path

    job = scratch_path(spark, "signup-ingest")
    run_hourly_signup_ingest(spark, folder, job)
    return contact_sink(spark, job)


def contact_consent_current(spark: SparkSession, folder: str) -> DataFrame:
    """Each contact's latest sign-up or unsubscribe over every file in ``folder``."""
    from subscope.session import scratch_path

    job = scratch_path(spark, "contact-consent")
    run_contact_consent(spark, folder, job)
    return consent_table(spark, job)


def signup_hourly_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sign-up counts by event time kept by the streaming job."""
    from subscope.session import scratch_path

    job = scratch_path(spark, "signup-hourly")
    run_hourly_stream_counts(spark, folder, job)
    return hourly_stream_result(spark, job)


def signup_running_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct external contacts per joined date from the stream."""
    from subscope.session import scratch_path

    job = scratch_path(spark, "signup-distinct")
    run_running_distinct_approx(spark, folder, job)
    return running_distinct_result(spark, job)


def daily_signup_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts maintained by the file-once incremental job."""
    from subscope.session import scratch_path

    job = scratch_path(spark, "signup-daily")
    run_daily_signup_counts(spark, folder, job)
    return daily_counts_result(spark, job)
