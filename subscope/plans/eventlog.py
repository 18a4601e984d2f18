"""Client event-log and playback-API reports.

The app event log is a nested record per event (``session`` and ``payload``
structs, plus the session again as a JSON string).  Reports filter on event
type, app version and product, split page locations into levels, and count
distinct events or users.  Repeated ``uuid`` values are exact copies, so
distinct counts of ``uuid`` make every report insensitive to them.

The playback API log carries the ad request as a raw query string; parameters
are looked up with built-in array functions, never a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.functions.dates import (
    BUSINESS_ZONE,
    format_in_zone,
    instant_of_wall,
    utc_wall,
    week_end_sunday,
)
from subscope.functions.text import path_level, query_param, query_param_count
from subscope.operators.sinks import merge_into_partitions
from subscope.sources.tables import Tables

PRODUCT = "streamly_us"


def _product(e: DataFrame) -> Column:
    return F.col("payload.productAttributes.name") == PRODUCT


def _levels(col: str, n: int, names: str) -> list[Column]:
    return [path_level(F.col(col), "|", i).alias(names[i]) for i in range(n)]


def error_drilldown(
    spark: SparkSession,
    base: str,
    day: str = "2021-05-01",
    code: str = "PlanLookupError.noPlansReturned",
) -> DataFrame:
    """Per event of one error code on one day: device, app, OS, screen and
    error details."""
    e = Tables(spark, base).app_events
    rows = e.where(
        (F.col("dt") == day)
        & (F.col("version") == "2.2.0")
        & (F.col("type") == "error")
        & (F.col("payload.code") == code)
    )
    parsed = F.try_to_timestamp(F.substring("timestamp", 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return rows.select(
        "uuid",
        F.date_format(parsed, "dd-MMM-yyyy").alias("date"),
        "timestamp",
        F.col("session.userId").alias("userid"),
        F.col("payload.productAttributes.name").alias("app_name"),
        F.col("payload.productAttributes.version").alias("app_version"),
        F.col("session.platform").alias("device"),
        F.col("payload.clientAttributes.os.version").alias("os_version"),
        F.col("subType").alias("subtype"),
        F.col("payload.type").alias("error_type"),
        F.col("payload.severity").alias("severity"),
        F.col("payload.code").alias("code"),
        F.col("payload.name").alias("error_name"),
        F.col("payload.message").alias("error_message"),
        F.col("payload.screenName").alias("screen_name"),
        F.col("payload.errorAction").alias("error_action"),
    ).dropDuplicates(["uuid"])


def distinct_page_paths(spark: SparkSession, base: str) -> DataFrame:
    """Distinct first three levels of home content-grid locations."""
    e = Tables(spark, base).app_events
    rows = e.where(
        (F.col("version") == "2.2.0") & (F.col("type") == "interaction") & _product(e)
    ).select(*_levels("payload.location", 3, "abc"))
    return (
        rows.where(
            (F.lower("a") == "home") & (F.lower("b") == "content-grid") & F.col("c").isNotNull()
        )
        .select(*[F.lower(c).alias(c) for c in "abc"])
        .distinct()
    )


def recent_browse_by_referrer(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The ``n`` latest browse views referred from a home content-grid page.

    ``orderBy(..).limit(n)`` plans as a distributed top-n: every partition
    keeps its own best ``n`` rows and only those are merged."""
    e = Tables(spark, base).app_events
    rows = (
        e.where(
            (F.col("version") == "2.2.0")
            & (F.col("type") == "browse")
            & (F.col("subType") == "view")
            & _product(e)
        )
        .select("uuid", "received_timestamp", *_levels("payload.referringScreenLocation", 5, "abcde"))
        .where((F.lower("a") == "home") & (F.lower("b") == "content-grid"))
        .dropDuplicates(["uuid"])
    )
    return rows.orderBy(F.col("received_timestamp").desc(), F.col("uuid").asc()).limit(n)


def _clicks(e: DataFrame) -> DataFrame:
    return e.where((F.col("type") == "interaction") & (F.col("subType") == "click"))


def click_targets_anonymous_web(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events and users per click target of anonymous web users."""
    e = Tables(spark, base).app_events
    rows = _clicks(e).where(
        (F.lower("session.platform") == "web") & (F.col("session.flow") == "anonymous")
    )
    keys = {
        "element": F.col("payload.element"),
        "target_uri": F.col("payload.targetURI"),
        "target_text": F.col("payload.targetText"),
    }
    return _event_user_counts(rows, keys)


def click_targets_by_screen(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events and users per screen URI and target text."""
    e = Tables(spark, base).app_events
    keys = {"screen_uri": F.col("payload.screenURI"), "target_text": F.col("payload.targetText")}
    return _event_user_counts(_clicks(e), keys)


def _event_user_counts(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    sel = rows.select(*[c.alias(n) for n, c in keys.items()], "uuid", F.col("session.userId").alias("_u"))
    for n in keys:
        sel = sel.where(F.col(n).isNotNull())
    return sel.groupBy(*keys).agg(
        F.countDistinct("uuid").alias("events"), F.countDistinct("_u").alias("users")
    )


def rail_locations_per_platform(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users per platform and home-page network-logo-rail location."""
    e = Tables(spark, base).app_events
    loc = F.lower("payload.location")
    rows = _clicks(e).where(
        F.col("version").startswith("2.")
        & _product(e)
        & loc.contains("network-logo-rail")
        & loc.startswith("home|")
        & F.col("session.platform").isNotNull()
        & F.col("session.userId").isNotNull()
    )
    return rows.groupBy(
        F.lower("session.platform").alias("platform"), loc.alias("location")
    ).agg(F.countDistinct("session.userId").alias("users"))


def location_target_counts(spark: SparkSession, base: str, platform: str = "firetv") -> DataFrame:
    """Event counts per location and target text on one platform's tabbed home pages."""
    e = Tables(spark, base).app_events
    rows = e.where(
        (F.lower("session.platform") == platform.lower())
        & F.col("version").startswith("2.")
        & (F.col("type") == "interaction")
        & _product(e)
        & F.lower("payload.location").startswith("home|tabbed-content|")
        & F.col("payload.location").isNotNull()
        & F.col("payload.targetText").isNotNull()
    )
    return rows.groupBy(
        F.col("payload.location").alias("location"), F.col("payload.targetText").alias("target_text")
    ).agg(F.countDistinct("uuid").alias("events"))


def _monthly_page_users(
    spark: SparkSession, base: str, prefixes: tuple[str, ...], platform: str = "roku"
) -> DataFrame:
    t = Tables(spark, base)
    e = t.app_events
    loc = F.lower("payload.location")
    rows = _clicks(e).where(
        F.col("dt").between("2021-03-01", "2021-07-01")
        & F.col("version").startswith("2.")
        & _product(e)
        & (F.col("session.platform") == platform)
        & (F.col("session.flow") != "anonymous")
        & F.greatest(*[loc.startswith(p) for p in prefixes])
    )
    users = rows.select(
        F.get_json_object("session_json", "$.userid").alias("user_id"),
        format_in_zone(F.col("received_timestamp"), "yyyy-MM", BUSINESS_ZONE).alias("est_month"),
    ).where(F.col("user_id").isNotNull())
    seg = t.viewer_profiles.select("user_id", F.col("cord_status").alias("segment")).distinct()
    return (
        users.join(seg, "user_id")
        .groupBy("est_month", "segment")
        .agg(F.countDistinct("user_id").alias("users"))
    )


def brand_hub_monthly_users(spark: SparkSession, base: str) -> DataFrame:
    """Monthly distinct users per segment who clicked into channel pages on Roku."""
    return _monthly_page_users(spark, base, ("channel/", "channel|"))


def genre_page_monthly_users(spark: SparkSession, base: str) -> DataFrame:
    """Monthly distinct users per segment who clicked into genre pages on Roku."""
    return _monthly_page_users(spark, base, ("genres/", "genres|"))


# ---------------------------------------------------------------------------
# Validated ingest of the event log
# ---------------------------------------------------------------------------

ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"


def event_time(text: Column) -> Column:
    """UTC instant of ``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` text; null otherwise."""
    wall = F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")
    return F.when(text.rlike(ISO_UTC), instant_of_wall(wall))


def validate_app_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into (valid, quarantined) events."""
    with_ts = events.withColumn("event_ts", event_time(F.col("timestamp")))
    valid = (
        with_ts.where(F.col("event_ts").isNotNull())
        .dropDuplicates(["uuid"])
        .select(
            "uuid",
            "event_ts",
            "received_timestamp",
            "dt",
            "type",
            F.col("subType").alias("sub_type"),
            F.lower("session.platform").alias("platform"),
            F.col("session.userId").alias("user_id"),
            (F.col("received_timestamp") > F.col("event_ts") + F.expr("INTERVAL 1 HOUR")).alias(
                "late"
            ),
        )
    )
    invalid = (
        with_ts.where(F.col("event_ts").isNull())
        .dropDuplicates(["uuid"])
        .select(
            "uuid",
            "timestamp",
            "received_timestamp",
            "dt",
            F.when(F.col("timestamp").isNull(), "missing timestamp")
            .otherwise("unreadable timestamp")
            .alias("reason"),
        )
    )
    return valid, invalid


def app_event_ingest_validated(spark: SparkSession, base: str) -> DataFrame:
    """Clean, one-row-per-event view of the raw app event log."""
    valid, _ = validate_app_events(Tables(spark, base).app_events)
    return valid


def write_app_event_ingest(events: DataFrame, out_path: str) -> None:
    """Merge valid events into a table partitioned by ``dt`` and quarantined
    events into one beside it.  A day may arrive in several loads: its events are
    kept once per ``uuid``, so a rerun over the same input adds no rows."""
    valid, invalid = validate_app_events(events)
    for df, name in ((valid, "events"), (invalid, "quarantine")):
        merge_into_partitions(
            events.sparkSession, f"{out_path}/{name}", df, "dt", lambda rows: rows.dropDuplicates(["uuid"])
        )


def weekly_viewers_by_platform(events: DataFrame, viewing: DataFrame) -> DataFrame:
    """Per week (ending Sunday) and app platform: distinct users who sent an
    event from the platform that week (``app_users``) and how many of them
    also watched something that week (``viewers``).

    The week of an event is that of its client time in UTC; events whose time
    cannot be read are left out.  Both sides are first reduced to distinct
    (week, [platform,] user) rows - partial aggregation on the mappers - so a
    heavy account adds at most one row per week and platform to the join."""
    event_day = utc_wall(event_time(F.col("timestamp"))).cast("date")
    platform_users = (
        events.select(
            week_end_sunday(event_day).alias("week_end"),
            F.lower(F.trim("session.platform")).alias("platform"),
            F.col("session.userId").alias("user_id"),
        )
        .where(
            F.col("week_end").isNotNull()
            & F.col("platform").isNotNull()
            & F.col("user_id").isNotNull()
        )
        .distinct()
    )
    viewer_weeks = (
        viewing.where(F.col("total_minutes") > 0)
        .select(week_end_sunday(F.col("date")).alias("week_end"), "user_id")
        .distinct()
        .withColumn("_viewed", F.lit(1))
    )
    return (
        platform_users.join(viewer_weeks, ["week_end", "user_id"], "left")
        .groupBy("week_end", "platform")
        .agg(
            F.count(F.lit(1)).alias("app_users"),
            F.count("_viewed").alias("viewers"),
        )
    )


def device_platform_weekly_viewers(spark: SparkSession, base: str) -> DataFrame:
    """Weekly app users per platform and how many of them watched."""
    t = Tables(spark, base)
    return weekly_viewers_by_platform(t.app_events, t.viewing_days)


# ---------------------------------------------------------------------------
# Playback API: ad request parameters and ad-break fill
# ---------------------------------------------------------------------------

AD_PARAMS = {"ad_csid": "adCsid", "ad_profile": "adProfile", "ad_caid": "adCaid", "product": "product"}


def ad_params(sessions: DataFrame) -> DataFrame:
    q = F.col("api.request.headers.x_request_query_params")
    return sessions.select("*", *[query_param(q, p).alias(n) for n, p in AD_PARAMS.items()])


def ad_request_params(spark: SparkSession, base: str) -> DataFrame:
    """The named query-string parameters of each playback request as columns."""
    s = Tables(spark, base).ad_sessions
    q = F.col("api.request.headers.x_request_query_params")
    return ad_params(s).select(
        "event_id",
        *AD_PARAMS,
        F.size(F.split(q, "&")).cast("int").alias("n_params"),
        (query_param_count(q, "product") > 1).alias("product_repeated"),
    ).dropDuplicates(["event_id"])


# Device families of the ad-profile and content-source parameters.
DESKTOP_WEB = ["", "macos", "desktop"]
MOBILE_WEB = ["ios", "android"]


def ad_break_fill_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per hour, brand and device: sessions offering ad breaks that got zero
    breaks versus some."""
    s = Tables(spark, base).ad_sessions
    rows = ad_params(s).where(
        F.col("api.request.uri").startswith("/v1/streaming/video/")
        & F.col("api.response.body.vendorAttributes.sid").isNotNull()
        & (F.coalesce(F.size("api.response.body.cuePoints"), F.lit(0)) > 0)
    )
    csid = F.split("ad_csid", "%2F")
    group, dev = F.get(csid, 1), F.get(csid, 2)
    kind = F.get(F.split("ad_profile", "_"), 2)
    device = (
        F.when(kind == "chromecast", "chromecast")
        .when((group == "web") & dev.isin(*DESKTOP_WEB), "desktop-web")
        .when((group == "web") & dev.isin(*MOBILE_WEB), "mobile-web")
        .otherwise(dev)
    )
    ts = F.timestamp_seconds(F.col("api.response.epoch"))
    # Repeats go last, when only these few columns are left to shuffle.
    out = rows.select(
        "event_id",
        format_in_zone(ts, "MM/dd/yy").alias("date"),
        format_in_zone(ts, "MM/dd/yy HH:00:00").alias("hour"),
        F.col("product").alias("brand"),
        device.alias("device"),
        F.when(F.col("ad_count") == 0, 1).otherwise(0).alias("zero_breaks"),
        F.when(F.col("ad_count") > 0, 1).otherwise(0).alias("some_breaks"),
    ).where(F.col("brand").isNotNull() & F.col("device").isNotNull())
    return out.dropDuplicates(["event_id"]).groupBy("date", "hour", "brand", "device").agg(
        F.sum("zero_breaks").cast("long").alias("zero_breaks"),
        F.sum("some_breaks").cast("long").alias("some_breaks"),
    )


def write_json_pages(df: DataFrame, out_path: str, page_rows: int = 1000) -> None:
    """Export a report as JSON-lines pages of at most ``page_rows`` rows each.

    Every row of the report is written; the page size only bounds each file
    (``maxRecordsPerFile``), so downstream readers can fetch the result page by
    page.  Tasks write their own pages in parallel, and overwrite mode makes a
    rerun replace the previous export instead of adding to it."""
    df.write.mode("overwrite").option("maxRecordsPerFile", page_rows).json(out_path)


def write_ad_break_fill_pages(
    spark: SparkSession, base: str, out_path: str, page_rows: int = 1000
) -> None:
    """Write the hourly ad-break fill report as JSON pages."""
    write_json_pages(ad_break_fill_hourly(spark, base), out_path, page_rows)


#: Days before yesterday that its errors are compared with.
BASELINE_DAYS = 28


def days_before(now: dt.datetime | str, first: int, last: int) -> tuple[dt.datetime, dt.datetime]:
    """UTC range of whole days counted back from the day of ``now``, from the start of
    the ``first`` to the end of the ``last``; ``(1, 1)`` is yesterday."""
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    today = now.astimezone(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    return today - dt.timedelta(first), today - dt.timedelta(last - 1)


def error_surge(events: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Yesterday's errors and affected users per code and platform, with the daily
    average of the 28 days before and their ratio (null without earlier errors)."""
    start, _ = days_before(now, BASELINE_DAYS + 1, 1)
    yesterday, end = days_before(now, 1, 1)
    received = F.col("received_timestamp")
    errors = (
        events.where((F.col("type") == "error") & (received >= F.lit(start)) & (received < F.lit(end)))
        .select(
            "uuid",
            F.col("payload.code").alias("code"),
            F.lower(F.trim("session.platform")).alias("platform"),
            F.col("session.userId").alias("user_id"),
            (received >= F.lit(yesterday)).alias("recent"),
        )
        .dropDuplicates(["uuid"])
    )
    # One row per user first, so that no group's users meet in one task.
    users = errors.groupBy("code", "platform", "user_id").agg(
        F.count_if("recent").alias("recent"), F.count("*").alias("all")
    )
    counts = users.groupBy("code", "platform").agg(
        F.sum("recent").alias("errors"),
        F.count_if((F.col("recent") > 0) & F.col("user_id").isNotNull()).alias("users"),
        ((F.sum("all") - F.sum("recent")) / BASELINE_DAYS).alias("baseline_daily"),
    )
    return counts.withColumn("ratio", F.try_divide("errors", "baseline_daily"))


def error_surge_daily(spark: SparkSession, base: str, now: dt.datetime | str = "2021-05-02T08:30:00") -> DataFrame:
    """Yesterday's app errors against the four weeks before."""
    return error_surge(Tables(spark, base).app_events, now)


#: Label of playbacks without a click before them.
NO_CLICK = "no click"


def last_click(playbacks: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each playback with the ``place`` and ``clicked`` id of the user's latest click at
    most a day before it, null if there is none.

    Both tables have uuid, user_id and event_ts.  Users are split into days, and clicks
    also count for the day after theirs, so a user's whole history never meets in one
    task."""
    day = F.floor(F.unix_seconds("event_ts") / 86400)
    both = playbacks.select(
        "uuid", "user_id", "event_ts", day.alias("day"), F.lit(1).alias("kind"), F.lit(None).alias("click")
    ).unionAll(
        clicks.select(
            "uuid",
            "user_id",
            "event_ts",
            F.explode(F.array(day, day + 1)),
            F.lit(0),
            F.struct(F.col("uuid").alias("clicked"), "place", F.col("event_ts").alias("at")),
        )
    )
    so_far = Window.partitionBy("user_id", "day").orderBy("event_ts", "kind", "uuid")
    recent = F.col("event_ts") <= F.col("last.at") + F.expr("interval 24 hours")
    return (
        both.withColumn("last", F.last("click", ignorenulls=True).over(so_far))
        .where("kind = 1")
        .select("uuid", "user_id", *(F.when(recent, F.col(f"last.{c}")).alias(c) for c in ("clicked", "place")))
    )


def playback_places(events: DataFrame) -> DataFrame:
    """Clicks per place of the app, and the playbacks and users they led to."""
    levels = F.split(F.lower("payload.location"), r"[|/]")
    known = (
        events.withColumn("event_ts", event_time(F.col("timestamp")))
        .where("event_ts is not null and session.userId is not null")
        .select(
            "uuid",
            "event_ts",
            "type",
            "subType",
            F.col("session.userId").alias("user_id"),
            F.array_join(F.slice(levels, 1, 2), "|").alias("place"),
        )
        .dropDuplicates(["uuid"])
    )
    clicks = known.where("type = 'interaction' and subType = 'click'")
    credited = last_click(known.where("type = 'playback'"), clicks)
    places = credited.withColumn("unclicked", F.col("clicked").isNull())
    # One row per user and place before users are counted.
    earned = (
        places.groupBy("unclicked", "place", "user_id")
        .agg(F.count("*").alias("playbacks"))
        .groupBy("unclicked", "place")
        .agg(F.sum("playbacks").alias("playbacks"), F.count("*").alias("users"))
    )
    made = clicks.groupBy("place").agg(F.count("*").alias("clicks"))
    return (
        made.select(F.lit(False).alias("unclicked"), "place", "clicks", F.lit(0).alias("playbacks"), F.lit(0).alias("users"))
        .unionByName(earned.withColumn("clicks", F.lit(0)))
        .groupBy("unclicked", "place")
        .agg(*(F.sum(c).cast("long").alias(c) for c in ("clicks", "playbacks", "users")))
        .select(F.when(F.col("unclicked"), NO_CLICK).otherwise(F.col("place")).alias("place"), "clicks", "playbacks", "users")
    )


def playback_sources(spark: SparkSession, base: str) -> DataFrame:
    """Which places in the app lead to viewing."""
    return playback_places(Tables(spark, base).app_events)
