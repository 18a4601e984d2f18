"""Segment metrics: reach, hours and viewing ratio of content per survey segment.

Survey segment
    ``lower(trim(cord_status))`` from ``viewer_profiles``; a user with two
    different answers counts in both segments, a user without a profile (or a
    null answer) is in the null segment.  Where a report carries a TOTAL
    segment every user also counts once in 'TOTAL'.

Population of a month
    Users with ``closing_active_ind = 1`` on some day of the month; their
    *capable days* run from the first to the last active day of the month.

Usage
    ``content_viewing`` rows with exact repeats removed and positive minutes,
    reduced to one row per (user, month, dimension value) - hours and viewing
    dates - **before** joining the population.  The shared demo account that
    holds a large share of all rows is collapsed by map-side partial
    aggregation instead of being shuffled row by row into one join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.functions.dates import as_date, month_end
from subscope.functions.labels import canonical_cord_status, segment_of
from subscope.functions.text import norm_email
from subscope.operators.ranking import ntile_within
from subscope.operators.relational import latest_per_key
from subscope.operators.stats import exact_median, join_groups
from subscope.session import store
from subscope.sources.tables import Tables

TOTAL = "TOTAL"


# ---------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------


def user_segments(profiles: DataFrame) -> DataFrame:
    """Distinct ``(user_id, segment)`` from the survey."""
    return profiles.select("user_id", segment_of(F.col("cord_status")).alias("segment")).distinct()


def with_segment(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach every segment of each user (null when the user has no profile)."""
    return users.join(user_segments(profiles), "user_id", "left")


def with_total(df: DataFrame, col: str = "segment") -> DataFrame:
    """Rows of ``df`` plus one copy per distinct remaining key with ``col`` = 'TOTAL'."""
    others = [c for c in df.columns if c != col]
    total = df.select(*others).distinct().withColumn(col, F.lit(TOTAL))
    return df.unionByName(total)


def monthly_population(subs: DataFrame) -> DataFrame:
    """``(month_end, user_id, capable_days)`` for users active in the month."""
    return (
        subs.where(F.col("closing_active_ind") == 1)
        .groupBy(month_end(F.col("report_date")).alias("month_end"), "user_id")
        .agg((F.datediff(F.max("report_date"), F.min("report_date")) + 1).alias("capable_days"))
    )


def viewing_minutes(viewing: DataFrame) -> Column:
    """Minutes of a viewing row: total, or ad + content when the total is null."""
    return F.coalesce(
        F.col("total_minutes"),
        F.coalesce(F.col("ad_minutes"), F.lit(0.0)) + F.coalesce(F.col("content_minutes"), F.lit(0.0)),
    )


def content_usage(content: DataFrame, dims: dict[str, Column]) -> DataFrame:
    """Per (user, month, dims): minutes and distinct viewing dates of rows with
    positive minutes, exact repeats removed, null or blank dimensions dropped."""
    rows = content.distinct().where(F.col("total_total_minutes") > 0)
    rows = rows.select(
        "user_id",
        "date",
        month_end(F.col("date")).alias("month_end"),
        F.col("total_total_minutes").alias("minutes"),
        *[e.alias(n) for n, e in dims.items()],
    )
    for n in dims:
        # Series names are compared as stored, so only the empty name drops;
        # other dimensions also drop names made of blanks.
        value = F.col(n) if n == "series" else F.trim(F.col(n))
        rows = rows.where(F.col(n).isNotNull() & (value != ""))
    keys = ["user_id", "month_end", *dims]
    per_day = rows.groupBy(*keys, "date").agg(F.sum("minutes").alias("minutes"))
    return per_day.groupBy(*keys).agg(
        F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("view_dates")
    )


def _dim_exprs(kind: str) -> Column:
    if kind == "brand":
        return F.col("app_brand")
    if kind == "network":
        return F.lower(F.trim("source_network"))
    if kind == "genre":
        return F.lower(F.trim("primary_genre"))
    if kind == "series":
        return F.col("series_name")
    raise ValueError(kind)


def reach_report(
    subs: DataFrame,
    content: DataFrame,
    profiles: DataFrame,
    dims: dict[str, Column],
    total: bool = True,
) -> DataFrame:
    """Per (month_end, segment, dims): population, viewers, reach, hours,
    hours per viewer and mean viewing ratio."""
    pop = with_segment(monthly_population(subs), profiles)
    if total:
        pop = with_total(pop)
    pop_count = pop.groupBy("month_end", "segment").agg(
        F.countDistinct("user_id").alias("population")
    )
    usage = content_usage(content, dims)
    keys = ["month_end", "segment", *dims]
    per_group = (
        usage.join(pop, ["user_id", "month_end"])
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            (F.sum("minutes") / 60.0).alias("hours"),
            F.avg(F.col("view_dates") / F.col("capable_days")).alias("viewing_ratio"),
        )
    )
    out = join_groups(per_group, pop_count, ["month_end", "segment"], "inner")
    return out.select(
        *keys,
        "population",
        "viewers",
        (F.col("viewers") / F.col("population")).alias("reach"),
        "hours",
        (F.col("hours") / F.col("viewers")).alias("hours_per_viewer"),
        "viewing_ratio",
    )


# ---------------------------------------------------------------------------
# Reach by content dimension
# ---------------------------------------------------------------------------


def _reach_by(spark: SparkSession, base: str, kind: str, name: str) -> DataFrame:
    t = Tables(spark, base)
    return reach_report(
        t.subscription_days, t.content_viewing, t.viewer_profiles, {name: _dim_exprs(kind)}
    )


def reach_by_brand(spark: SparkSession, base: str) -> DataFrame:
    """Monthly reach, hours and viewing ratio per app brand and segment."""
    return _reach_by(spark, base, "brand", "brand")


def reach_by_network(spark: SparkSession, base: str) -> DataFrame:
    """Monthly reach per source network (trimmed, lower-cased) and segment."""
    return _reach_by(spark, base, "network", "network")


def reach_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Monthly reach per primary genre (trimmed, lower-cased) and segment."""
    return _reach_by(spark, base, "genre", "genre")


def reach_by_series(spark: SparkSession, base: str) -> DataFrame:
    """Monthly reach per series name (as stored) and segment."""
    return _reach_by(spark, base, "series", "series")


def demographics_report(
    subs: DataFrame, content: DataFrame, profiles: DataFrame, dims: dict[str, Column]
) -> DataFrame:
    """Reach without a TOTAL segment plus viewer demographics: matched
    viewers, exact median and mean age, share female."""
    pop = with_segment(monthly_population(subs), profiles)
    pop_count = pop.groupBy("month_end", "segment").agg(
        F.countDistinct("user_id").alias("population")
    )
    keys = ["month_end", "segment", *dims]
    viewers = store(content_usage(content, dims).join(pop, ["user_id", "month_end"]))
    base = viewers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("viewers"), (F.sum("minutes") / 60.0).alias("hours")
    )
    base = join_groups(base, pop_count, ["month_end", "segment"], "inner").withColumn(
        "reach", F.col("viewers") / F.col("population")
    )
    demo = profiles.select("user_id", "age", "female").distinct()
    vd = viewers.select(*keys, "user_id").join(demo, "user_id", "left")
    facts = vd.groupBy(*keys).agg(
        F.countDistinct(F.when(F.col("age").isNotNull(), F.col("user_id"))).alias("matched"),
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.avg(F.col("female").cast("double")).alias("pct_female"),
    )
    med = exact_median(vd.where(F.col("age").isNotNull()), keys, "age", "median_age")
    out = join_groups(join_groups(base, facts, keys, "left"), med, keys, "left")
    return out.select(
        *keys,
        "viewers",
        "reach",
        "hours",
        F.coalesce("matched", F.lit(0)).alias("matched"),
        "median_age",
        "mean_age",
        "pct_female",
    )


def genre_reach_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Monthly genre reach per segment with viewer demographics."""
    t = Tables(spark, base)
    return demographics_report(
        t.subscription_days, t.content_viewing, t.viewer_profiles, {"genre": _dim_exprs("genre")}
    )


def series_genre_reach_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Monthly reach per segment, series and genre with viewer demographics."""
    t = Tables(spark, base)
    return demographics_report(
        t.subscription_days,
        t.content_viewing,
        t.viewer_profiles,
        {"series": _dim_exprs("series"), "genre": _dim_exprs("genre")},
    )


def content_type_reach(
    spark: SparkSession, base: str, featured: tuple[str, ...] = ()
) -> DataFrame:
    """Monthly reach of featured titles (by series name) versus the library."""
    t = Tables(spark, base)
    label = F.when(F.col("series_name").isin(*featured), "featured").otherwise("library")
    out = reach_report(
        t.subscription_days, t.content_viewing, t.viewer_profiles, {"content_type": label}
    )
    return out.select("month_end", "segment", "content_type", "viewers", "reach", "hours")


# ---------------------------------------------------------------------------
# New subscribers and title contribution
# ---------------------------------------------------------------------------


def new_subscribers_for_content_set(
    spark: SparkSession,
    base: str,
    window: tuple[str, str] = ("2021-03-01", "2021-05-31"),
    network: str = "Hearthline",
    titles: tuple[str, ...] = (),
) -> DataFrame:
    """Per segment: new subscribers who watched the network, the title list,
    or anything, between their acquisition day and the window end."""
    t = Tables(spark, base)
    lo, hi = as_date(window[0]), as_date(window[1])
    new = (
        t.subscription_days.where(
            (F.col("new_acquisition_ind") == 1) & F.col("report_date").between(lo, hi)
        )
        .groupBy("user_id")
        .agg(F.min("report_date").alias("acq_day"))
    )
    rows = t.content_viewing.where(
        (F.col("total_total_minutes") > 0) & (F.col("date") <= hi) & (F.col("date") >= lo)
    )
    per_user = rows.groupBy("user_id").agg(
        F.max(
            F.when(F.lower(F.trim("source_network")) == network.strip().lower(), F.col("date"))
        ).alias("_m_net"),
        F.max(F.when(F.col("series_name").isin(*titles), F.col("date"))).alias("_m_titles"),
        F.max("date").alias("_m_all"),
    )
    j = new.join(per_user, "user_id", "left")
    flags = j.select(
        "user_id",
        (F.col("_m_net") >= F.col("acq_day")).alias("network"),
        (F.col("_m_titles") >= F.col("acq_day")).alias("titles"),
        (F.col("_m_all") >= F.col("acq_day")).alias("all"),
    )
    seg = with_segment(flags, t.viewer_profiles)
    counts = seg.groupBy("segment").agg(
        *[
            F.count(F.when(F.col(s), F.col("user_id"))).alias(s)
            for s in ("network", "titles", "all")
        ]
    )
    return counts.select(
        "segment",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("content_set"), F.col(s).alias("users"))
                    for s in ("network", "titles", "all")
                ]
            )
        ).alias("_s"),
    ).select("segment", "_s.content_set", F.col("_s.users").cast("long").alias("users"))


def title_catalog_latest(spark: SparkSession, base: str) -> DataFrame:
    """The latest snapshot row of every title."""
    cat = Tables(spark, base).title_catalog
    return latest_per_key(cat, ["video_id"], ["batch_date"])


def title_contribution_since_premiere(
    spark: SparkSession, base: str, start: str = "2021-01-03"
) -> DataFrame:
    """Per segment and series: new-subscriber credit since ``start`` and the
    number of new subscribers since the series premiere."""
    t = Tables(spark, base)
    catalog = title_catalog_latest(spark, base).select(
        "video_id", "series_name", "premiere_date"
    )
    attr = t.sub_attribution.distinct().join(
        catalog, F.col("video_digital_id") == F.col("video_id")
    )
    seg = with_segment(attr, t.viewer_profiles)
    titled = seg.where(F.col("premiere_date").isNotNull())
    contrib = titled.groupBy("segment", "series_name", "premiere_date").agg(
        F.sum(F.when(F.col("date") >= as_date(start), F.col("new_subscriber_share"))).alias(
            "contribution"
        )
    )
    # Users since premiere: a user qualifies for a premiere date p when the
    # user's latest attribution date is on or after p.  A histogram of latest
    # dates per segment and a running sum from the latest date backwards give
    # the count for every premiere date without pairing titles with users.
    last = seg.groupBy("segment", "user_id").agg(F.max("date").alias("d"))
    hist = last.groupBy("segment", "d").agg(F.count(F.lit(1)).alias("n"))
    prem = contrib.select("segment", F.col("premiere_date").alias("d")).distinct()
    events = hist.withColumn("_k", F.lit(0)).unionByName(
        prem.withColumn("n", F.lit(0).cast("long")).withColumn("_k", F.lit(1))
    )
    w = (
        Window.partitionBy("segment")
        .orderBy(F.col("d").desc(), F.col("_k").asc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    since = (
        events.withColumn("new_subs_since_premiere", F.sum("n").over(w))
        .where("_k = 1")
        .select("segment", F.col("d").alias("premiere_date"), "new_subs_since_premiere")
    )
    return join_groups(contrib, since, ["segment", "premiere_date"], "left").select(
        "segment", "series_name", "premiere_date", "contribution", "new_subs_since_premiere"
    )


def top_series_by_viewers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` series with most distinct viewers each month."""
    rows = (
        Tables(spark, base)
        .content_viewing.distinct()
        .where(
            (F.col("total_total_minutes") > 0)
            & F.col("series_name").isNotNull()
            & (F.col("series_name") != "")
        )
    )
    per_user = rows.groupBy(
        month_end(F.col("date")).alias("month_end"), F.col("series_name").alias("series"), "user_id"
    ).agg(F.sum("total_total_minutes").alias("minutes"))
    per_series = per_user.groupBy("month_end", "series").agg(
        F.count(F.lit(1)).alias("viewers"), (F.sum("minutes") / 60.0).alias("hours")
    )
    # One row per (month, series): a small table; the per-month window sorts
    # series, not viewing rows.
    w = Window.partitionBy("month_end").orderBy(
        F.col("viewers").desc(), F.col("hours").desc(), F.col("series").asc()
    )
    return (
        per_series.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month_end", "rank", "series", "viewers", "hours")
    )


# ---------------------------------------------------------------------------
# Per-user monthly viewing
# ---------------------------------------------------------------------------


def monthly_viewing(viewing: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per (month_end, user_id, segment): minutes, hours and viewing days."""
    rows = viewing.distinct().select(
        "user_id",
        "date",
        month_end(F.col("date")).alias("month_end"),
        viewing_minutes(viewing).alias("minutes"),
    )
    per_user = rows.groupBy("month_end", "user_id").agg(
        F.sum("minutes").alias("minutes"),
        F.countDistinct(F.when(F.col("minutes") > 0, F.col("date"))).alias("viewing_days"),
    )
    seg = with_segment(per_user, profiles)
    return seg.select(
        "month_end",
        "user_id",
        "segment",
        "minutes",
        (F.col("minutes") / 60.0).alias("hours"),
        "viewing_days",
    )


def monthly_viewing_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Per user and month: segment, minutes, hours and distinct viewing days."""
    t = Tables(spark, base)
    return monthly_viewing(t.viewing_days, t.viewer_profiles)


def write_monthly_viewing(spark: SparkSession, base: str, out_path: str) -> None:
    """Store the monthly viewing table, partitioned by month, for reuse."""
    monthly_viewing_per_user(spark, base).write.mode("overwrite").partitionBy("month_end").parquet(
        out_path
    )


def user_viewing_ratio_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per subscriber and month: capable days, viewing days and their ratio."""
    t = Tables(spark, base)
    pop = monthly_population(t.subscription_days)
    views = (
        t.viewing_days.where(F.col("total_minutes") > 0)
        .select("user_id", "date")
        .distinct()
        .groupBy("user_id", month_end(F.col("date")).alias("month_end"))
        .agg(F.count(F.lit(1)).alias("viewing_days"))
    )
    j = pop.join(views, ["user_id", "month_end"], "left")
    return j.select(
        "month_end",
        "user_id",
        F.col("capable_days").cast("int").alias("capable_days"),
        F.coalesce("viewing_days", F.lit(0)).cast("long").alias("viewing_days"),
        (F.coalesce("viewing_days", F.lit(0)) / F.col("capable_days")).alias("ratio"),
    )


def approx_median_minutes_by_segment(
    spark: SparkSession, base: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median monthly minutes per user for each segment and month
    (rank error at most users / accuracy)."""
    mv = monthly_viewing_per_user(spark, base)
    return mv.groupBy("month_end", "segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("minutes", 0.5, accuracy).cast("double").alias("approx_median_minutes"),
    )


def distinct_viewers_approx_by_network(
    spark: SparkSession, base: str, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct viewers per month and source network (HyperLogLog++)."""
    rows = Tables(spark, base).content_viewing.where(F.col("total_total_minutes") > 0)
    return rows.groupBy(
        month_end(F.col("date")).alias("month_end"),
        F.lower(F.trim("source_network")).alias("network"),
    ).agg(F.approx_count_distinct("user_id", rsd).alias("approx_viewers"))


def weekly_usage_deciles(spark: SparkSession, base: str) -> DataFrame:
    """Usage decile of every viewing user within each week (exact ntile(10),
    computed without sorting a whole week in one task)."""
    v = Tables(spark, base).viewing_days.distinct()
    per_user = v.groupBy("end_of_week", "user_id").agg(
        F.sum(F.coalesce("total_minutes", F.lit(0.0))).alias("minutes")
    )
    return ntile_within(
        per_user,
        ["end_of_week"],
        [F.col("minutes").desc(), F.col("user_id").asc()],
        10,
        "decile",
    ).select("end_of_week", "user_id", "minutes", "decile")


# ---------------------------------------------------------------------------
# Survey profiles
# ---------------------------------------------------------------------------


def segment_population_count(spark: SparkSession, base: str) -> DataFrame:
    """Surveyed users and those with a usable segment answer."""
    p = load_segments(Tables(spark, base).viewer_profiles)
    return p.agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct(F.when(F.col("cord_status").isNotNull(), F.col("user_id"))).alias(
            "segmented_users"
        ),
    )


def load_segments(profiles: DataFrame) -> DataFrame:
    """Segment rows with blank text values loaded as null."""
    return profiles.select(
        "user_id",
        *[
            (F.when(F.trim(c) != "", F.col(c)) if t == "string" else F.col(c)).alias(c)
            for c, t in profiles.dtypes
            if c != "user_id"
        ],
    )


def write_segments(profiles: DataFrame, out_path: str) -> None:
    """Store the loaded segment rows as a new table."""
    load_segments(profiles).write.parquet(out_path)


def clean_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (clean one-row-per-user profiles, quarantined rows of users with
    conflicting answers)."""
    p = profiles.withColumn("_status", canonical_cord_status(F.col("cord_status")))
    conflicts = (
        p.where(F.col("_status").isNotNull())
        .groupBy("user_id")
        .agg(F.countDistinct("_status").alias("_n"))
        .where("_n > 1")
        .select("user_id")
    )
    ok = p.join(conflicts, "user_id", "left_anti")
    clean = ok.groupBy("user_id").agg(
        F.max("_status").alias("cord_status"),
        F.max("segment_name").alias("segment_name"),
        F.max("female").alias("female"),
        F.max("age").alias("age"),
        F.max(norm_email(F.col("contact_email"))).alias("email"),
    )
    quarantine = profiles.join(conflicts, "user_id", "left_semi").withColumn(
        "reason", F.lit("conflicting cord_status")
    )
    return clean, quarantine


def viewer_profiles_clean(spark: SparkSession, base: str) -> DataFrame:
    """One validated profile per user with a canonical segment label."""
    clean, _ = clean_profiles(Tables(spark, base).viewer_profiles)
    return clean


def write_viewer_profiles_clean(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the clean table and the quarantine of conflicting users."""
    clean, quarantine = clean_profiles(Tables(spark, base).viewer_profiles)
    clean.write.mode("overwrite").parquet(f"{out_path}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out_path}/quarantine")
