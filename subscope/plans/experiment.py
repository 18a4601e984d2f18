"""A/B experiment analytics for an ad-load test.

Devices are assigned to test arms by an experiment code; users inherit the arm
of every device they watched on.  The pipelines here build the arms, split
cohorts into reproducible arms, and compare retention, plan changes and
engagement of the arms against each other, against a control group and
against the rest of the active population.

Shared rules
------------
* Arm of a device: trimmed ``icc`` mapped through :data:`ARM_BY_CODE`; the
  trimmed ``ecid`` is matched against the devices users watched on
  (``viewing_days``); null device ids never match.
* Active on day *d*: a ``subscription_days`` row dated *d* with
  ``closing_active_ind = 1``.
* Cohort "continuously active": active on every day of the period(s), counted
  as distinct dates so overlapping subscriptions or repeated rows neither help
  nor hurt.
* Minutes per day: summed minutes of the period (null as 0, exact repeated
  rows removed) divided by the number of days in the period.

Scale notes
-----------
Everything is reduced to one row per user (or user and period) before any
join, so joins run on user-level data.  Medians and ntiles use the exact
distributed operators in :mod:`subscope.operators`, so a test arm with
millions of users is never sorted or collected in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions.dates import as_date, span_days, week_end_sunday
from subscope.functions.labels import (
    arm_of_code,
    exposure_threshold,
    plan_of_product,
    usage_bucket,
)
from subscope.operators.ranking import ntile_within, rank_within
from subscope.operators.stats import join_groups, median_and_mean
from subscope.session import store
from subscope.sources.tables import Tables

PRE = ("2021-03-01", "2021-03-28")
POST = ("2021-04-04", "2021-05-01")
T1 = "2021-03-28"
T2 = "2021-05-31"
WEEKS = ("2021-03-07", "2021-05-30")
COHORT_LABELS = {"2021-01": "jan_cohort", "2021-02": "feb_cohort"}
REST_LABEL = "everyone_else"


# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------


def clean_assignment(ab: DataFrame) -> DataFrame:
    """Trimmed ``(ecid, icc, test_group)`` rows with a non-empty device id."""
    return (
        ab.select(F.trim("ecid").alias("ecid"), F.trim("icc").alias("icc"))
        .where(F.col("ecid").isNotNull() & (F.col("ecid") != ""))
        .withColumn("test_group", arm_of_code(F.col("icc")))
    )


def armed_devices(ab: DataFrame) -> DataFrame:
    """Distinct ``(ecid, test_group)`` for devices with a known experiment code."""
    return (
        clean_assignment(ab)
        .where(F.col("test_group").isNotNull())
        .select("ecid", "test_group")
        .distinct()
    )


def user_devices(viewing: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Distinct ``(user_id, ecid)`` pairs seen in viewing, optionally in a date range."""
    v = viewing.where(F.col("ecid").isNotNull())
    if lo is not None:
        v = v.where(F.col("date").between(as_date(lo), as_date(hi)))
    return v.select("user_id", F.trim("ecid").alias("ecid")).distinct()


def user_arms(
    ab: DataFrame,
    viewing: DataFrame,
    lo: str | None = None,
    hi: str | None = None,
    devices: DataFrame | None = None,
) -> DataFrame:
    """Distinct ``(user_id, test_group)``: the arm of every device of the user.

    ``devices`` overrides the armed device list (for exposure-restricted arms).
    """
    armed = devices if devices is not None else armed_devices(ab)
    return (
        user_devices(viewing, lo, hi)
        .join(armed, "ecid")
        .select("user_id", "test_group")
        .distinct()
    )


def exposed_devices(
    ab: DataFrame,
    content: DataFrame,
    lo: str = PRE[0],
    hi: str = PRE[1],
    networks: list[str] | None = None,
) -> DataFrame:
    """Armed devices with at least one content row in ``lo..hi`` whose ad
    minutes reach the arm's threshold (per row, never summed)."""
    rows = content.where(
        F.col("date").between(as_date(lo), as_date(hi)) & F.col("ecid").isNotNull()
    )
    if networks is not None:
        rows = rows.where(F.col("source_network").isin(*networks))
    # The largest single-row ad minutes per device decides exposure for every
    # threshold; the aggregate combines on the map side.
    peak = rows.groupBy(F.trim("ecid").alias("ecid")).agg(
        F.max("total_ad_minutes").alias("peak_ad_minutes")
    )
    return (
        armed_devices(ab)
        .join(peak, "ecid")
        .where(F.col("peak_ad_minutes") >= exposure_threshold(F.col("test_group")))
        .select("ecid", "test_group")
    )


def active_on(subs: DataFrame, day: str) -> DataFrame:
    """Distinct users active on ``day``."""
    return (
        subs.where((F.col("report_date") == as_date(day)) & (F.col("closing_active_ind") == 1))
        .select("user_id")
        .distinct()
    )


def active_every_day(subs: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """Users active on every day of all ``periods`` (distinct dates)."""
    cond = None
    n = 0
    for lo, hi in periods:
        c = F.col("report_date").between(as_date(lo), as_date(hi))
        cond = c if cond is None else (cond | c)
        n += span_days(lo, hi)
    return (
        subs.where(cond & (F.col("closing_active_ind") == 1))
        .select("user_id", "report_date")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_days"))
        .where(F.col("_days") == n)
        .select("user_id")
    )


def acquisition_label(subs: DataFrame) -> DataFrame:
    """``(user_id, label)`` from the month of the first new-acquisition day:
    'jan_cohort', 'feb_cohort' or 'everyone_else'."""
    first = subs.where(F.col("new_acquisition_ind") == 1).groupBy("user_id").agg(
        F.min("report_date").alias("first_acq")
    )
    month = F.date_format("first_acq", "yyyy-MM")
    label = F.lit(REST_LABEL)
    for m, name in reversed(list(COHORT_LABELS.items())):
        label = F.when(month == m, name).otherwise(label)
    return first.select("user_id", label.alias("label"))


def label_rest(users: DataFrame, acq: DataFrame) -> DataFrame:
    """Attach the acquisition label to ``users``; users never acquired are
    'everyone_else'."""
    return users.join(acq, "user_id", "left").withColumn(
        "label", F.coalesce("label", F.lit(REST_LABEL))
    )


def dedup_viewing(viewing: DataFrame) -> DataFrame:
    """Viewing rows with exact repeats removed."""
    return viewing.distinct()


def period_minutes(
    viewing: DataFrame, lo: str, hi: str, cols: dict[str, str] | None = None
) -> DataFrame:
    """Per user: summed minutes (null as 0) in ``lo..hi``, exact repeats removed.

    ``cols`` maps output name -> viewing column; default is total minutes.
    """
    cols = cols or {"minutes": "total_minutes"}
    return (
        dedup_viewing(viewing)
        .where(F.col("date").between(as_date(lo), as_date(hi)))
        .groupBy("user_id")
        .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(o) for o, c in cols.items()])
    )


def per_day(cohort: DataFrame, sums: DataFrame, lo: str, hi: str, cols: list[str]) -> DataFrame:
    """Cohort users with each summed column divided by the period's day count;
    users without viewing get 0."""
    days = float(span_days(lo, hi))
    j = cohort.join(sums, "user_id", "left")
    return j.select(
        "user_id",
        *[(F.coalesce(F.col(c), F.lit(0.0)) / days).alias(c) for c in cols],
    )


def _status_plan(subs: DataFrame, base: DataFrame, t2: str) -> DataFrame:
    """Per base user: status and plan of each subscription row on ``t2``;
    users without a row get ('gone', null)."""
    rows = subs.where(F.col("report_date") == as_date(t2)).select(
        "user_id",
        F.when(
            (F.col("closing_active_ind") == 1) & (F.col("cancelled_subs_ind") == 1), "cancelling"
        )
        .when(F.col("closing_active_ind") == 1, "active")
        .otherwise("ended")
        .alias("status"),
        plan_of_product(F.col("subs_product")).alias("plan"),
    )
    j = base.join(rows, "user_id", "left")
    return j.select(
        "user_id",
        F.coalesce("status", F.lit("gone")).alias("status"),
        F.col("plan"),
    ).distinct()


# ---------------------------------------------------------------------------
# Assignment handling
# ---------------------------------------------------------------------------


def ab_assignment_load(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned device experiment list with the test group of each code and a
    flag for devices listed under more than one group."""
    return assignment_load(Tables(spark, base).ab_assignment)


def assignment_load(ab: DataFrame) -> DataFrame:
    rows = clean_assignment(ab).distinct()
    groups = (
        rows.where(F.col("test_group").isNotNull())
        .groupBy("ecid")
        .agg(F.countDistinct("test_group").alias("_groups"))
    )
    return (
        rows.join(groups, "ecid", "left")
        .select(
            "ecid",
            "icc",
            "test_group",
            (F.coalesce(F.col("_groups"), F.lit(0)) > 1).alias("contaminated"),
        )
    )


def assignment_dropped_rows(ab: DataFrame) -> DataFrame:
    """How many rows the load dropped for a null or empty device id."""
    return ab.agg(
        F.sum(
            F.when(F.col("ecid").isNull() | (F.trim("ecid") == ""), 1).otherwise(0)
        ).alias("dropped_null_ecid")
    )


def write_assignment(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Write the cleaned assignment table; return the dropped-row report."""
    ab = Tables(spark, base).ab_assignment
    assignment_load(ab).write.mode("overwrite").parquet(out_path)
    return assignment_dropped_rows(ab)


def ab_trait_export(spark: SparkSession, base: str) -> DataFrame:
    """Distinct device-group pairs for the ad server; devices under more than
    one group and unknown codes are left out."""
    return trait_export(Tables(spark, base).ab_assignment)


def trait_export(ab: DataFrame) -> DataFrame:
    pairs = armed_devices(ab)
    single = pairs.groupBy("ecid").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
    return pairs.join(single.select("ecid"), "ecid", "left_semi")


def write_trait_export(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the device-group pairs as a comma-delimited export with header."""
    ab_trait_export(spark, base).write.mode("overwrite").option("header", True).csv(out_path)


# ---------------------------------------------------------------------------
# Reproducible splits
# ---------------------------------------------------------------------------


def seeded_order(seed: str) -> list[Column]:
    """Reproducible pseudo-random order: hex MD5 of ``seed || user_id``, then
    the user id."""
    return [F.md5(F.concat(F.lit(seed), F.col("user_id"))).asc(), F.col("user_id").asc()]


def ab_cohort_fixed_split(
    spark: SparkSession,
    base: str,
    months: tuple[str, ...] = ("2021-01", "2021-02"),
    test_date: str = "2021-03-31",
    n: int = 1000,
    seed: str = "s1",
) -> DataFrame:
    """Two fixed-size arms per monthly acquisition cohort, listed per device."""
    t = Tables(spark, base)
    # Only sets of users are taken from the daily fact, so exact repeated
    # rows need no removal pass over the whole table here.
    subs = t.subscription_days
    month = F.date_format("report_date", "yyyy-MM")
    acquired = (
        subs.where((F.col("new_acquisition_ind") == 1) & month.isin(*months))
        .select("user_id", month.alias("cohort"))
        .distinct()
    )
    cohort = acquired.join(active_on(subs, test_date), "user_id")
    ranked = rank_within(cohort, ["cohort"], seeded_order(seed), "rk")
    chosen = ranked.where(F.col("rk") <= 2 * n).select(
        "user_id",
        F.concat(
            "cohort", F.when(F.col("rk") <= n, F.lit("_arm1")).otherwise(F.lit("_arm2"))
        ).alias("trait"),
    )
    devices = t.viewing_days.where(F.col("ecid").isNotNull()).select("user_id", "ecid").distinct()
    return chosen.join(devices, "user_id").select("ecid", "trait").distinct()


def ab_stratified_decile_split(
    spark: SparkSession,
    base: str,
    month: str = "2021-02",
    test_date: str = "2021-03-31",
    usage_start: str = "2021-03-01",
    cap: int = 500,
    seed: str = "s2",
) -> DataFrame:
    """Usage-decile stratified split per acquisition week, up to ``cap`` users
    per arm and stratum, listed per device."""
    t = Tables(spark, base)
    subs = t.subscription_days
    viewing = t.viewing_days
    first_acq = (
        subs.where(
            (F.col("new_acquisition_ind") == 1)
            & (F.date_format("report_date", "yyyy-MM") == month)
        )
        .groupBy("user_id")
        .agg(F.min("report_date").alias("acq_day"))
    )
    latest = subs.select(F.max("report_date")).scalar()
    on_latest = (
        subs.where((F.col("report_date") == latest) & (F.col("closing_active_ind") == 1))
        .select("user_id")
        .distinct()
    )
    since = viewing.where(F.col("date") >= as_date(usage_start))
    usage = since.groupBy("user_id").agg(
        F.sum(F.coalesce("total_minutes", F.lit(0.0))).alias("usage"),
        F.max(F.when(F.col("ad_minutes") > 0, 1).otherwise(0)).alias("_ad"),
    )
    eligible = (
        first_acq.join(active_on(subs, test_date), "user_id", "left_semi")
        .join(on_latest, "user_id", "left_semi")
        .join(usage.where("_ad = 1"), "user_id")
        .select("user_id", week_end_sunday(F.col("acq_day")).alias("acq_week"), "usage")
    )
    deciles = ntile_within(
        eligible,
        ["acq_week"],
        [F.col("usage").desc_nulls_last(), F.col("user_id").asc()],
        10,
        "decile",
    )
    ranked = rank_within(deciles, ["acq_week", "decile"], seeded_order(seed), "rk")
    chosen = ranked.where(F.col("rk") <= 2 * cap).select(
        "user_id",
        "acq_week",
        "decile",
        F.when(F.col("rk") <= cap, "arm1").otherwise("arm2").alias("arm"),
    )
    devices = viewing.where(F.col("ecid").isNotNull()).select("user_id", "ecid").distinct()
    return chosen.join(devices, "user_id").select("user_id", "acq_week", "decile", "arm", "ecid")


def shared_devices(viewing: DataFrame) -> DataFrame:
    """Device ids watched by more than one user."""
    return (
        viewing.where(F.col("ecid").isNotNull())
        .select("ecid", "user_id")
        .distinct()
        .groupBy("ecid")
        .agg(F.count(F.lit(1)).alias("_users"))
        .where("_users > 1")
        .select("ecid")
    )


def shared_device_cleanup(split: DataFrame, viewing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (cleaned split rows, per decile and arm report)."""
    shared = shared_devices(viewing).withColumn("_shared", F.lit(True))
    flagged = split.join(shared, "ecid", "left").withColumn(
        "_shared", F.coalesce("_shared", F.lit(False))
    )
    report = flagged.groupBy("decile", "arm").agg(
        F.sum(F.when(~F.col("_shared"), 1).otherwise(0)).cast("long").alias("kept_rows"),
        F.countDistinct(F.when(F.col("_shared"), F.col("ecid"))).alias("removed_devices"),
        F.countDistinct(F.when(~F.col("_shared"), F.col("user_id"))).alias("kept_users"),
    )
    cleaned = flagged.where(~F.col("_shared")).drop("_shared")
    return cleaned, report


def ab_shared_device_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Report of shared devices removed from the default stratified split."""
    split = ab_stratified_decile_split(spark, base)
    _, report = shared_device_cleanup(split, Tables(spark, base).viewing_days)
    return report


def write_shared_device_cleanup(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Write the cleaned split; return the removal report."""
    split = ab_stratified_decile_split(spark, base)
    cleaned, report = shared_device_cleanup(split, Tables(spark, base).viewing_days)
    cleaned.write.mode("overwrite").parquet(out_path)
    return report


# ---------------------------------------------------------------------------
# Retention and plan changes
# ---------------------------------------------------------------------------


def ab_retained_users_baseline(
    spark: SparkSession, base: str, t1: str = T1, t2: str = T2
) -> DataFrame:
    """All users active on ``t1`` and how many are still active on ``t2``."""
    subs = Tables(spark, base).subscription_days
    a1 = active_on(subs, t1)
    a2 = active_on(subs, t2).withColumn("_r", F.lit(1))
    return a1.join(a2, "user_id", "left").agg(
        F.count(F.lit(1)).alias("users"), F.count("_r").alias("retained")
    )


def ab_retained_users_by_arm(
    spark: SparkSession, base: str, t1: str = T1, t2: str = T2
) -> DataFrame:
    """Per arm: users active on ``t1`` and those still active on ``t2``."""
    t = Tables(spark, base)
    subs = t.subscription_days
    arms = user_arms(t.ab_assignment, t.viewing_days)
    a2 = active_on(subs, t2).withColumn("_r", F.lit(1))
    return (
        arms.join(active_on(subs, t1), "user_id")
        .join(a2, "user_id", "left")
        .groupBy("test_group")
        .agg(F.count(F.lit(1)).alias("users"), F.count("_r").alias("retained"))
    )


def _bucketed_cohort(subs: DataFrame, viewing: DataFrame, lo: str, hi: str) -> DataFrame:
    """Users active every day of ``lo..hi`` with their usage bucket."""
    cohort = active_every_day(subs, [(lo, hi)])
    mpd = per_day(cohort, period_minutes(viewing, lo, hi), lo, hi, ["minutes"])
    return mpd.select("user_id", usage_bucket(F.col("minutes")).alias("bucket"))


def _retention(labelled: DataFrame, subs: DataFrame, label: str, t1: str, t2: str) -> DataFrame:
    a1 = active_on(subs, t1)
    a2 = active_on(subs, t2).withColumn("_r", F.lit(1))
    return (
        labelled.join(a1, "user_id")
        .join(a2, "user_id", "left")
        .groupBy(label, "bucket")
        .agg(F.count(F.lit(1)).alias("active_t1"), F.count("_r").alias("active_t2"))
    )


def ab_retention_by_usage_bucket(
    spark: SparkSession,
    base: str,
    pre: tuple[str, str] = PRE,
    t1: str = T1,
    t2: str = T2,
    networks: list[str] | None = None,
    exposed: bool = False,
) -> DataFrame:
    """Retention per arm and pre-period usage bucket for continuously active
    users; with ``exposed`` only through devices that saw the arm's ad load."""
    t = Tables(spark, base)
    subs = t.subscription_days
    devices = exposed_devices(t.ab_assignment, t.content_viewing, *pre, networks) if exposed else None
    arms = user_arms(t.ab_assignment, t.viewing_days, devices=devices)
    labelled = _bucketed_cohort(subs, t.viewing_days, *pre).join(arms, "user_id")
    return _retention(labelled, subs, "test_group", t1, t2)


def ab_retention_exposed_viewers(
    spark: SparkSession, base: str, networks: list[str] | None = None
) -> DataFrame:
    """Retention by arm and bucket through exposed devices only."""
    return ab_retention_by_usage_bucket(spark, base, networks=networks, exposed=True)


def arm_vs_rest_labels(
    users: DataFrame,
    ab: DataFrame,
    viewing: DataFrame,
    subs: DataFrame,
    arm: str,
    lo: str | None = None,
    hi: str | None = None,
) -> DataFrame:
    """``(user_id, label)`` for ``users``: the arm for users with a device of
    the arm (seen in ``lo..hi`` when given), else the acquisition label."""
    in_arm = (
        user_arms(ab, viewing, lo, hi)
        .where(F.col("test_group") == arm)
        .select("user_id")
        .distinct()
    )
    test = users.join(in_arm, "user_id", "left_semi").withColumn("label", F.lit(arm))
    rest = label_rest(users.join(in_arm, "user_id", "left_anti"), acquisition_label(subs))
    return test.unionByName(rest.select(*test.columns))


def ab_retention_arm_vs_rest(
    spark: SparkSession,
    base: str,
    arm: str = "A5",
    pre: tuple[str, str] = PRE,
    t1: str = T1,
    t2: str = T2,
) -> DataFrame:
    """Retention by usage bucket for one arm against the cohort-labelled rest."""
    t = Tables(spark, base)
    subs = t.subscription_days
    cohort = _bucketed_cohort(subs, t.viewing_days, *pre)
    labelled = arm_vs_rest_labels(cohort, t.ab_assignment, t.viewing_days, subs, arm, *pre)
    return _retention(labelled, subs, "label", t1, t2)


def ab_status_plan_matrix(
    spark: SparkSession, base: str, t1: str = T1, t2: str = T2, exposed: bool = False
) -> DataFrame:
    """Per arm: users active on ``t1`` by status and plan on ``t2``."""
    t = Tables(spark, base)
    subs = t.subscription_days
    devices = exposed_devices(t.ab_assignment, t.content_viewing) if exposed else None
    arms = user_arms(t.ab_assignment, t.viewing_days, devices=devices)
    sp = _status_plan(subs, active_on(subs, t1), t2)
    return (
        arms.join(sp, "user_id")
        .groupBy("test_group", "status", "plan")
        .agg(F.countDistinct("user_id").alias("users"))
    )


def ab_status_plan_matrix_exposed(spark: SparkSession, base: str) -> DataFrame:
    """The status-by-plan matrix through exposed devices only."""
    return ab_status_plan_matrix(spark, base, exposed=True)


def ab_status_plan_matrix_arm_vs_rest(
    spark: SparkSession, base: str, arm: str = "A5", t1: str = T1, t2: str = T2
) -> DataFrame:
    """The status-by-plan matrix for one arm against the cohort-labelled rest."""
    t = Tables(spark, base)
    subs = t.subscription_days
    base_users = active_on(subs, t1)
    labelled = arm_vs_rest_labels(base_users, t.ab_assignment, t.viewing_days, subs, arm)
    return (
        labelled.join(_status_plan(subs, base_users, t2), "user_id")
        .groupBy("label", "status", "plan")
        .agg(F.countDistinct("user_id").alias("users"))
    )


def ab_population_share(spark: SparkSession, base: str, day: str = T1) -> DataFrame:
    """Users per arm and per acquisition label of the unarmed rest, active on ``day``."""
    t = Tables(spark, base)
    subs = t.subscription_days
    pop = active_on(subs, day)
    arms = user_arms(t.ab_assignment, t.viewing_days).join(pop, "user_id")
    armed = arms.select("user_id", F.col("test_group").alias("label"))
    rest = label_rest(
        pop.join(arms.select("user_id"), "user_id", "left_anti"), acquisition_label(subs)
    )
    return (
        armed.unionByName(rest.select("user_id", "label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("users"))
    )


# ---------------------------------------------------------------------------
# Engagement before and after the test start
# ---------------------------------------------------------------------------

_METRICS = {"ad": "ad_minutes", "content": "content_minutes", "total": "total_minutes"}


def _engagement_per_user(subs: DataFrame, viewing: DataFrame) -> DataFrame:
    """Cohort (active every day of both periods) with ad/content/total minutes
    per day for the pre and post periods.

    Viewing rows are de-duplicated once and summed for both periods in one
    grouped pass; the per-user result is stored with a reliable checkpoint
    because several statistics passes read it."""
    cohort = active_every_day(subs, [PRE, POST])
    rows = dedup_viewing(viewing).where(
        F.col("date").between(as_date(PRE[0]), as_date(PRE[1]))
        | F.col("date").between(as_date(POST[0]), as_date(POST[1]))
    )
    sums = []
    for tag, (lo, hi) in (("pre", PRE), ("post", POST)):
        in_period = F.col("date").between(as_date(lo), as_date(hi))
        for m, c in _METRICS.items():
            sums.append(
                F.sum(F.when(in_period, F.coalesce(F.col(c), F.lit(0.0)))).alias(f"{m}_{tag}")
            )
    per_user = rows.groupBy("user_id").agg(*sums)
    j = cohort.join(per_user, "user_id", "left")
    out = j.select(
        "user_id",
        *[
            (F.coalesce(F.col(f"{m}_{tag}"), F.lit(0.0)) / float(span_days(lo, hi))).alias(
                f"{m}_{tag}"
            )
            for tag, (lo, hi) in (("pre", PRE), ("post", POST))
            for m in _METRICS
        ],
    )
    return store(out)


def _stat_columns() -> list[str]:
    cols = []
    for p in ("pre", "post"):
        for m in _METRICS:
            cols += [f"median_{m}_{p}", f"mean_{m}_{p}"]
    return cols


def _engagement_stats(per_user: DataFrame) -> DataFrame:
    per_user = store(per_user)
    metrics = {f"{m}_{p}": f"{m}_{p}" for p in ("pre", "post") for m in _METRICS}
    stats = median_and_mean(per_user, ["test_group"], metrics)
    users = per_user.groupBy("test_group").agg(F.countDistinct("user_id").alias("users"))
    return join_groups(users, stats, ["test_group"], "left").select(
        "test_group", "users", *_stat_columns()
    )


def ab_engagement_before_after(spark: SparkSession, base: str) -> DataFrame:
    """Per arm: median and mean daily minutes before and after the test start
    for continuously active users."""
    t = Tables(spark, base)
    per_user = _engagement_per_user(t.subscription_days, t.viewing_days)
    arms = user_arms(t.ab_assignment, t.viewing_days)
    return _engagement_stats(per_user.join(arms, "user_id"))


def control_users(users: DataFrame, ab: DataFrame, viewing: DataFrame) -> DataFrame:
    """``users`` none of whose devices is on the experiment list with a known code."""
    armed = user_arms(ab, viewing).select("user_id").distinct()
    return users.join(armed, "user_id", "left_anti")


def ab_control_before_after(spark: SparkSession, base: str) -> DataFrame:
    """The before/after engagement figures for the control group."""
    t = Tables(spark, base)
    per_user = _engagement_per_user(t.subscription_days, t.viewing_days)
    ctrl = control_users(per_user, t.ab_assignment, t.viewing_days)
    return _engagement_stats(ctrl.withColumn("test_group", F.lit("control")))


#: Standard errors on either side of an effect that hold it with 95 % confidence.
CONFIDENCE = 1.96


def effects(values: DataFrame, control: str = "control") -> DataFrame:
    """Mean of every arm against the control group, with confidence bounds.

    ``values`` has test_group, metric and value, one row per user of a group.  Size,
    mean and variance come from one pass of partial sums.  Without control users the
    effect is null; with fewer than two users on either side the bounds are."""
    stats = values.groupBy("test_group", "metric").agg(
        F.count("value").alias("users"), F.avg("value").alias("mean"), F.var_samp("value").alias("variance")
    )
    held = stats.where(F.col("test_group") == control).select(
        "metric",
        F.col("users").alias("control_users"),
        F.col("mean").alias("control_mean"),
        F.col("variance").alias("control_variance"),
    )
    effect = F.col("mean") - F.col("control_mean")
    error = F.sqrt(F.col("variance") / F.col("users") + F.col("control_variance") / F.col("control_users"))
    return stats.where(F.col("test_group") != control).join(held, "metric", "left").select(
        "test_group",
        "metric",
        "users",
        F.coalesce("control_users", F.lit(0)).alias("control_users"),
        F.col("mean").alias("arm_mean"),
        "control_mean",
        effect.alias("effect"),
        error.alias("std_error"),
        (effect - CONFIDENCE * error).alias("ci_low"),
        (effect + CONFIDENCE * error).alias("ci_high"),
    )


def ab_ad_load_effect(spark: SparkSession, base: str) -> DataFrame:
    """Effect of each arm on daily minutes and on retention against control."""
    t = Tables(spark, base)
    per_user = _engagement_per_user(t.subscription_days, t.viewing_days)
    retained = active_on(t.subscription_days, T2).withColumn("retained", F.lit(1.0))
    changes = per_user.join(retained, "user_id", "left").select(
        "user_id",
        *[(F.col(f"{m}_post") - F.col(f"{m}_pre")).alias(m) for m in _METRICS],
        F.coalesce("retained", F.lit(0.0)).alias("retained"),
    )
    arms = user_arms(t.ab_assignment, t.viewing_days)
    # A user without an arm is in the control group.
    groups = changes.join(arms, "user_id", "left").fillna("control", ["test_group"])
    return effects(groups.unpivot("test_group", [*_METRICS, "retained"], "metric", "value"))


def _observed_span_minutes(viewing: DataFrame, lo: str, hi: str, tag: str) -> DataFrame:
    """Per user with viewing in ``lo..hi``: minutes per day of the user's own
    observed span (first to last viewing date, inclusive)."""
    rows = dedup_viewing(viewing).where(F.col("date").between(as_date(lo), as_date(hi)))
    agg = rows.groupBy("user_id").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(m) for m, c in _METRICS.items()],
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("_span"),
    )
    return agg.select(
        "user_id", *[(F.col(m) / F.col("_span")).alias(f"{m}_{tag}") for m in _METRICS]
    )


def ab_before_after_observed_span(spark: SparkSession, base: str) -> DataFrame:
    """Before/after median daily minutes per arm and control, each user's
    minutes divided by that user's observed viewing span."""
    t = Tables(spark, base)
    cohort = active_every_day(t.subscription_days, [PRE, POST])
    arms = user_arms(t.ab_assignment, t.viewing_days)
    groups = store(
        cohort.join(arms, "user_id").unionByName(
            control_users(cohort, t.ab_assignment, t.viewing_days).withColumn(
                "test_group", F.lit("control")
            )
        )
    )
    out = None
    for tag, (lo, hi) in (("pre", PRE), ("post", POST)):
        per_user = store(
            groups.join(_observed_span_minutes(t.viewing_days, lo, hi, tag), "user_id")
        )
        metrics = {f"{m}_{tag}": f"{m}_{tag}" for m in _METRICS}
        stats = median_and_mean(per_user, ["test_group"], metrics, means=False)
        users = per_user.groupBy("test_group").agg(
            F.countDistinct("user_id").alias(f"users_{tag}")
        )
        part = join_groups(users, stats, ["test_group"], "left")
        out = part if out is None else join_groups(out, part, ["test_group"], "full")
    names = groups.select("test_group").distinct()
    out = join_groups(names, out, ["test_group"], "left")
    return out.select(
        "test_group",
        F.coalesce("users_pre", F.lit(0)).cast("long").alias("users_pre"),
        F.coalesce("users_post", F.lit(0)).cast("long").alias("users_post"),
        *[f"median_{m}_pre" for m in _METRICS],
        *[f"median_{m}_post" for m in _METRICS],
    )


def _bucket_quartile(per_user: DataFrame, group: str) -> DataFrame:
    """Rows of both breakdowns (usage bucket, usage quartile) per group."""
    per_user = store(per_user)
    bucket = per_user.select(
        group,
        "user_id",
        F.lit("bucket").alias("breakdown"),
        usage_bucket(F.col("total_pre")).alias("label"),
        "total_post",
    )
    quart = ntile_within(
        per_user.select(group, "user_id", "total_pre", "total_post"),
        [group],
        [F.col("total_pre").asc(), F.col("user_id").asc()],
        4,
        "_q",
    ).select(
        group,
        "user_id",
        F.lit("quartile").alias("breakdown"),
        F.col("_q").cast("string").alias("label"),
        "total_post",
    )
    rows = store(bucket.unionByName(quart))
    keys = [group, "breakdown", "label"]
    stats = median_and_mean(rows, keys, {"total_post": "post"})
    users = rows.groupBy(*keys).agg(F.countDistinct("user_id").alias("users"))
    return join_groups(users, stats, keys, "left").select(
        *keys, "users", "median_post", "mean_post"
    )


def ab_engagement_bucket_and_quartile(
    spark: SparkSession, base: str, exposed: bool = False
) -> DataFrame:
    """Post-period engagement per arm by pre-period usage bucket and quartile."""
    t = Tables(spark, base)
    per_user = _engagement_per_user(t.subscription_days, t.viewing_days)
    devices = exposed_devices(t.ab_assignment, t.content_viewing) if exposed else None
    arms = user_arms(t.ab_assignment, t.viewing_days, devices=devices)
    return _bucket_quartile(per_user.join(arms, "user_id"), "test_group")


def ab_engagement_bucket_quartile_exposed(spark: SparkSession, base: str) -> DataFrame:
    """The bucket-and-quartile breakdown through exposed devices only."""
    return ab_engagement_bucket_and_quartile(spark, base, exposed=True)


def ab_viewing_days_arm_vs_rest(spark: SparkSession, base: str, arm: str = "A5") -> DataFrame:
    """Mean post-period viewing days and minutes per viewing day by pre-period
    usage bucket, for one arm against the cohort-labelled rest."""
    t = Tables(spark, base)
    subs, viewing = t.subscription_days, t.viewing_days
    per_user = _engagement_per_user(subs, viewing).select(
        "user_id", usage_bucket(F.col("total_pre")).alias("bucket")
    )
    labelled = arm_vs_rest_labels(per_user, t.ab_assignment, viewing, subs, arm)
    post = (
        dedup_viewing(viewing)
        .where(F.col("date").between(as_date(POST[0]), as_date(POST[1])))
        .groupBy("user_id")
        .agg(
            F.countDistinct("date").alias("_days"),
            F.sum(F.coalesce("total_minutes", F.lit(0.0))).alias("_minutes"),
        )
    )
    j = labelled.join(post, "user_id", "left")
    return j.groupBy("label", "bucket").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.coalesce("_days", F.lit(0)).cast("double")).alias("mean_viewing_days"),
        F.avg(F.when(F.col("_days") > 0, F.col("_minutes") / F.col("_days"))).alias(
            "mean_minutes_per_viewing_day"
        ),
    )


def _weekly(per_user_week: DataFrame, arms: DataFrame) -> DataFrame:
    rows = store(per_user_week.join(arms, "user_id"))
    keys = ["test_group", "week_end"]
    stats = median_and_mean(rows, keys, {"minutes": "minutes"})
    base = rows.groupBy(*keys).agg(
        F.countDistinct("user_id").alias("users"),
        F.avg(F.col("viewing_days").cast("double")).alias("mean_viewing_days"),
    )
    return join_groups(base, stats, keys, "left").select(
        *keys, "users", "mean_viewing_days", "median_minutes", "mean_minutes"
    )


def _user_weeks(viewing: DataFrame, weeks: tuple[str, str]) -> DataFrame:
    return (
        dedup_viewing(viewing)
        .where(F.col("end_of_week").between(as_date(weeks[0]), as_date(weeks[1])))
        .groupBy("user_id", F.col("end_of_week").alias("week_end"))
        .agg(
            F.countDistinct("date").alias("viewing_days"),
            F.sum(F.coalesce("total_minutes", F.lit(0.0))).alias("minutes"),
        )
    )


def active_weeks(subs: DataFrame, weeks: tuple[str, str]) -> DataFrame:
    """``(user_id, week_end)`` for users active on all seven days of the week."""
    lo = as_date(weeks[0]) - dt.timedelta(days=6)
    days = (
        subs.where(
            F.col("report_date").between(lo, as_date(weeks[1]))
            & (F.col("closing_active_ind") == 1)
        )
        .select("user_id", "report_date")
        .distinct()
    )
    return (
        days.groupBy("user_id", week_end_sunday(F.col("report_date")).alias("week_end"))
        .agg(F.count(F.lit(1)).alias("_d"))
        .where("_d = 7")
        .select("user_id", "week_end")
    )


def ab_weekly_engagement_active(
    spark: SparkSession, base: str, weeks: tuple[str, str] = WEEKS
) -> DataFrame:
    """Per arm and week: engagement of users active on every day of the week."""
    t = Tables(spark, base)
    uw = _user_weeks(t.viewing_days, weeks).join(
        active_weeks(t.subscription_days, weeks), ["user_id", "week_end"], "left_semi"
    )
    return _weekly(uw, user_arms(t.ab_assignment, t.viewing_days))


def ab_weekly_engagement_all(
    spark: SparkSession, base: str, weeks: tuple[str, str] = WEEKS
) -> DataFrame:
    """Per arm and week: engagement of every user with viewing that week."""
    t = Tables(spark, base)
    return _weekly(_user_weeks(t.viewing_days, weeks), user_arms(t.ab_assignment, t.viewing_days))
