"""Subscription facts: unified daily table, counts with totals, consumption,
scorecard, trial roll-to-pay and the maintenance of the daily fact.

Labels per subscription row
    provider, paid or free and plan follow :mod:`subscope.functions.labels`.

Distinct counts with TOTAL rows
    Counts of distinct users at three grouping levels - (segment, plan),
    (segment, 'TOTAL') and ('TOTAL', 'TOTAL') - are computed from a table
    already reduced to one row per (group, user) with 0/1 flags.  Each level
    re-reduces to one row per (level keys, user) and sums the flags, so no
    ``count(distinct ..)`` expansion multiplies the input rows and a user with
    several plans is still counted once in the segment total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.functions.dates import as_date, month_end, months_crossed, span_days, week_end_sunday
from subscope.functions.labels import paid_or_free, plan_of_product, provider_label
from subscope.functions.text import norm_email
from subscope.operators.ranking import rank_within
from subscope.operators.stats import join_groups
from subscope.plans.segments import TOTAL, monthly_viewing, user_segments, with_segment
from subscope.sources.tables import Tables

# Grouping levels of the segment x plan reports: which of the two dimensions
# keep their value; the others are reported as 'TOTAL'.
LEVELS = [("segment", "plan"), ("segment",), ()]


def labelled_days(subs: DataFrame) -> DataFrame:
    """Subscription rows with provider, paid-or-free and plan labels."""
    return subs.withColumns(
        {
            "provider": provider_label(
                F.col("source"), F.col("subs_campaign_id"), F.col("subs_payment_provider")
            ),
            "paid_or_free": paid_or_free(F.col("subs_paid_ind"), F.col("subs_campaign_id")),
            "plan": plan_of_product(F.col("subs_product")),
        }
    )


def unified_subscription_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily subscription fact with derived labels and the previous day's
    cancelled flag."""
    return unified_daily(Tables(spark, base).subscription_days).select(
        "subscription_id",
        "report_date",
        "user_id",
        "provider",
        "paid_or_free",
        "plan",
        "closing_active_ind",
        "gross_add_ind",
        "churn_ind",
        "cancelled_subs_ind",
        "prev_cancelled",
    )


def unified_daily(subs: DataFrame) -> DataFrame:
    """Subscription rows with labels and whether the day before was cancelled."""
    # Exact repeats are removed inside the subscription's own partition: the
    # window below needs rows clustered by subscription anyway, so one shuffle
    # on the subscription id serves both (a subscription holds at most a few
    # rows per day, so no partition grows hot).
    rows = labelled_days(subs.repartition("subscription_id").distinct())
    w = Window.partitionBy("subscription_id").orderBy("report_date")
    prev_day = F.lag("report_date").over(w)
    prev_cancel = F.lag("cancelled_subs_ind").over(w)
    previous = F.when(F.datediff("report_date", prev_day) == 1, F.coalesce(prev_cancel, F.lit(0)))
    return rows.withColumn("prev_cancelled", previous.otherwise(0))


def write_unified_daily(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the unified fact partitioned by report date."""
    unified_subscription_daily(spark, base).write.mode("overwrite").partitionBy(
        "report_date"
    ).parquet(out_path)


def counts_by_levels(
    per_user: DataFrame,
    fixed: list[str],
    dims: tuple[str, ...],
    sums: dict[str, Column],
    levels: list[tuple[str, ...]] = LEVELS,
    reduce: dict[str, Column] | None = None,
) -> DataFrame:
    """Aggregate a (group, user) table at several grouping levels.

    ``per_user`` has one or more rows per (fixed, dims, user_id).  For each
    level, rows are first reduced to one per (fixed, kept dims, user) with
    ``reduce`` (default: ``max`` of every column summed later), then ``sums``
    are applied; dropped dimensions are labelled 'TOTAL'.
    """
    reduce = reduce or {}
    out = None
    for kept in levels:
        keys = [*fixed, *kept]
        red = per_user.groupBy(*keys, "user_id").agg(
            *[expr.alias(name) for name, expr in reduce.items()]
        )
        agg = red.groupBy(*keys).agg(*[expr.alias(name) for name, expr in sums.items()])
        for d in dims:
            if d not in kept:
                agg = agg.withColumn(d, F.lit(TOTAL))
        agg = agg.select(*fixed, *dims, *sums)
        out = agg if out is None else out.unionByName(agg)
    return out


COUNT_NAMES = ["closing_active", "gross_adds", "churned", "trial_eligible", "trial_converted"]


def _count_flags() -> dict[str, Column]:
    """Row conditions behind each distinct-user count."""
    return {
        "closing_active": (F.col("closing_active_ind") == 1)
        & (F.col("report_date") == F.col("month_end")),
        "gross_adds": F.col("gross_add_ind") == 1,
        "churned": F.col("churn_ind") == 1,
        "trial_eligible": F.col("free_trial_eligible_from_today_ind") == 1,
        "trial_converted": F.col("free_trial_converted_today_ind") == 1,
    }


def subscription_counts(subs: DataFrame, profiles: DataFrame) -> DataFrame:
    rows = labelled_days(subs).withColumn("month_end", month_end(F.col("report_date")))
    keys = ["month_end", "provider", "paid_or_free", "plan", "user_id"]
    per_user = rows.groupBy(*keys).agg(
        *[F.max(F.when(c, 1).otherwise(0)).alias(n) for n, c in _count_flags().items()]
    )
    per_user = with_segment(per_user, profiles)
    return counts_by_levels(
        per_user,
        ["month_end", "provider", "paid_or_free"],
        ("segment", "plan"),
        {n: F.sum(n).cast("long") for n in COUNT_NAMES},
        reduce={n: F.max(n) for n in COUNT_NAMES},
    )


def subscription_counts_with_totals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly distinct subscriber counts by provider, paid or free, segment
    and plan, with segment and overall TOTAL rows."""
    t = Tables(spark, base)
    return subscription_counts(t.subscription_days, t.viewer_profiles)


def consumption(subs: DataFrame, viewing: DataFrame, profiles: DataFrame) -> DataFrame:
    pop = (
        labelled_days(subs)
        .where(F.col("closing_active_ind") == 1)
        .select(month_end(F.col("report_date")).alias("month_end"), "plan", "user_id")
        .distinct()
    )
    pop = with_segment(pop, profiles)
    usage = (
        monthly_viewing(viewing, profiles)
        .select("month_end", "user_id", "minutes")
        .distinct()
    )
    j = pop.join(usage, ["month_end", "user_id"], "left")
    per_user = j.select(
        "month_end",
        "segment",
        "plan",
        "user_id",
        F.col("minutes").isNotNull().cast("int").alias("active"),
        (F.coalesce("minutes", F.lit(0.0)) > 0).cast("int").alias("viewing"),
        F.coalesce("minutes", F.lit(0.0)).alias("minutes"),
    )
    out = counts_by_levels(
        per_user,
        ["month_end"],
        ("segment", "plan"),
        {
            "eligible_subs": F.count(F.lit(1)),
            "active_subs": F.sum("active").cast("long"),
            "viewing_subs": F.sum("viewing").cast("long"),
            "hours": F.sum("minutes") / 60.0,
        },
        reduce={"active": F.max("active"), "viewing": F.max("viewing"), "minutes": F.max("minutes")},
    )
    return out.select(
        "month_end",
        "segment",
        "plan",
        "eligible_subs",
        "active_subs",
        "viewing_subs",
        "hours",
        (F.col("hours") / F.col("eligible_subs")).alias("hours_per_sub"),
        F.when(F.col("viewing_subs") > 0, F.col("hours") / F.col("viewing_subs")).alias(
            "hours_per_viewing_sub"
        ),
    )


def consumption_by_segment_plan(spark: SparkSession, base: str) -> DataFrame:
    """Monthly viewing of the subscribed population per segment and plan."""
    t = Tables(spark, base)
    return consumption(t.subscription_days, t.viewing_days, t.viewer_profiles)


def subscription_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Counts summed over provider and paid-or-free cells joined with
    consumption per (month, segment, plan)."""
    t = Tables(spark, base)
    counts = subscription_counts(t.subscription_days, t.viewer_profiles)
    keys = ["month_end", "segment", "plan"]
    summed = counts.groupBy(*keys).agg(*[F.sum(n).cast("long").alias(n) for n in COUNT_NAMES])
    cons = consumption(t.subscription_days, t.viewing_days, t.viewer_profiles).select(
        *keys, "eligible_subs", "viewing_subs", "hours", "hours_per_viewing_sub"
    )
    return join_groups(summed, cons, keys, "left")


def roll_to_pay_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Trial roll-to-pay per month the trial ended: conversions in the same,
    next and second month, and users still in grace."""
    t = Tables(spark, base)
    subs = t.subscription_days
    monthly = subs.groupBy(
        "user_id", "subscription_id", month_end(F.col("report_date")).alias("m")
    ).agg(
        F.max("free_trial_eligible_subs_ind").alias("_e"),
        F.max("free_trial_converted_subs_ind").alias("_c"),
    )
    w = Window.partitionBy("user_id", "subscription_id")
    monthly = monthly.withColumn("elig_month_end", F.min(F.when(F.col("_e") == 1, F.col("m"))).over(w))
    per_sub = (
        monthly.where(F.col("elig_month_end").isNotNull())
        .groupBy("user_id", "subscription_id", "elig_month_end")
        .agg(
            F.min(
                F.when((F.col("_c") == 1) & (F.col("m") >= F.col("elig_month_end")), F.col("m"))
            ).alias("conv_month_end")
        )
        .withColumn("months_to_pay", months_crossed(F.col("elig_month_end"), F.col("conv_month_end")))
    )
    last_day = subs.groupBy(month_end(F.col("report_date")).alias("elig_month_end")).agg(
        F.max("report_date").alias("_last")
    )
    active_last = (
        subs.where(F.col("closing_active_ind") == 1)
        .select("user_id", F.col("report_date").alias("_last"))
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    # A user with a conversion on any subscription of the month is not in grace.
    per_user = per_sub.groupBy("user_id", "elig_month_end").agg(
        F.bool_or(F.col("conv_month_end").isNotNull()).alias("_converted"),
        *[
            F.max(F.coalesce((F.col("months_to_pay") == k).cast("int"), F.lit(0))).alias(f"conv_{k}")
            for k in (0, 1, 2)
        ],
    )
    rows = (
        per_user.join(last_day, "elig_month_end")
        .join(active_last, ["user_id", "_last"], "left")
        .select(
            "elig_month_end",
            "user_id",
            "conv_0",
            "conv_1",
            "conv_2",
            (~F.col("_converted") & F.col("_active").isNotNull())
            .cast("int")
            .alias("grace"),
        )
    )
    seg = with_segment(rows, t.viewer_profiles)
    flags = ["conv_0", "conv_1", "conv_2", "grace"]
    out = counts_by_levels(
        seg,
        ["elig_month_end"],
        ("segment",),
        {"eligible": F.count(F.lit(1)), **{f: F.sum(f).cast("long") for f in flags}},
        levels=[("segment",), ()],
        reduce={f: F.max(f) for f in flags},
    )
    return out.select(
        "elig_month_end",
        "segment",
        "eligible",
        *flags,
        *[(F.col(f"conv_{k}") / F.col("eligible")).alias(f"rate_{k}") for k in (0, 1, 2)],
    )


def churn_rate(subs: DataFrame) -> DataFrame:
    """Monthly churn per provider and plan.

    ``opening_subs`` counts distinct users closing active on the last day of the
    previous month, under the labels of that day's subscription row;
    ``churned_subs`` counts those of them with a churn flag during the month.  Users
    who join and leave within a month are in neither, so the rate never passes 1.
    Months after the last report month are left out."""
    rows = labelled_days(subs)
    last_month = subs.agg(F.max(month_end(F.col("report_date")))).scalar()
    next_month = month_end(F.date_add(F.col("report_date"), 1))
    opening = (
        rows.where(
            (F.col("closing_active_ind") == 1)
            & (F.col("report_date") == month_end(F.col("report_date")))
            & (next_month <= last_month)
            & F.col("user_id").isNotNull()
        )
        .select(next_month.alias("month_end"), "provider", "plan", "user_id")
        .distinct()
    )
    churned = (
        subs.where(F.col("churn_ind") == 1)
        .select(month_end(F.col("report_date")).alias("month_end"), "user_id")
        .distinct()
        .withColumn("left", F.lit(1))
    )
    return (
        opening.join(churned, ["month_end", "user_id"], "left")
        .groupBy("month_end", "provider", "plan")
        .agg(F.count("*").alias("opening_subs"), F.count("left").alias("churned_subs"))
        .withColumn("churn_rate", F.col("churned_subs") / F.col("opening_subs"))
    )


def churn_rate_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly churned subscribers over subscribers opening the month, per
    provider and plan."""
    return churn_rate(Tables(spark, base).subscription_days)


def reinstated_weekly_mailing_list(spark: SparkSession, base: str) -> DataFrame:
    """Weekly list of reinstated subscribers with plan, provider and e-mail."""
    t = Tables(spark, base)
    rows = labelled_days(t.subscription_days.where(F.col("reinstate_ind") == 1)).select(
        week_end_sunday(F.col("report_date")).alias("week_end"), "plan", "provider", "user_id"
    )
    emails = (
        t.viewer_profiles.select("user_id", norm_email(F.col("contact_email")).alias("email"))
        .where(F.col("email").isNotNull())
        .distinct()
    )
    return (
        rows.join(emails, "user_id")
        .select("week_end", "plan", "provider", "email")
        .distinct()
        .withColumn("status", F.lit("reinstated"))
    )


def subscription_current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Subscription rows of the latest report day in the table."""
    subs = Tables(spark, base).subscription_days
    latest = subs.select(F.max("report_date")).scalar()
    return (
        subs.where(F.col("report_date") == latest)
        .select(
            "subscription_id",
            "report_date",
            "user_id",
            "subs_product",
            "closing_active_ind",
            "subs_start_timestamp",
        )
        .distinct()
    )


def always_active_users(
    spark: SparkSession, base: str, lo: str = "2021-03-01", hi: str = "2021-03-28"
) -> DataFrame:
    """Users active on every day of ``lo..hi`` (distinct dates)."""
    subs = Tables(spark, base).subscription_days
    n = span_days(lo, hi)
    return (
        subs.where(
            F.col("report_date").between(as_date(lo), as_date(hi))
            & (F.col("closing_active_ind") == 1)
        )
        .select("user_id", "report_date")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("active_days"))
        .where(F.col("active_days") == n)
    )


def user_acquisition_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Each subscriber's first new-acquisition day and its month."""
    subs = Tables(spark, base).subscription_days
    return (
        subs.where(F.col("new_acquisition_ind") == 1)
        .groupBy("user_id")
        .agg(F.min("report_date").alias("first_acquired"))
        .withColumn("cohort_month_end", month_end(F.col("first_acquired")))
    )


def cohort_retention(subs: DataFrame, viewing: DataFrame) -> DataFrame:
    """Users of each acquisition cohort still subscribed, and still watching, at the
    end of every later month.

    One pass over each table leaves a row per user with the months at whose end the
    user was active, and those with viewing; every cohort and month is counted from
    these rows, so months in which nobody is left stay with 0."""
    month = month_end(F.col("report_date"))
    at_end = (F.col("closing_active_ind") == 1) & (F.col("report_date") == month)
    users = (
        subs.groupBy("user_id")
        .agg(
            F.min(F.when(F.col("new_acquisition_ind") == 1, month)).alias("cohort_month_end"),
            F.collect_set(F.when(at_end, month)).alias("active"),
        )
        .where("cohort_month_end is not null")
    )
    watched = (
        viewing.where("content_minutes > 0")
        .groupBy("user_id")
        .agg(F.collect_set(month_end(F.col("date"))).alias("watched"))
    )
    # The last month that has ended by the latest report date.
    latest = subs.agg(F.max(F.last_day(F.add_months(F.date_add("report_date", 1), -1)))).scalar()
    first = F.trunc("cohort_month_end", "month")
    months = F.when(F.col("cohort_month_end") <= latest, F.sequence(first, latest, F.expr("interval 1 month")))
    retained = F.array_contains("active", F.col("month_end"))
    watching = retained & F.array_contains("watched", F.col("month_end"))
    return (
        users.join(watched, "user_id", "left")
        .withColumn("month_end", F.explode(months))
        .withColumn("month_end", F.last_day("month_end"))
        .groupBy("cohort_month_end", "month_end")
        .agg(
            F.count("*").alias("cohort_users"),
            F.count_if(retained).alias("retained"),
            F.count_if(watching).alias("watching"),
        )
        .select(
            "cohort_month_end",
            "month_end",
            months_crossed(F.col("cohort_month_end"), F.col("month_end")).alias("months_since"),
            "cohort_users",
            "retained",
            "watching",
            (F.col("retained") / F.col("cohort_users")).alias("retention"),
        )
    )


def cohort_retention_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Retention table of acquisition cohorts by month."""
    t = Tables(spark, base)
    return cohort_retention(t.subscription_days, t.viewing_days)


def subscription_interval_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per subscription: observed first and last day and the gap since the
    user's previous subscription ended."""
    return interval_gaps(Tables(spark, base).subscription_days)


def interval_gaps(subs: DataFrame) -> DataFrame:
    """Subscription spans with the gap since the user's previous one.

    Each span is numbered within its user by :func:`rank_within` and joined to
    the span numbered one before it, so an account with very many subscriptions
    is not sorted in a single task."""
    spans = subs.groupBy("subscription_id", "user_id").agg(
        F.min("report_date").alias("first_day"), F.max("report_date").alias("last_day")
    )
    ranked = rank_within(
        spans, ["user_id"], [F.col("first_day").asc(), F.col("subscription_id").asc()], "_rk"
    )
    prev = ranked.select(
        F.col("user_id").alias("_p_user"),
        (F.col("_rk") + 1).alias("_p_rk"),
        F.col("last_day").alias("_prev_last"),
    )
    on = F.col("user_id").eqNullSafe(F.col("_p_user")) & (F.col("_rk") == F.col("_p_rk"))
    with_prev = ranked.join(prev, on, "left")
    gap = (F.datediff(F.col("first_day"), F.col("_prev_last")) - 1).cast("int")
    return with_prev.withColumn("gap_days", gap).withColumn(
        "reinstated", F.col("gap_days") > 0
    ).select("subscription_id", "user_id", "first_day", "last_day", "gap_days", "reinstated")


def load_date(y: str = "batch_year", m: str = "batch_month", d: str = "batch_day") -> Column:
    """Load day from the zero-padded batch_year/batch_month/batch_day text."""
    return F.make_date(F.col(y).cast("int"), F.col(m).cast("int"), F.col(d).cast("int"))


def merged_subscription_days(subs: DataFrame) -> DataFrame:
    """One row per (subscription, report date) with the earliest load that
    carried it and whether it arrived late."""
    rows = subs.withColumn("load_date", load_date())
    best = rows.groupBy("subscription_id", "report_date").agg(
        F.min_by(
            F.struct("user_id", "subs_product", "closing_active_ind", "churn_ind"), F.col("load_date")
        ).alias("_r"),
        F.min("load_date").alias("load_date"),
    )
    return best.select(
        "subscription_id",
        "report_date",
        "_r.user_id",
        "_r.subs_product",
        "_r.closing_active_ind",
        "_r.churn_ind",
        "load_date",
        (F.datediff(F.col("load_date"), F.col("report_date")) > 1).alias("late"),
    )


def subscription_days_merge_late_loads(spark: SparkSession, base: str) -> DataFrame:
    """Final state of the report-date-partitioned fact after all loads."""
    return merged_subscription_days(Tables(spark, base).subscription_days)


def merge_subscription_load(spark: SparkSession, table_path: str, load: DataFrame) -> None:
    """Merge one load of ``subscription_days`` into the report-date-partitioned
    fact at ``table_path``.  Only the report dates present in the load are
    rewritten, so a late load touches just its own partitions, and merging a
    load twice changes nothing (the earliest load of each row is kept)."""
    from subscope.operators.sinks import keep_earliest, merge_into_partitions

    rows = merged_subscription_days(load)
    rule = keep_earliest(["subscription_id", "report_date"], "load_date")

    def merge(df: DataFrame) -> DataFrame:
        out = rule(df)
        return out.withColumn(
            "late", F.datediff(F.col("load_date"), F.col("report_date")) > 1
        ).select(*rows.columns)

    merge_into_partitions(spark, table_path, rows, "report_date", merge)
