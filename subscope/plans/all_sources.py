"""Direct subscriptions and partner grants side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions.dates import BUSINESS_ZONE, local_date, week_end_sunday
from subscope.functions.text import norm_email
from subscope.plans.lifecycle import WINDOW, grant_days
from subscope.plans.subscriptions import unified_daily
from subscope.sources.tables import Tables

PARTNER = "Partner"
#: Columns of the common fact, and the SQL types of those that a source may lack.
COLUMNS = {
    "source": "string",
    "entitlement_id": "string",
    "date": "date",
    "user_id": "string",
    "provider": "string",
    "paid_or_free": "string",
    "plan": "string",
    "started_day": "date",
    "closing_active_ind": "int",
    "new_acquisition_ind": "int",
    "reinstate_ind": "int",
    "gross_add_ind": "int",
    "churn_ind": "int",
    "trial_eligible_today": "int",
    "trial_converted_today": "int",
    "cancelled_subs_ind": "int",
    "prev_cancelled": "int",
}


def direct_days(subs: DataFrame) -> DataFrame:
    """Valid subscription days in the form of the common fact."""
    return unified_daily(subs).where("subs_valid_ind = 1").withColumns(
        {
            "source": F.lit("DIRECT"),
            "entitlement_id": F.col("subscription_id"),
            "date": F.col("report_date"),
            "started_day": local_date(F.col("subs_start_timestamp"), BUSINESS_ZONE),
            "trial_eligible_today": F.col("free_trial_eligible_from_today_ind"),
            "trial_converted_today": F.col("free_trial_converted_today_ind"),
        }
    )


def partner_days(grants: DataFrame) -> DataFrame:
    """Days of partner grants in the form of the common fact; partners report no
    cancellations."""
    names = {flag: f"{flag}_ind" for flag in ("closing_active", "new_acquisition", "reinstate", "gross_add", "churn")}
    return grant_days(grants).withColumnsRenamed(
        names
        | {
            "user_capability_id": "entitlement_id",
            "capability_name": "plan",
            "start": "started_day",
            "trial_converted": "trial_converted_today",
        }
    ).withColumns({"source": F.lit("PARTNER"), "provider": F.lit(PARTNER), "paid_or_free": F.lit("Paid")})


def all_sources(subs: DataFrame, grants: DataFrame) -> DataFrame:
    """One row per direct subscription or partner grant and day."""

    def shaped(rows: DataFrame) -> DataFrame:
        held = set(rows.columns)
        return rows.select(
            *(F.expr(f"cast({name if name in held else 'null'} as {kind})").alias(name) for name, kind in COLUMNS.items())
        )

    return shaped(direct_days(subs)).union(shaped(partner_days(grants)))


def subscription_daily_all_sources(spark: SparkSession, base: str) -> DataFrame:
    """Daily subscription fact over direct subscriptions and partner grants."""
    t = Tables(spark, base)
    return all_sources(t.subscription_days, t.capability_grants)


def write_all_sources(spark: SparkSession, base: str, path: str) -> None:
    """Write the fact partitioned by date; a rerun replaces the dates it covers."""
    (
        subscription_daily_all_sources(spark, base)
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def partner_reinstated_mailing_list(spark: SparkSession, base: str) -> DataFrame:
    """Weekly list of users whose partner access was reinstated and who hold an active
    grant on the last day, with contact e-mail."""
    t = Tables(spark, base)
    days = grant_days(t.capability_grants)
    active = days.where((F.col("date") == WINDOW[1]) & (F.col("closing_active") == 1)).select("user_id")
    emails = t.viewer_profiles.select("user_id", norm_email(F.col("contact_email")).alias("email"))
    return (
        days.where("reinstate = 1")
        .select("user_id", week_end_sunday(F.col("date")).alias("week_end"))
        .join(active, "user_id", "left_semi")
        .join(emails.where("email is not null"), "user_id")
        .select(
            "week_end",
            F.lit("ad_free").alias("plan"),
            F.lit(PARTNER).alias("provider"),
            "email",
            F.lit("reinstated").alias("status"),
        )
        .distinct()
    )
