"""Partner plans: how many people hold them and how much they watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions.dates import BUSINESS_ZONE, as_date, local_date
from subscope.operators.intervals import days_in_force, in_force
from subscope.sources.tables import Tables


def partner_viewing(
    grants: DataFrame, viewing: DataFrame, first: str = "2021-01-01", last: str = "2021-07-31"
) -> DataFrame:
    """Per month and partner plan: holders, those who watched while holding it, and the
    hours watched on days on which the plan was in force."""
    valid = F.col("active_to").isNull() | (F.col("active_to") >= F.col("active_from"))
    spans = grants.where(F.col("capability_name").startswith("Partner") & valid).select(
        "user_id",
        F.col("capability_name").alias("plan"),
        local_date(F.col("active_from"), BUSINESS_ZONE).alias("start"),
        local_date(F.col("active_to"), BUSINESS_ZONE).alias("end"),
    )
    held = days_in_force(spans, ["user_id", "plan"], as_date(first), as_date(last))
    watched = (
        viewing.where(F.col("date").between(as_date(first), as_date(last)))
        .distinct()
        .groupBy("user_id", "date")
        .agg(F.sum("content_minutes").alias("minutes"), F.max("content_minutes").alias("most"))
        .withColumn("month_end", F.last_day("date"))
    )
    # One row per holder, plan and month, also for those who did not watch.
    users = (
        held.join(watched, ["user_id", "month_end"], "left")
        .withColumn("counts", F.coalesce(in_force(F.col("days"), F.col("date")), F.lit(False)))
        .groupBy("month_end", "plan", "user_id")
        .agg(
            F.sum(F.when(F.col("counts"), F.col("minutes"))).alias("minutes"),
            F.max(F.when(F.col("counts"), F.col("most"))).alias("most"),
        )
    )
    return users.groupBy("month_end", "plan").agg(
        F.count("*").alias("holders"),
        F.count_if(F.col("most") > 0).alias("viewers"),
        (F.coalesce(F.sum("minutes"), F.lit(0.0)) / 60).alias("hours"),
    )


def partner_viewing_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Holders, viewers and hours of each partner plan from January to July 2021."""
    t = Tables(spark, base)
    return partner_viewing(t.capability_grants, t.viewing_days)
