"""Subscription history: one row per unchanged stretch instead of one per day.

The stored table is partitioned by month, and its stretches end with the month: a
load rewrites only the months that it has days of.  Reading joins the stretches
across month ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.operators.sinks import merge_into_partitions
from subscope.session import scratch_path
from subscope.sources.tables import Tables

ATTRIBUTES = [
    "user_id",
    "subs_product",
    "subs_payment_provider",
    "subs_paid_ind",
    "cancelled_subs_ind",
    "closing_active_ind",
]


def joined(stretches: DataFrame, *within: str) -> DataFrame:
    """Join stretches of a subscription that follow each other without a gap or a change.

    A subscription has one stretch a day at most, so its window stays small."""
    order = Window.partitionBy("subscription_id", *within).orderBy("valid_from")
    before = F.lag(F.struct("valid_to", F.struct(*ATTRIBUTES).alias("state"))).over(order)
    adjoins = F.date_add(before["valid_to"], 1) == F.col("valid_from")
    follows = adjoins & before["state"].eqNullSafe(F.struct(*ATTRIBUTES))
    return (
        stretches.withColumn("opens", F.when(follows, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(order))
        .groupBy("subscription_id", *within, "run", *ATTRIBUTES)
        .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
        .drop("run")
    )


def merged(stretches: DataFrame) -> DataFrame:
    """Stretches of each month without overlaps, whatever the order they came in.

    A day that is stored twice counts once, with the smallest attributes if they differ."""
    days = (
        stretches.withColumn("day", F.explode(F.sequence("valid_from", "valid_to")))
        .groupBy("subscription_id", "month", "day")
        .agg(F.min(F.struct(*ATTRIBUTES)).alias("state"))
    )
    daily = days.select("subscription_id", "month", F.col("day").alias("valid_from"), F.col("day").alias("valid_to"), "state.*")
    return joined(daily, "month").select(*stretches.columns)


def merge_history_load(spark: SparkSession, path: str, load: DataFrame) -> None:
    """Bring the history at ``path`` up to date with a load of ``subscription_days``.

    The load may hold days before, inside or after the stored stretches; merging it
    twice changes nothing."""
    days = load.select(
        "subscription_id",
        F.col("report_date").alias("valid_from"),
        F.col("report_date").alias("valid_to"),
        *ATTRIBUTES,
        F.trunc("report_date", "MM").alias("month"),
    )
    merge_into_partitions(spark, path, days, "month", merged)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history; ``is_current`` marks stretches that reach its latest day."""
    stored = spark.read.parquet(path)
    latest = stored.agg(F.max("valid_to").alias("latest"))
    return (
        joined(stored.drop("month"))
        .join(F.broadcast(latest))
        .select(
            "subscription_id",
            "valid_from",
            "valid_to",
            *ATTRIBUTES,
            (F.col("valid_to") == F.col("latest")).alias("is_current"),
        )
    )


def subscription_history(spark: SparkSession, base: str) -> DataFrame:
    """History of all stored subscription days, written as a table and read back."""
    path = scratch_path(spark, "subscription-history")
    merge_history_load(spark, path, Tables(spark, base).subscription_days)
    return read_history(spark, path)
