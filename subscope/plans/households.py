"""Households: users linked through the devices they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.operators.components import connected_components
from subscope.session import store
from subscope.sources.tables import Tables


def households(seen: DataFrame) -> DataFrame:
    """Household of every user in ``seen(user_id, ecid)``, with its users and devices.

    Users with a common device belong together, also through a chain of others.  The
    household is named after its smallest user.  Outer white space of a device id does
    not count; a null or blank one links nobody."""
    used = store(
        seen.select("user_id", F.nullif(F.btrim("ecid", F.lit(" \t\n\x0b\f\r")), F.lit("")).alias("ecid")).distinct()
    )
    devices = store(used.where("ecid is not null").groupBy("ecid").agg(F.min("user_id").alias("owner")))
    edges = used.join(devices, "ecid").select(F.col("user_id").alias("a"), F.col("owner").alias("b"))
    linked = store(connected_components(edges))

    def household(user: str) -> Column:
        return F.coalesce("component", user).alias("household_id")

    members = store(
        used.select("user_id")
        .distinct()
        .join(linked, F.col("user_id") == F.col("node"), "left")
        .select("user_id", household("user_id"))
    )
    # All users of a device share a household, so its owner stands for them.
    held = (
        devices.join(linked, F.col("owner") == F.col("node"), "left")
        .groupBy(household("owner"))
        .agg(F.count("*").alias("devices"))
    )
    sizes = members.groupBy("household_id").agg(F.count("*").alias("users")).join(held, "household_id", "left")
    return members.join(sizes, "household_id").select(
        "user_id", "household_id", "users", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices")
    )


def device_households(spark: SparkSession, base: str) -> DataFrame:
    """Households over the devices of all usage, so that an experiment can assign whole
    households instead of dropping shared devices."""
    t = Tables(spark, base)
    return households(t.viewing_days.select("user_id", "ecid").union(t.content_viewing.select("user_id", "ecid")))
