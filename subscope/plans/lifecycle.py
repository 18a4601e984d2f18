"""Daily lifecycle of partner capability grants.

What a grant means for its user, such as a first grant or a return, depends on the
user's whole history, also on grants that have ended.  So each grant is first set
against that history, once, and only then spread over the days of the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.functions.dates import BUSINESS_ZONE, as_date, local_date
from subscope.sources.tables import Tables

WINDOW = ("2021-01-04", "2021-07-31")
#: End of a grant that is still open.
OPEN = "9999-12-31"


def partner_grants(grants: DataFrame) -> DataFrame:
    """Valid partner grants with the business days on which they were created, start
    and end; copies once."""
    days = {"created": "created_timestamp", "start": "active_from", "end": "active_to"}
    return (
        grants.where(F.col("capability_name").startswith("Partner"))
        .where(F.col("active_to").isNull() | (F.col("active_to") >= F.col("active_from")))
        .dropDuplicates(["user_capability_id"])
        .withColumns({day: local_date(F.col(at), BUSINESS_ZONE) for day, at in days.items()})
        .withColumn("end", F.coalesce("end", F.lit(OPEN).cast("date")))
    )


def last_end_by(grants: DataFrame) -> DataFrame:
    """For each end day of a user, the last end among the grants created by then."""
    moments = grants.select(
        "user_id",
        F.explode(
            F.array(
                F.struct(F.col("created").alias("day"), F.col("end").alias("until")),
                F.struct(F.col("end").alias("day"), F.col("end").alias("until")),
            )
        ).alias("at"),
    ).select("user_id", "at.*")
    so_far = Window.partitionBy("user_id").orderBy("day")
    return (
        moments.groupBy("user_id", "day")
        .agg(F.max("until").alias("until"))
        .select("user_id", F.col("day").alias("end"), F.max("until").over(so_far).alias("last_end"))
    )


def with_history(grants: DataFrame) -> DataFrame:
    """Each grant with what the user's other grants say about it."""
    order = Window.partitionBy("user_id").orderBy(
        "created_timestamp", F.col("active_to").asc_nulls_last(), "user_capability_id"
    )
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    months = F.regexp_extract("capability_name", r"^Partner Free (\d+)mo", 1)
    conversion = F.when(F.col("next_name").startswith("Partner Converted"), F.col("next_created"))
    trial_end = F.add_months(F.col("start"), F.col("months"))
    known = grants.withColumns(
        {
            "earlier_end": F.max("end").over(earlier),
            "next_created": F.lead("created").over(order),
            "next_name": F.lead("capability_name").over(order),
            "months": F.when(months != "", months.cast("int")),
        }
    )
    return (
        known.withColumn("conversion", F.when(F.col("months").isNotNull(), conversion))
        .withColumn("eligible_from", F.when(F.col("months").isNotNull(), F.least(trial_end, "conversion")))
        .join(last_end_by(grants), ["user_id", "end"], "left")
    )


#: Flags of a grant on a day.
FLAGS = [
    "new_acquisition",
    "reinstate",
    "overlapping_reinstate",
    "gross_add",
    "terminated",
    "churn",
    "opening_active",
    "closing_active",
    "trial_eligible",
    "trial_converted",
]


def grant_days(grants: DataFrame, window: tuple[str, str] = WINDOW) -> DataFrame:
    """One row per grant and day from its creation to the end of the window, with flags
    that are 0 or 1 and never null."""
    first, last = (F.lit(as_date(day)) for day in window)
    date, created, end = F.col("date"), F.col("created"), F.col("end")
    begin = F.greatest(created, first)
    days = (
        with_history(partner_grants(grants))
        .where(begin <= last)
        .withColumn("date", F.explode(F.sequence(begin, last)))
    )

    def flag(condition: Column) -> Column:
        return F.coalesce(condition.cast("int"), F.lit(0))

    is_new, is_back = F.col("earlier_end").isNull(), F.col("earlier_end") < created
    first_eligible = F.when(F.col("eligible_from").isNotNull(), F.greatest(created, "eligible_from"))
    return days.select(
        "user_capability_id",
        "date",
        "user_id",
        "capability_name",
        "start",
        flag(date == first_eligible).alias("trial_eligible_today"),
        flag((date == created) & is_new).alias("new_acquisition"),
        flag((date == created) & is_back).alias("reinstate"),
        flag((date == created) & (F.col("earlier_end") > created)).alias("overlapping_reinstate"),
        flag((date == created) & (is_new | is_back)).alias("gross_add"),
        flag(date == end).alias("terminated"),
        flag((date == end) & (F.col("last_end") <= end)).alias("churn"),
        flag((created < date) & (date <= end)).alias("opening_active"),
        flag((created <= date) & (date < end)).alias("closing_active"),
        flag(date >= F.col("eligible_from")).alias("trial_eligible"),
        flag((date == end) & (F.col("conversion") == end)).alias("trial_converted"),
    )


def lifecycle(grants: DataFrame, profiles: DataFrame, window: tuple[str, str] = WINDOW) -> DataFrame:
    """:func:`grant_days` for every survey segment of the grant's user."""
    status = F.lower(F.trim("cord_status"))
    segments = profiles.select("user_id", status.alias("segment")).where("segment <> ''").distinct()
    return grant_days(grants, window).join(segments, "user_id", "left").select(
        "user_capability_id", "date", "segment", "user_id", "capability_name", *FLAGS
    )


def capability_lifecycle_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily lifecycle flags of partner capability grants per user."""
    t = Tables(spark, base)
    return lifecycle(t.capability_grants, t.viewer_profiles)
