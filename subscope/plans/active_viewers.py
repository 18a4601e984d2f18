"""Active viewers of any period from small stored daily summaries.

A summary is a HyperLogLog sketch of one day's viewers of a brand.  Sketches of several
days, brands or loads unite without reading the viewing rows again, and a viewer who is
in more than one of them counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.operators.sinks import merge_into_partitions
from subscope.session import scratch_path
from subscope.sources.tables import Tables

TOTAL = "TOTAL"
#: A sketch has 2 ** PRECISION registers and a standard error of about 0.8 %.
PRECISION = 14
#: Lengths in days of the periods counted.
PERIODS = (1, 7, 28)


def daily_summaries(content: DataFrame) -> DataFrame:
    """``(date, brand, viewers)`` with a sketch of the users who watched; a brand whose
    rows of a day hold no viewing has an empty one."""
    watching = F.when(F.col("total_total_minutes") > 0, F.col("user_id"))
    return content.groupBy("date", F.col("app_brand").alias("brand")).agg(
        F.hll_sketch_agg(watching, PRECISION).alias("viewers")
    )


def add_to_summaries(spark: SparkSession, content: DataFrame, table: str) -> None:
    """Unite the viewers of ``content`` with the summaries stored at ``table``.

    Late rows of a day join its summary, and rows that were added before change nothing."""

    def united(rows: DataFrame) -> DataFrame:
        merged = rows.groupBy("date", "brand").agg(F.hll_union_agg("viewers").alias("viewers"))
        return merged.select(*rows.columns)

    merge_into_partitions(spark, table, daily_summaries(content), "date", united)


def rolling_viewers(summaries: DataFrame) -> DataFrame:
    """Active viewers of every day and the periods that end with it, per brand and in
    total, from stored summaries alone."""
    total = summaries.groupBy("date").agg(F.hll_union_agg("viewers").alias("viewers"))
    rows = summaries.select("date", "brand", "viewers").unionByName(total.withColumn("brand", F.lit(TOTAL)))
    span = summaries.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    brands = rows.select("brand").distinct()
    # A summary counts for the days on which one of the periods still holds it.
    age = F.explode(F.sequence(F.lit(0), F.lit(max(PERIODS) - 1))).alias("age")
    counted = (
        rows.select("*", age)
        .groupBy(F.date_add("date", F.col("age")).alias("date"), "brand")
        .agg(
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(F.col("age") < length, F.col("viewers")))
                ).alias(f"active_{length}")
                for length in PERIODS
            )
        )
    )
    names = [f"active_{length}" for length in PERIODS]
    calendar = days.withColumn("brands", F.lit(sorted(r.brand for r in brands.collect())))
    return (
        calendar.select("date", F.explode("brands").alias("brand"))
        .join(counted, ["date", "brand"], "left")
        .fillna(0, names)
        .select("date", "brand", *names)
    )


def active_viewers_rolling(spark: SparkSession, base: str) -> DataFrame:
    """Daily, weekly and monthly active viewers per brand for every day."""
    table = scratch_path(spark, "viewer-summaries")
    add_to_summaries(spark, Tables(spark, base).content_viewing, table)
    return rolling_viewers(spark.read.parquet(table))
