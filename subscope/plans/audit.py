"""Whether the main tables are complete before reports read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.sources.tables import read_table

#: Column with the day of a row in each audited table.
DAY_OF = {
    "subscription_days": "report_date",
    "viewing_days": "date",
    "content_viewing": "date",
    "app_events": "dt",
}
#: Days before a day that tell how many rows are usual.
USUAL_DAYS = 28


def audit(rows: DataFrame, day: str) -> DataFrame:
    """Every calendar day of a table with its stored rows, repeats and a status.

    A day is ``missing`` without rows, ``thin`` with fewer than half the usual distinct
    rows, ``repeated`` if more than half of them are stored again, else ``ok``."""
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    counts = distinct.groupBy(F.col(day).cast("date").alias("day")).agg(
        F.sum("copies").alias("stored_rows"), F.count("*").alias("rows")
    )
    days = counts.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    # One row per day, so the window is small however large the table is.
    before = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    repeats = F.col("stored_rows") - F.col("rows")
    return (
        days.join(counts, "day", "left")
        .fillna(0, ["stored_rows", "rows"])
        .withColumn("usual", F.avg("rows").over(before))
        .select(
            "day",
            "stored_rows",
            repeats.alias("repeats"),
            "usual",
            F.when(F.col("stored_rows") == 0, "missing")
            .when(F.col("rows") < F.col("usual") / 2, "thin")
            .when(repeats > F.col("rows") / 2, "repeated")
            .otherwise("ok")
            .alias("status"),
        )
    )


def daily_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a main table is missing, thin or loaded twice."""
    parts = [
        audit(read_table(spark, base, name), day).select(F.lit(name).alias("table_name"), "*")
        for name, day in DAY_OF.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result
