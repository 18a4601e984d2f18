"""Audiences of series: viewers in common, and how many of them stay subscribed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions.dates import as_date
from subscope.plans.experiment import active_on
from subscope.session import store
from subscope.sources.tables import Tables

#: Series of one user that a task pairs with as many others.
PIECE = 128


def shared_viewers(watched: DataFrame, piece: int = PIECE) -> DataFrame:
    """Count the users that every two series have in common.

    ``watched`` has distinct (user_id, series) rows, series being a number.  Returns
    ``(a, b, shared)`` with a < b for pairs with at least one common user.

    A user's series are cut into pieces, and every two pieces are paired on their own,
    so an account that watched everything is spread over the tasks.  Pairs are counted
    where they are made, before anything is shuffled.
    """
    lists = watched.groupBy("user_id").agg(F.sort_array(F.collect_list("series")).alias("series"))
    starts = F.sequence(F.lit(1), F.size("series"), F.lit(piece))
    pieces = lists.select(
        "user_id", "series", F.explode(starts).alias("first"), starts.alias("starts")
    ).select(
        "user_id",
        F.slice("series", F.col("first"), F.lit(piece)).alias("left"),
        F.explode(
            F.transform(
                F.filter("starts", lambda start: start >= F.col("first")),
                lambda start: F.slice("series", start, F.lit(piece)),
            )
        ).alias("right"),
    )
    spread = pieces.repartition(F.xxhash64("user_id", F.col("left")[0], F.col("right")[0]))
    return (
        spread.select(F.explode("left").alias("a"), "right")
        .select("a", F.explode("right").alias("b"))
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def audience_overlap(content: DataFrame, piece: int = PIECE) -> DataFrame:
    """Common viewers, Jaccard similarity and lift of every two series that share any."""
    seen = store(
        content.where("total_total_minutes > 0 and series_name <> ''")
        .select("user_id", "series_name")
        .distinct()
    )
    viewers = seen.groupBy("series_name").agg(F.count("*").alias("viewers"))
    # Numbers in the order of the names, so that the smaller number has the smaller name.
    series = store(viewers.orderBy("series_name").withColumn("series", F.monotonically_increasing_id()))
    everyone = seen.agg(F.count_distinct("user_id")).scalar()
    shared = shared_viewers(seen.join(series, "series_name").select("user_id", "series"), piece)

    def side(letter: str) -> DataFrame:
        return series.select(
            F.col("series").alias(letter),
            F.col("series_name").alias(f"series_{letter}"),
            F.col("viewers").alias(f"viewers_{letter}"),
        )

    either = F.col("viewers_a") + F.col("viewers_b") - F.col("shared")
    return shared.join(side("a"), "a").join(side("b"), "b").select(
        "series_a",
        "series_b",
        "viewers_a",
        "viewers_b",
        "shared",
        (F.col("shared") / either).alias("jaccard"),
        (F.col("shared").cast("double") * everyone / (F.col("viewers_a").cast("double") * F.col("viewers_b"))).alias("lift"),
    )


def series_audience_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Which series share their audience, over all viewing."""
    return audience_overlap(Tables(spark, base).content_viewing)


def retention_lift(subs: DataFrame, content: DataFrame, month: str | dt.date) -> DataFrame:
    """Retention of each series' viewers of a month over what their activity promises.

    Viewers who are subscribed at the end of ``month`` are retained if they still are a
    month later.  The expected retention is that of all viewers with as many active
    days, averaged over the series' viewers."""
    first = as_date(month).replace(day=1)
    after = (first + dt.timedelta(31)).replace(day=1)
    last, later = after - dt.timedelta(1), (after + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)
    watched = (
        content.where(F.col("date").between(first, last) & (F.col("total_total_minutes") > 0))
        .select("user_id", "date", "series_name")
        .distinct()
    )
    retained = active_on(subs, later).withColumn("retained", F.lit(1))
    users = store(
        watched.groupBy("user_id")
        .agg(F.count_distinct("date").alias("active_days"))
        .join(active_on(subs, last), "user_id")
        .join(retained, "user_id", "left")
        .fillna(0, ["retained"])
    )
    usual = users.groupBy("active_days").agg(F.avg("retained").alias("usual"))
    viewers = watched.where("series_name <> ''").select("user_id", F.col("series_name").alias("series")).distinct()
    return (
        viewers.join(users.join(usual, "active_days"), "user_id")
        .groupBy("series")
        .agg(
            F.count("*").alias("viewers"),
            F.sum("retained").alias("retained"),
            F.avg("retained").alias("retention"),
            F.avg("usual").alias("expected"),
        )
        .withColumn("lift", F.try_divide("retention", "expected"))
    )


def series_retention_lift(spark: SparkSession, base: str, month: str = "2021-05-01") -> DataFrame:
    """Which series keep subscribers, against equally active ones."""
    t = Tables(spark, base)
    return retention_lift(t.subscription_days, t.content_viewing, month)
