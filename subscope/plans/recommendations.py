"""Series to offer each viewer next, learned from what all viewers have watched."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.functions.dates import as_date
from subscope.operators.ranking import rank_within
from subscope.plans.audience import shared_viewers
from subscope.session import store
from subscope.sources.tables import Tables

#: Scores are whole numbers, so that sums don't depend on the order of the rows.
UNIT = 1_000_000
#: Score by which a watched series rules itself out; no sum of shares makes up for it.
WATCHED = -(1 << 60)
#: Viewers that one task scores at a time, about.
VIEWERS = 8192
#: Scores between two series that one task holds.
CELLS = 8_000_000


def best_offers(
    viewers: DataFrame, speaks_for: DataFrame, n_series: int, offers: int, some: int = VIEWERS, cells: int = CELLS
) -> DataFrame:
    """The ``offers`` best places for each row of ``viewers(user_id, watched)``.

    ``watched`` lists series by number, from 1 to ``n_series``.  ``speaks_for(series,
    place, score)`` says what a watched series adds to the score of the series at a
    place; sums below 0 are no offers, and equal sums go by place.  Every place is in
    it at least once.  Returns ``(user_id, place, score)``.

    Groups of viewers meet groups of places, each pair in a task of its own.  So a task
    holds a bounded part of both tables, and only its best places leave it, never a row
    for each viewer and series.
    """
    width = max(1, cells // max(1, n_series))
    place_groups = max(1, -(-n_series // width))
    viewer_groups = max(1, -(-viewers.count() // some))

    def numbers(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def score(watching: pd.DataFrame, adding: pd.DataFrame) -> pd.DataFrame:
        if watching.empty:
            return pd.DataFrame(columns=["user_id", "place", "score"])
        first = int(adding["places"].iloc[0]) * width + 1 if len(adding) else 1
        held = np.zeros((n_series + 1, min(width, n_series + 1 - first)), np.int64)
        for series, place, added in zip(adding["series"], adding["place"], adding["score"]):
            held[series, place - first] = added
        found = []
        for watched in watching["watched"]:
            sums = held[np.asarray(watched, np.int64)].sum(axis=0)
            least = np.partition(sums, -offers)[-offers] if len(sums) > offers else 0
            good = np.flatnonzero(sums >= max(least, 0))
            good = good[np.argsort(-sums[good], kind="stable")][:offers]
            found.append((good + first, sums[good]))
        places, sums = zip(*found)
        users = watching["user_id"].repeat([len(own) for own in places]).to_numpy()
        return pd.DataFrame({"user_id": users, "place": np.concatenate(places), "score": np.concatenate(sums)})

    packed = (
        speaks_for.groupBy("series", F.floor((F.col("place") - 1) / width).cast("int").alias("places"))
        .agg(F.collect_list(F.struct("place", "score")).alias("added"))
        .select("series", "places", "added.place", "added.score", numbers(viewer_groups).alias("viewers"))
    )
    group = F.pmod(F.xxhash64("user_id"), F.lit(viewer_groups)).cast("int")
    best = (
        viewers.select("user_id", "watched", group.alias("viewers"), numbers(place_groups).alias("places"))
        .groupBy("viewers", "places")
        .cogroup(packed.groupBy("viewers", "places"))
        .applyInPandas(score, "user_id string, place long, score long")
    )
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "place")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= offers)


def next_series(content: DataFrame, as_of: str | dt.date, offers: int = 10) -> DataFrame:
    """The best ``offers`` series that a user has not watched by ``as_of``.

    A watched series speaks for another one by the share of its viewers who watched
    that too; the shares of all watched series are added up.  Equal scores, and users
    whose series lead nowhere new, go by number of viewers.  Rows after ``as_of`` and
    without minutes have no influence."""
    rows = content.where((F.col("date") <= F.lit(as_date(as_of))) & (F.col("total_total_minutes") > 0)).select(
        "user_id", F.nullif("series_name", F.lit("")).alias("name")
    )
    names = store(rank_within(rows.select("name").where("name is not null").distinct(), [], [F.col("name")], "series"))
    # One row per user with short numbers: a row per user and series takes many times the space.
    viewers = store(
        rows.join(F.broadcast(names), "name", "left")
        .groupBy("user_id")
        .agg(F.collect_set(F.col("series").cast("int")).alias("watched"))
    )
    seen = viewers.select("user_id", F.explode("watched").alias("series"))
    counted = seen.groupBy("series").agg(F.count("*").alias("viewers")).join(names, "series")
    # A series is offered by its place in the order of popularity.
    series = store(rank_within(counted, [], [F.col("viewers").desc(), F.col("name")], "place"))
    shared = shared_viewers(seen)
    both = shared.union(shared.select("b", "a", "shared")).toDF("series", "other", "shared")
    speaks_for = (
        both.join(series.select("series", "viewers"), "series")
        .join(series.select(F.col("series").alias("other"), "place"), "other")
        .select("series", "place", F.floor(F.col("shared") * UNIT / F.col("viewers")).alias("score"))
        .union(series.select("series", "place", F.lit(WATCHED)))
    )
    return (
        best_offers(viewers, speaks_for, series.count(), offers)
        .join(F.broadcast(series.select("place", "name")), "place")
        .select("user_id", "rank", F.col("name").alias("series"))
    )


def series_recommendations(spark: SparkSession, base: str, as_of: str = "2021-05-31") -> DataFrame:
    """Ten series to offer each viewer after ``as_of``."""
    return next_series(Tables(spark, base).content_viewing, as_of)
