"""Risk that an active subscriber leaves within 30 days.

The model is a logistic regression over a few grouped facts about a subscriber, known
on a given day: whether all subscriptions are cancelled, how long the oldest one has
run, its billing period and recent viewing.  It learns from earlier days, for which
the following 30 days are already known.

As every fact has a handful of levels, the past is first counted: one row per
combination of levels, however many subscribers there are.  The weights are fitted to
these counts, so they do not depend on the order or number of tasks.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions.dates import as_date
from subscope.sources.tables import Tables

#: Days ahead that a score looks, and days of viewing that it looks back on.
HORIZON, LOOK_BACK = 30, 28
#: Past days to learn from, one horizon apart.
PAST_DAYS = 4
#: Upper bounds of the levels of a subscription's age in days, and of viewing days.
AGES = (15, 30, 45, 60, 90, 120, 180)
VIEWING = (1, 4, 10)
#: Number of levels of each fact.
LEVELS = {"cancelling": 2, "age": len(AGES) + 1, "billing": 3, "viewing": len(VIEWING) + 1}
#: Strength of the pull of all weights towards 0.
RIDGE = 1.0


def level(value: Column, bounds: tuple[int, ...]) -> Column:
    """Number of ``bounds`` that ``value`` reaches."""
    return sum(((value >= bound).cast("int") for bound in bounds), F.lit(0))


def known_on(subs: DataFrame, viewing: DataFrame, days: list[dt.date]) -> DataFrame:
    """``(user_id, day)`` and the level of each fact, for everybody active on ``days``.

    Only rows dated up to that day are used.  Repeated rows change nothing, as all
    facts are extremes or distinct days.
    """
    product_name = F.lower(F.trim("subs_product"))
    billing = F.when(product_name.startswith("annual"), 2).when(product_name.startswith("monthly"), 1)
    active = (
        subs.where(F.col("report_date").isin(days) & (F.col("closing_active_ind") == 1))
        .groupBy("user_id", F.col("report_date").alias("day"))
        .agg(
            F.min(F.coalesce("cancelled_subs_ind", F.lit(0))).alias("cancelling"),
            F.max(F.datediff("report_date", "subs_start_timestamp")).alias("days_held"),
            F.max(F.coalesce(billing, F.lit(0))).alias("billing"),
        )
    )
    within = F.array(*(F.lit(day) for day in days))
    recent = F.filter(within, lambda day: F.datediff(day, F.col("date")).between(0, LOOK_BACK - 1))
    watched = (
        viewing.where(F.col("date").between(min(days) - dt.timedelta(LOOK_BACK), max(days)))
        .where("content_minutes > 0")
        .select("user_id", "date", F.explode(recent).alias("day"))
        .groupBy("user_id", "day")
        .agg(F.count_distinct("date").alias("viewing_days"))
    )
    return active.join(watched, ["user_id", "day"], "left").select(
        "user_id",
        "day",
        "cancelling",
        level(F.coalesce("days_held", F.lit(0)), AGES).alias("age"),
        "billing",
        level(F.coalesce("viewing_days", F.lit(0)), VIEWING).alias("viewing"),
    )


def with_outcome(known: DataFrame, subs: DataFrame) -> DataFrame:
    """Add ``left``: 1 if the user is not active ``HORIZON`` days later."""
    later = (
        subs.where("closing_active_ind = 1")
        .select("user_id", F.date_sub("report_date", HORIZON).alias("day"), F.lit(0).alias("left"))
        .distinct()
    )
    return known.join(later, ["user_id", "day"], "left").fillna(1, ["left"])


def one_hot(levels: np.ndarray) -> np.ndarray:
    """A constant and one column per level of every fact."""
    columns = [np.ones((len(levels), 1))]
    columns += [np.eye(size)[levels[:, i]] for i, size in enumerate(LEVELS.values())]
    return np.concatenate(columns, axis=1)


def fit(levels: np.ndarray, users: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Weights of the ridge logistic regression for counted outcomes, by Newton steps.

    Without any outcomes all weights are 0, which is a risk of one half."""
    facts = one_hot(levels)
    weights = np.zeros(facts.shape[1])
    for _ in range(50):
        risk = 1 / (1 + np.exp(-facts @ weights))
        slope = facts.T @ (left - users * risk) - RIDGE * weights
        curve = (facts.T * (users * risk * (1 - risk))) @ facts + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def churn_risk(subs: DataFrame, viewing: DataFrame, as_of: str | dt.date) -> DataFrame:
    """``(user_id, churn_risk)`` for every user active on ``as_of``.

    ``churn_risk`` is the estimated probability that the user has no active
    subscription 30 days later.  Rows dated after ``as_of`` have no influence."""
    today = as_date(as_of)
    subs, viewing = subs.where(F.col("report_date") <= today), viewing.where(F.col("date") <= today)
    past = [today - dt.timedelta(HORIZON * k) for k in range(1, PAST_DAYS + 1)]
    ended = subs.where(F.col("report_date").isin([day + dt.timedelta(HORIZON) for day in past]))
    counted = (
        with_outcome(known_on(subs, viewing, past), ended)
        .groupBy(*LEVELS)
        .agg(F.count("*").alias("users"), F.sum("left").alias("left"))
    )
    # At most one row per combination of levels.
    table = np.array(sorted(map(tuple, counted.collect())), np.int64).reshape(-1, len(LEVELS) + 2)
    weights = fit(table[:, :-2], table[:, -2], table[:, -1])
    every = np.array(list(product(*(range(size) for size in LEVELS.values()))))
    risks = 1 / (1 + np.exp(-one_hot(every) @ weights))
    place = F.lit(0)
    for name, size in LEVELS.items():
        place = place * size + F.col(name)
    risk = F.element_at(F.lit(risks.tolist()), place.cast("int") + 1)
    return known_on(subs, viewing, [today]).select("user_id", risk.alias("churn_risk"))


def churn_risk_scores(spark: SparkSession, base: str, as_of: str = "2021-05-31") -> DataFrame:
    """Every active subscriber's risk of leaving within 30 days."""
    t = Tables(spark, base)
    return churn_risk(t.subscription_days, t.viewing_days, as_of)
