"""Match dated rows with the intervals in force on their day.

A join on ``day between start and end`` compares every row of a key with all its
intervals.  Here the intervals are turned into one number per key and month with a bit
for every day in force.  Overlapping and repeated intervals melt into it before
anything is shuffled, and a dated row then needs an ordinary join on key and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def days_in_force(spans: DataFrame, keys: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """``(keys, month_end, days)``: the days of each month on which any interval of the
    key is in force.

    ``spans`` has the keys, start and end (dates, both included; an end of null is
    open).  Only days from ``first`` to ``last`` count."""
    start = F.greatest("start", F.lit(first))
    end = F.least("end", F.lit(last))
    months = F.sequence(F.trunc("start", "month"), F.col("end"), F.expr("interval 1 month"))
    month_end = F.last_day("month")
    day_one = F.when(F.trunc("start", "month") == F.col("month"), F.dayofmonth("start")).otherwise(1)
    day_last = F.when(F.col("end") < month_end, F.dayofmonth("end")).otherwise(F.dayofmonth(month_end))
    return (
        spans.where(F.col("start").isNotNull())
        .select(*keys, start.alias("start"), end.alias("end"))
        .where("start <= end")
        .withColumn("month", F.explode(months))
        .select(*keys, month_end.alias("month_end"), (_up_to(day_last) - _up_to(day_one - 1)).alias("days"))
        .groupBy(*keys, "month_end")
        .agg(F.bit_or("days").alias("days"))
    )


def in_force(days: Column, date: Column) -> Column:
    """Whether the day of ``date`` is among ``days`` of its month."""
    return F.getbit(days, F.dayofmonth(date)) == 1


def _up_to(day: Column) -> Column:
    """A number with the bits 1 to ``day`` set."""
    return F.call_function("shiftleft", F.lit(2).cast("long"), day) - 2
