"""Exact medians and means per group without holding a group in one task.

``percentile``/``median`` aggregates keep every distinct value of a group in
one hash map in the final task.  For a handful of large groups (test arms,
segments) that is one task per group holding all of its values.

Here equal values are first reduced to one row with their count, which also
folds the common ones (zero minutes, whole-year ages).  These rows are
range-partitioned on (group, value), so a large group spans many tasks; counts
per (group, partition) tell which partition holds the middle, and only that one
is read again to find it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.session import checkpoint_root


def exact_median(
    df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median"
) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values
    for an even count; nulls ignored).  Returns ``group_cols + [out_col]`` for
    groups with at least one non-null value."""
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_value"))
    parts, tally = _spread_counts(values.where("_value is not null"), group_cols)
    return _middle(parts, tally, group_cols).withColumnRenamed("_median", out_col)


def median_and_mean(
    df: DataFrame, group_cols: list[str], metrics: dict[str, str], means: bool = True
) -> DataFrame:
    """Exact median (and mean) per group for several value columns at once.

    ``metrics`` maps a value column to the stem of its outputs
    (``median_<stem>``, ``mean_<stem>``).  The columns are unpivoted, so one
    pass serves all of them.  A group whose values are all null keeps its row,
    with null results."""
    cols = list(metrics)
    keys = [*group_cols, "_metric"]
    wide = df.select(*group_cols, *[F.col(c).cast("double").alias(c) for c in cols])
    parts, tally = _spread_counts(wide.unpivot(group_cols, cols, "_metric", "_value"), keys)
    mean = F.try_divide(F.sum("_sum"), F.sum("_rows")).alias("_mean")
    found = join_groups(tally.groupBy(*keys).agg(mean), _middle(parts, tally, keys), keys, "left")

    def column(source: str, name: str) -> list:
        return [
            F.max(F.when(F.col("_metric") == c, F.col(source))).alias(f"{name}_{metrics[c]}")
            for c in cols
        ]

    outputs = column("_median", "median") + (column("_mean", "mean") if means else [])
    return found.groupBy(*group_cols).agg(*outputs)


def _spread_counts(values: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Count equal values, ordered over partitions.

    Returns the counts ``(keys, _value, _count, _part)`` and a table of one row
    per (keys, partition) with its rows, their sum, the rows of the group in
    earlier partitions and the group's size.  The counts are stored with a
    reliable checkpoint, so a lost executor cannot deal them anew."""
    spark = values.sparkSession
    checkpoint_root(spark)
    order = [F.col(c).asc_nulls_first() for c in [*keys, "_value"]]
    parts = (
        values.groupBy(*keys, "_value")
        .agg(F.count("_value").alias("_count"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    group = Window.partitionBy(*keys)
    tally = (
        parts.groupBy(*keys, "_part")
        .agg(F.sum("_count").alias("_rows"), F.sum(F.col("_value") * F.col("_count")).alias("_sum"))
        .withColumn("_before", F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows"))
        .withColumn("_size", F.sum("_rows").over(group))
    )
    return parts, tally


def _middle(parts: DataFrame, tally: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys, _median)`` of the groups that hold a value."""
    lower, upper = F.expr("(_size + 1) div 2"), F.expr("_size div 2 + 1")
    holding = tally.where(
        (F.col("_before") < upper) & (F.col("_before") + F.col("_rows") >= lower) & (F.col("_rows") > 0)
    ).select(*keys, "_part", "_before", "_size")
    near = join_groups(parts, holding, [*keys, "_part"], "inner")
    running = F.sum("_count").over(Window.partitionBy(*keys, "_part").orderBy("_value"))
    near = near.withColumn("_last", F.col("_before") + running)

    def value_at(rank):
        held = rank.between(F.col("_last") - F.col("_count") + 1, F.col("_last"))
        return F.max(F.when(held, F.col("_value")))

    return near.groupBy(*keys).agg(((value_at(lower) + value_at(upper)) / 2).alias("_median"))


def join_groups(left: DataFrame, right: DataFrame, group_cols: list[str], how: str) -> DataFrame:
    """Join two per-group tables on their (possibly null) group keys."""
    right = right.withColumnsRenamed({g: f"_right_{g}" for g in group_cols})
    cond = reduce(
        lambda a, b: a & b, [left[g].eqNullSafe(right[f"_right_{g}"]) for g in group_cols]
    )
    return left.join(right, cond, how).drop(*[f"_right_{g}" for g in group_cols])
