"""Partner capability grants: current table, merged entitlement spans and the
daily lifecycle flags derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.plans.subscriptions import load_date
from subscope.session import checkpoint_root
from subscope.sources.tables import Tables



def _far_future() -> Column:
    """Stands for an open end: later than every real time."""
    return F.lit("9999-12-31 00:00:00").cast("timestamp")


def _grant_order() -> list[Column]:
    """Order of a user's grants in the span scan; grant id and end break ties."""
    return [F.col("active_from").asc_nulls_first(), F.col("user_capability_id"), F.col("_end")]

GRANT_COLUMNS = [
    "user_id",
    "realm",
    "capability_definition_id",
    "active_from",
    "active_to",
    "created_timestamp",
]


def merge_grants(current: DataFrame | None, load: DataFrame) -> DataFrame:
    """Upsert one or more loads into the current grants table.

    ``load`` holds raw grant rows with batch columns; ``current`` the table
    produced by an earlier merge (or ``None``).  Values come from the latest
    load carrying a grant; ``load_date`` keeps the first one.  Merging the
    same load again changes nothing."""
    rows = load.select(
        "user_capability_id",
        "user_id",
        F.lower(F.trim("realm")).alias("realm"),
        "capability_definition_id",
        "active_from",
        "active_to",
        "created_timestamp",
        load_date().alias("load_date"),
    )
    if current is not None:
        rows = rows.unionByName(current.drop("valid"))
    merged = rows.groupBy("user_capability_id").agg(
        F.max_by(F.struct(*GRANT_COLUMNS), F.col("load_date")).alias("_g"),
        F.min("load_date").alias("load_date"),
    )
    return merged.select(
        "user_capability_id",
        *[F.col(f"_g.{c}").alias(c) for c in GRANT_COLUMNS],
        "load_date",
        (F.col("_g.active_to").isNull() | (F.col("_g.active_to") >= F.col("_g.active_from"))).alias(
            "valid"
        ),
    )


def capability_grants_current(spark: SparkSession, base: str) -> DataFrame:
    """The current grants table after merging every load."""
    return merge_grants(None, Tables(spark, base).capability_grants)


def merge_intervals(grants: DataFrame) -> DataFrame:
    """Per user, maximal spans of overlapping or touching grant intervals.

    Classic gaps-and-islands: order each user's grants by start, carry the
    running maximum end of the earlier grants (open = later than any time);
    a grant starting after that maximum opens a new span.

    :func:`_spans_by_prefix_scan` spreads a large user's grants over many tasks."""
    g = (
        grants.where(F.col("active_to").isNull() | (F.col("active_to") >= F.col("active_from")))
        .select("user_id", "user_capability_id", "active_from", "active_to")
        .distinct()
        .withColumn("_end", F.coalesce("active_to", _far_future()))
    )
    return _spans_by_prefix_scan(g).groupBy("user_id", "_span").agg(
        F.min("active_from").alias("span_start"),
        F.when(F.count(F.lit(1)) == F.count("active_to"), F.max("active_to")).alias("span_end"),
        F.countDistinct("user_capability_id").alias("grants"),
    ).drop("_span")


def _spans_by_prefix_scan(g: DataFrame) -> DataFrame:
    """Span numbers of grants (``_span``) without sorting a user in one task.

    1. range-partition and sort on (user, start, grant id, end), so a user with
       very many grants spans several partitions; store with a reliable
       checkpoint so the partition numbers cannot change on recomputation;
    2. inside each (partition, user): running maximum end before each row;
    3. a table of one row per (partition, user) gives the carried-in maximum
       end of the user's earlier partitions;
    4. with that carry a row's new-span flag is final; per (partition, user)
       counts of flags give the span-number offset of each partition."""
    spark = g.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("user_id").asc_nulls_first(), *_grant_order()]
    parts = (
        g.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_pid", "user_id").orderBy(*_grant_order())
    rows = parts.withColumn(
        "_lmax", F.max("_end").over(local.rowsBetween(Window.unboundedPreceding, -1))
    )
    per_part = Window.partitionBy("user_id").orderBy("_pid")
    carry = (
        parts.groupBy("_pid", "user_id")
        .agg(F.max("_end").alias("_pmax"))
        .withColumn("_carry", F.max("_pmax").over(per_part.rowsBetween(Window.unboundedPreceding, -1)))
        .select("_pid", "user_id", "_carry")
    )
    prev_end = F.greatest("_carry", "_lmax")
    flagged = _join_part(rows, carry, "_carry").withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("active_from") > prev_end), 1).otherwise(0)
    )
    offsets = (
        flagged.groupBy("_pid", "user_id")
        .agg(F.sum("_new").alias("_cnt"))
        .withColumn(
            "_off",
            F.coalesce(F.sum("_cnt").over(per_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select("_pid", "user_id", "_off")
    )
    return _join_part(flagged, offsets, "_off").withColumn(
        "_span", F.col("_off") + F.sum("_new").over(local.rowsBetween(Window.unboundedPreceding, 0))
    )


def _join_part(rows: DataFrame, per_part: DataFrame, value: str) -> DataFrame:
    """Attach ``value`` of the one-row-per-(partition, user) table to rows,
    matching a null user id like any other (renamed keys keep the two sides
    of this self-derived join apart)."""
    small = per_part.select(
        F.col("_pid").alias("_p_pid"), F.col("user_id").alias("_p_user"), value
    )
    on = (F.col("_pid") == F.col("_p_pid")) & F.col("user_id").eqNullSafe(F.col("_p_user"))
    return rows.join(small, on).drop("_p_pid", "_p_user")


def capability_intervals_merged(spark: SparkSession, base: str) -> DataFrame:
    """Maximal continuous entitlement spans per user."""
    return merge_intervals(Tables(spark, base).capability_grants)


def upsert_grants_load(spark: SparkSession, table_path: str, load: DataFrame) -> int:
    """Upsert one daily load of grants into the current table kept at
    ``table_path`` as numbered snapshots; returns the snapshot written."""
    from subscope.operators.sinks import VersionedTable

    return VersionedTable(spark, table_path).upsert(lambda current: merge_grants(current, load))


def read_grants_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    from subscope.operators.sinks import VersionedTable

    return VersionedTable(spark, table_path).read()
