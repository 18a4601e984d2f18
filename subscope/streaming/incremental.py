"""Building blocks for exactly-once incremental jobs on Structured Streaming.

Jobs read their input with ``readStream`` (each file once per checkpoint) and
handle every micro-batch in ``foreachBatch``.  Outputs are written to
``<table>/batch_id=<n>`` with overwrite, so a micro-batch that is replayed
after a failure replaces its own earlier output instead of appending twice.
Readers of such a table see every batch; helpers below exclude the batch being
written so a replay never dedupes against its own previous attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_batches(
    spark: SparkSession, path: str, before: int | None = None
) -> DataFrame | None:
    """All batches written to ``path`` (optionally only those before a batch
    id); ``None`` when nothing was written yet."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def write_batch(df: DataFrame, path: str, batch_id: int, sort_by: str | None = None) -> None:
    """Write (or replace) the output of one micro-batch; with ``sort_by`` the
    rows of each file are sorted on that column, so Parquet row-group
    statistics let later range filters on it skip most of the file."""
    if sort_by is not None:
        df = df.sortWithinPartitions(sort_by)
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def rows_with_keys(stored: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows of ``stored`` whose integer ``col`` is one of the values in the
    small table ``keys``.

    The smallest and largest key (two numbers) become a literal range filter
    that reaches the Parquet scan, so batch files written sorted on ``col``
    skip the row groups outside it; the semi-join then keeps exactly the
    listed keys."""
    bounds = keys.agg(F.min(col), F.max(col)).first()
    if bounds[0] is None:
        return stored.where(F.lit(False))
    return stored.where(F.col(col).between(int(bounds[0]), int(bounds[1]))).join(
        keys.select(col).distinct(), col, "left_semi"
    )


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch per key (for update-style outputs)."""
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> int:
    """Process everything available now, one micro-batch at a time, and return
    how many micro-batches ran."""
    ran: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id)
        ran.append(batch_id)

    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return len(ran)
