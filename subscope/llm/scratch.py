"""Intermediate tables in the shared checkpoint folder.

Iterative jobs write each intermediate once as Parquet and read it back: the
plan stays short, and a lost executor costs a re-read instead of a recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.session import scratch_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


class Scratch:
    """Tables written by one job; those no longer needed can be dropped."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_path(spark, label)
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return a DataFrame that reads the copy."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        kept.scratch_path = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Remove a table that ``keep`` of this object wrote."""
        path = kept.scratch_path
        if not path.startswith(self.root + "/"):
            raise ValueError("not a table of this job")
        jvm = self.spark._jvm
        where = jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
