"""Load landed survey files into a typed table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from subscope.sources.records import read_records
from subscope.sources.tables import VIEWER_PROFILES


def load_survey_files(spark: SparkSession, path: str, table: str, quarantine: str, sep: str = ",") -> None:
    """Write the records of the survey files under ``path`` to ``table``, repeated ones
    too, and the text of broken records to ``quarantine``.  Both are replaced."""
    rows, broken = read_records(spark, path, VIEWER_PROFILES, sep)
    rows.write.mode("overwrite").parquet(table)
    broken.write.mode("overwrite").parquet(quarantine)
