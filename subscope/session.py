"""Session-level helpers: where durable scratch data goes.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep streaming state need a
folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; the library only reads that setting and never falls
back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Raises a clear error when the cluster did not configure one, instead of
    silently writing to a local disk that other executors cannot see.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and streaming state"
        )
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used where several passes (group measurement, exact statistics, counts)
    read the same derived table: without it every pass would rescan and
    rejoin the raw tables.  A reliable checkpoint also means a lost executor
    cannot make two passes see different rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
