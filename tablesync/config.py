"""Session settings and shared storage locations.

Every job calls :func:`prepare_session` first.  Wall-clock text is parsed and
rendered with the session time zone, so the zone must be UTC for timestamps to keep
their stored wall-clock values.  Adaptive execution lets Spark turn small joins into
broadcast joins at run time, split skewed join partitions (one patient record holds
about a tenth of all appointments) and coalesce tiny shuffle partitions.  Batches of rows for
Python are bounded in bytes, so that long texts don't fill an executor's memory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators rely on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session (it cannot change at run time).  Without
    it, a checkpoint folder already registered on the context is used.  A local
    session with neither gets a fresh private folder registered on its context, so
    tests and single-machine runs work; a cluster session with neither is an
    error, because a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablesync-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
