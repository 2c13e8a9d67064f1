"""Session settings the jobs rely on, and the shared folder for materialized intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Adaptive execution re-plans joins from runtime sizes
# (a join side is broadcast only once its measured size is under the threshold),
# splits skewed shuffle partitions of sort-merge joins, and coalesces tiny partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "vitrine", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    The jobs never pick a machine-local folder themselves: a session without the
    setting is an error, so that executors always share what is written.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory; return the shared root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run's staging."""
    return f"{checkpoint_root(spark)}/vitrine-{label}-{uuid.uuid4().hex}"
