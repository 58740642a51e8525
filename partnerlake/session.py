"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock times, ANSI arithmetic, adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # let adaptive execution size shuffle partitions by bytes, not by core count
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "partnerlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset.

    Materialised intermediate tables go below it so that they survive the loss of
    any executor; a machine-local folder would not.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value.rstrip("/") if value else None


def ensure_work_dir(spark: SparkSession) -> str:
    """The shared work folder. A session without one gets a temporary folder if it runs in a
    single process; on a cluster, where other machines can't see such a folder, it is an error."""
    base = work_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="partnerlake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return work_dir(spark)


def new_work_path(spark: SparkSession, purpose: str) -> str | None:
    """A fresh, never reused location below the work folder for one output."""
    base = work_dir(spark)
    if base is None:
        return None
    return f"{base}/partnerlake/{purpose}-{uuid.uuid4().hex}"
