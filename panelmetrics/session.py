"""Session helpers: a local session for tests and tools, and the shared
folder where jobs write the tables they build."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(master: str = "local[*]", partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on,
    UTC, UI off).  Cluster deployments build their own session."""
    spark = (
        SparkSession.builder.master(master)
        .appName("panelmetrics")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's shared checkpoint folder, setting ``fallback``
    only when the session names none (local runs and tests)."""
    current = _configured_dir(spark)
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    return current.rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialise tables write below it, so every executor sees the
    same files; a machine-local temporary folder would not survive a lost
    executor on a cluster.  When the session names no checkpoint folder, one
    is set below the session's warehouse folder (shared storage on a cluster,
    a local folder in local mode).
    """
    current = _configured_dir(spark)
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = ensure_checkpoint_dir(spark, f"{warehouse.rstrip('/')}/_checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
