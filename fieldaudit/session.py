"""Spark session settings for the reports.

On a cluster the session is created by the platform; ``configure`` only fills settings that are
unset. ``local_session`` builds a small local session for development and tests.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Settings for large clusters; applied only where the platform left them unset.
CLUSTER_DEFAULTS = {
    **DEFAULTS,
    # Many initial shuffle partitions, coalesced at runtime to ~256 MB each by adaptive execution.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure(spark: SparkSession, settings: dict | None = None) -> SparkSession:
    """Fill report settings the session does not set yet; never overrides the platform's values."""
    for k, v in (settings or CLUSTER_DEFAULTS).items():
        try:
            spark.conf.get(k)
            continue
        except Exception:
            pass
        try:
            spark.conf.set(k, v)
        except Exception:
            pass
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, for tables that jobs write in between.

    A local session without one gets a temporary folder. On a cluster it must be set, as executors don't share temporary folders.
    """
    folder = checkpoint_dir(spark) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
        folder = tempfile.mkdtemp(prefix="fieldaudit-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def local_session(app: str = "fieldaudit", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for k, v in DEFAULTS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(spark):
        d = tempfile.mkdtemp(prefix="fieldaudit-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return spark
