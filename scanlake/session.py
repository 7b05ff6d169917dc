"""Spark session defaults and the shared folder for stored intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that every scanlake job relies on: UTC session time (load times are
# UTC instants), adaptive execution for skewed series keys, and exact LIKE/regex
# semantics independent of the platform defaults.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "scanlake") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("SCANLAKE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and checkpoints.

    It is ``spark.checkpoint.dir`` as configured for the cluster.  Jobs never
    fall back to a machine-local folder: a session without the setting is an
    error, so tests set it explicitly.
    """
    path = configured_dir(spark)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for stored tables")
    return path.rstrip("/")


def configured_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder of the session's context, or of its configuration."""
    return spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
