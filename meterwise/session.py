"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Instants are stored as UTC; local calendar days are derived explicitly, so the
# session must render timestamps in UTC for date arithmetic to be exact.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # More rows make more tasks, not larger ones, so sorting a task's rows fits its memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.ansi.enabled": "true",
}

#: Partitions that a shuffle begins with, at least. Up to 200, Spark writes them without sorting in memory.
LEAST_PARTITIONS = 200


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs (UTC session, AQE, skew joins)."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    # Small partitions are joined again, but one that is too large is not split.
    if int(spark.conf.get("spark.sql.shuffle.partitions")) < LEAST_PARTITIONS:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(LEAST_PARTITIONS))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system; it is read from the
    session, and an unset one is an error there. Only a local session gets a private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="meterwise-ckpt-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
