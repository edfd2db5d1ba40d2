"""Session helpers: building a session for batch jobs and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
MIN_COALESCED_PARTITION = "64k"


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    AQE is switched on so shuffle partition counts, join strategies and skewed
    partitions are re-planned from runtime statistics. Coalesced shuffle
    partitions may be as small as ``MIN_COALESCED_PARTITION``: text jobs spend
    their time in per-row CPU work (tokens, bigrams, regular expressions), so a
    few megabytes of messages should still spread over all cores. The session
    time zone is UTC so epoch milliseconds and ``timestamp_ntz`` values read
    the same on every executor.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", MIN_COALESCED_PARTITION)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach
    (HDFS, S3, ...). Only a local-mode session without the setting gets a fresh
    folder of its own, which is then recorded in the session so later calls
    agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
    root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of one parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
