"""Spark session helpers.

Jobs never create their own session on a cluster; they receive one.  The
helpers here build a local session for tests and command-line runs, and
locate the shared folder that holds checkpoints and written snapshots.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session should carry: adaptive execution (coalescing,
# skew-join splitting, runtime broadcast), UTC, and no web UI.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    app: str = "bazaar",
    cores: str = "*",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    checkpoint: str | None = None,
) -> SparkSession:
    """A local session with the base settings and a checkpoint folder.

    Without ``checkpoint`` a fresh private folder is made for the session.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config(
        "spark.checkpoint.dir", checkpoint or tempfile.mkdtemp(prefix="bazaar-ckpt-"))
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making a local one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    it is.  Only a session without one (a local run or a test) gets a fresh
    folder under the system temporary directory.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    local = tempfile.mkdtemp(prefix="bazaar-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder named by the session, or None."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(value)
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder"
        )
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def cut(df, name: str = "cut"):
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, and the result's size
    estimate comes from the written files.  ``checkpoint()`` keeps the old
    plan's estimate instead, and in a loop that joins its own previous
    output those estimates multiply round after round until planning itself
    stalls.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
