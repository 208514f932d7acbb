"""Publishing changed tables as a snapshot.

A change never overwrites its inputs.  The new tables are written as Parquet
into a fresh folder, and a ``_published`` marker listing them is written
last: a reader that finds the marker sees every table of the change, and a
job that died midway leaves a folder without one, which readers ignore.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import scratch_path
from bazaar.sources.tables import SCHEMAS, StoreTables, conform

MARKER = "_published"


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame],
                   target: str | None = None, name: str = "snapshot") -> str:
    """Write every table, then the marker; return the snapshot folder."""
    target = target or scratch_path(spark, name)
    for tname, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(target, f"{tname}.parquet"))
    spark.createDataFrame([(n,) for n in tables], "table_name string").coalesce(1).write.mode(
        "errorifexists").json(os.path.join(target, MARKER))
    return target


def is_published(spark: SparkSession, target: str) -> bool:
    try:
        spark.read.schema("table_name string").json(os.path.join(target, MARKER)).limit(1).collect()
        return True
    except Exception:
        return False


def read_snapshot_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One table of a published snapshot, typed when it is a store table."""
    if not is_published(spark, target):
        raise FileNotFoundError(f"{target} holds no published snapshot")
    df = spark.read.parquet(os.path.join(target, f"{name}.parquet"))
    return conform(df, SCHEMAS[name]) if name in SCHEMAS else df


def snapshot_tables(spark: SparkSession, target: str, base: StoreTables) -> StoreTables:
    """The base tables with those of the snapshot swapped in."""
    names = [r.table_name for r in spark.read.json(os.path.join(target, MARKER)).collect()]
    swapped = {n: read_snapshot_table(spark, target, n) for n in names if n in SCHEMAS}
    return base.replace(**swapped)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Folders directly under ``root`` whose names start with ``prefix``, on any
    file system Hadoop can reach (local, HDFS, object stores)."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    names = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            names.append(os.path.join(root, name))
    return sorted(names)


def has_marker(spark: SparkSession, target: str) -> bool:
    fs, jpath = _fs(spark, os.path.join(target, MARKER))
    return bool(fs.exists(jpath))
