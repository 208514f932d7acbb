"""Contiguous shards of nearly equal bytes.

The rows' sizes are summed up in order over the whole table, and the sum is cut
at equal targets.  So shards differ by one row's size at most, each is one run
of the order, and no task or driver needs to see all sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.prefix_sums import with_running_totals


def balanced_shards(df: DataFrame, shards: int, size: str, order: list[str]) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``size`` is a column of positive whole numbers.  Shards are runs of
    ``order``; a row goes to the shard in which its first byte lies, so a row
    larger than a target may leave shards empty.  An empty table gives no rows.
    """
    placed = with_running_totals(df, size, order)
    total = df.agg(F.coalesce(F.sum(size), F.lit(1))).first()[0]
    placed = placed.withColumn("shard", F.expr(f"int(least({shards - 1}, before * {shards} div {total}))"))
    first = placed.groupBy("shard").agg(F.min("position").alias("_first"))
    return (
        placed.join(F.broadcast(first), "shard")
        .withColumn("slot", F.col("position") - F.col("_first"))
        .drop("before", "position", "_first")
    )


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with 8 bytes for each text's length.

    The order starts with the text's checksum, so equal texts lie side by side
    and meet in one shard unless a cut falls between them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = balanced_shards(docs, shards, "size", ["text_crc32", "size", "doc_id"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
