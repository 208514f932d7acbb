"""Token-id files: encoded texts in losslessly compressed, checksummed blocks.

A file set is a Parquet table, so that Spark commits the files whole and any
store will do.  Each row is a segment: some whole documents in order of their
key, with the ids of all of them coded in blocks.  Blocks start afresh and have
checksums, so a damaged one is found and the others can still be read.

Columns: part and segment (the order), keys and lengths (the documents and
their ids), ids (their sum), blocks and checksums.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.range_coder import decode_blocks, encode_blocks
from bazaar.llm.word_ids import TextEncoder
from bazaar.session import scratch_path

BLOCK = 1 << 20  # ids coded on their own
SEGMENT = 3_000_000  # ids from which on a segment is closed
END = 1  # id that ends every document


_encoders: dict[str, TextEncoder] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts to ``path``, in ascending order of a 64-bit key.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    read.  A null or empty text has only the end id; null keys come first; rows
    that repeat are written each.
    """
    kinds = {
        "part": ("int", pa.int32()), "segment": ("int", pa.int32()), "keys": ("array<long>", pa.list_(pa.int64())),
        "lengths": ("array<long>", pa.list_(pa.int64())), "ids": ("long", pa.int64()),
        "blocks": ("array<binary>", pa.list_(pa.binary())), "checksums": ("array<long>", pa.list_(pa.int64())),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(tokenizer, None) or TextEncoder(tokenizer)
        _encoders[tokenizer] = encoder
        part, segment = TaskContext.get().partitionId(), 0
        keys, lengths, parts, total = [], [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            blocks = encode_blocks(ids, BLOCK)
            row = [part, segment, keys, np.concatenate(lengths).tolist(), len(ids), blocks, [zlib.crc32(b) for b in blocks]]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k[1]) for v, k in zip(row, kinds.values(), strict=True)], names=[*kinds])

        for batch in batches:
            own, at = batch.column(0).to_pylist(), 0
            for ids, counts in encoder.encode(batch.column(1), END):
                keys += own[at: at + len(counts)]
                at += len(counts)
                parts.append(ids)
                lengths.append(counts)
                total += len(ids)
                if total >= SEGMENT:
                    yield close()
                    segment, keys, lengths, parts, total = segment + 1, [], [], [], 0
        if keys:
            yield close()

    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in kinds.items())
    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: key, start (ids before it), n_tokens and ids_crc32.

    ids_crc32 is over the ids as little-endian unsigned 32-bit numbers.  A block
    that does not fit its checksum fails the read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]  # one segment in memory at a time
                if [zlib.crc32(b) for b in row["blocks"]] != row["checksums"]:
                    raise ValueError(f"damaged block in segment {row['segment']} of part {row['part']}")
                ids = decode_blocks(row["blocks"], row["ids"], BLOCK).astype("<u4")
                counts = np.array(row["lengths"], np.int64)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[e - n: e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                columns = [
                    pa.array([row["part"]] * len(counts), pa.int32()), pa.array([row["segment"]] * len(counts), pa.int32()),
                    pa.array(row["keys"], pa.int64()), pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    columns, names=["part", "segment", "key", "inside", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    earlier = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "segment", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first"))
    found = files.mapInArrow(run, "part int, segment int, key long, inside long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "segment"]).select(
        "key", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def through_files(docs: DataFrame) -> DataFrame:
    """Write documents as token files in the shared folder and read them back."""
    path = scratch_path(docs.sparkSession, "token-ids")
    write_token_files(docs, path, tokenizer_file())
    return read_token_files(docs.sparkSession, path).withColumnRenamed("key", "doc_id")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's ids, as read from the files."""
    return through_files(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
