"""Removing passages that stand in earlier texts, by winnowing over line hashes.

Line breaks move when a text is copied or wrapped anew, so a line here is any run
of LINE words, wherever it starts.  Of the lines in every window of LEAST_WORDS
words the one with the smallest hash is the window's mark, and equal windows have
equal marks.  Neighbouring windows mostly share their mark; together they are a
stretch, and only the stretches' hashes and marks are exchanged, one for about
twenty words.

A stretch that stands in an earlier place as a whole is repeated.  At the ends of
a repeated passage the stretches differ, but their marks are still found twice.
There the match is extended word by word: each window of one such stretch of every
kind is compared with those of the others.  So every repeated window is found, and
none that is not repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.llm.frames import cut_by, without
from bazaar.llm.words import BASE, Words, mix, words
from bazaar.session import cut

LEAST_WORDS = 50
LINE = 16


def _run_hashes(found: Words) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of (first words, end words) that hashes the runs between them."""
    n = len(found.hashes)
    up = np.cumprod(np.full(n, BASE, np.uint64))
    down = np.cumprod(np.full(n, pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(found.hashes * up)))
    return lambda first, end: mix((sums[end] - sums[first]) * down[first])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` neighbours; of equal ones the first."""

    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        best = better(best[:-step], best[step:])
        reach += step
    return best


def _stretches(found: Words, least: int) -> tuple[np.ndarray, ...]:
    """(first window, last window, mark's hash, hash of all words) of every stretch."""
    n, line = len(found.hashes), min(LINE, least)
    inside = np.arange(n) + least <= np.repeat(found.offsets[1:], found.counts)
    windows = np.flatnonzero(inside)
    if not len(windows):
        return windows, windows, found.hashes[:0], found.hashes[:0]
    hashes = _run_hashes(found)
    at = np.arange(n - line + 1)
    lines = hashes(at, at + line)
    marks = smallest(lines, least - line + 1)[windows]
    edges = np.flatnonzero(np.diff(marks, prepend=-1))
    first, last = windows[edges], windows[np.append(edges[1:], len(windows)) - 1]
    return first, last, lines[marks[edges]], hashes(first, last + least)


def _with_columns(rows: DataFrame, columns: str) -> StructType:
    """The schema of key and id, followed by ``columns``."""
    return StructType([*rows.select("key", "id").schema.fields, *StructType.fromDDL(columns).fields])


def stretch_table(rows: DataFrame, least: int) -> DataFrame:
    """The stretches of every text of ``rows`` (id, key, text): first window and how many more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(1), lower=False):
                first, last, mark, whole = _stretches(found, least)
                row = found.rows[first]
                at = pa.array(row + found.first_row)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(at), batch.column(2).take(at), pa.array((first - found.offsets[row]).astype(np.int32)),
                    pa.array((last - first).astype(np.int32)), pa.array(mark.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["key", "id", "first", "more", "mark", "whole"])

    return rows.select("key", "text", "id").mapInArrow(run, _with_columns(rows, "first int, more int, mark long, whole long"))


def window_table(rows: DataFrame, least: int) -> DataFrame:
    """Hashes of the windows that ``wanted`` (a first one and how many more, in turn) names in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(1), lower=False):
                hashes, offsets = _run_hashes(found), found.offsets
                for i, start in enumerate(offsets[:-1]):
                    spans = batch.column(3)[found.first_row + i].values.to_numpy().reshape(-1, 2)
                    sizes = spans[:, 1] + 1
                    at = np.arange(sizes.sum()) + np.repeat(spans[:, 0] - np.cumsum(sizes) + sizes, sizes)
                    row = pa.array(np.full(len(at), found.first_row + i))
                    window = hashes(at + start, at + start + least).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), batch.column(2).take(row), pa.array(at.astype(np.int32)), pa.array(window)],
                        names=["key", "id", "first", "window"])

    return rows.select("key", "text", "id", "wanted").mapInArrow(run, _with_columns(rows, "first int, window long"))


def _repeated_spans(rows: DataFrame, least: int) -> DataFrame:
    """(id, first word, end word) of runs that stand in an earlier place; they may overlap."""
    stretches = cut(stretch_table(rows, least), "stretches")
    here = F.struct("key", "id", "first")
    # Equal stretches have equal marks and lengths, so that any of them will do.
    kinds = cut(
        stretches.groupBy("whole")
        .agg(F.min(here).alias("head"), F.min("more").alias("more"), F.min("mark").alias("mark"), F.count("*").alias("n")),
        "kinds")
    copies = stretches.select("key", "id", "first", "more", "whole").join(kinds.where("n > 1").select("whole", "head"), "whole")
    copies = copies.where(here > F.col("head"))

    unlike = kinds.groupBy("mark").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (
        kinds.select("mark", "head.id", "head.first", "more").join(unlike, "mark", "left_semi")
        .groupBy("id").agg(F.flatten(F.collect_list(F.array("first", "more"))).alias("wanted"))
    )
    windows = cut(window_table(rows.join(wanted, "id"), least), "windows")
    earliest = windows.groupBy("window").agg(F.min(here).alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    ends = windows.join(earliest, "window").where(here > F.col("head"))
    return copies.select("id", "first", (F.col("first") + F.col("more") + least).alias("end")).unionByName(
        ends.select("id", "first", (F.col("first") + least).alias("end")))


def _joined(spans: np.ndarray) -> np.ndarray:
    """Spans (first, end) in order, with those that touch made one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.column_stack((spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]))


def _without(data: bytes, starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> bytes:
    """``data`` less the words of ``spans``, each with one separator beside it."""
    kept, at = [], 0
    for first, end in spans.tolist():
        low, high = int(starts[first]), int(ends[end - 1])
        before, after = data[max(low - 1, at): low], data[high: high + 1]
        if not after or (after == b"\n" and before not in (b"", b"\n")):
            low -= len(before)
        else:
            high += 1
        kept.append(data[at: low])
        at = high
    return b"".join([*kept, data[at:]])


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of the texts; without any a text stays as it is."""
    for batch in batches:
        texts, lists = [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            if not spans.is_valid:
                texts.append(text.as_py())
                lists.append([])
                continue
            joined = _joined(spans.values.to_numpy().reshape(-1, 2))
            (found,) = words(pa.array([text.as_py()], pa.large_string()), lower=False)
            texts.append(_without(found.data.tobytes(), found.starts, found.ends, joined).decode())
            lists.append(joined.ravel().tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(lists, pa.list_(pa.int64()))],
            names=["others", "text", "removed_spans"])


def remove_repeated_runs(docs: DataFrame, key: str, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and removed_spans added.

    A word goes if it is in a run of ``least`` words that also stands in a text of
    a smaller ``key`` (null first), or starts earlier in the same text; line breaks
    and other blanks between words make no difference, upper and lower case do.
    With a passage goes one blank beside it.  Of rows with equal keys one counts as
    the earlier, so that of repeated rows one keeps its text.  removed_spans has
    the numbers (from 0) of the first word that went and of the next that did not,
    for each passage in turn.  A null or shorter text stays as it is, an empty
    table gives an empty one, and a column removed_spans of ``docs`` is replaced.
    """
    docs = without(docs, ["removed_spans"])
    others = [c for c in docs.columns if c != text]
    rows = cut_by(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"), F.col(f"`{key}`").alias("key"),
        F.col(f"`{text}`").alias("text"), F.monotonically_increasing_id().alias("id")), "id", "rows")
    gone = _repeated_spans(rows.select("id", "key", "text"), least)
    gone = gone.groupBy("id").agg(F.flatten(F.collect_list(F.array("first", "end"))).cast("array<bigint>").alias("spans"))
    found = rows.join(gone, "id", "left").select("others", "text", "spans")
    schema = found.select("others", "text", F.col("spans").alias("removed_spans")).schema
    found = found.mapInArrow(_cut_texts, schema)
    columns = [F.col("text").alias(c) if c == text else F.col(f"others.`{c}`") for c in docs.columns]
    return found.select(*columns, "removed_spans")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the passages of 50 words or more that stand in earlier ones."""
    return remove_repeated_runs(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), "doc_id")
