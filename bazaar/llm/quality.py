"""Quality of texts: plain counts, and a classifier trained on labelled rows.

The classifier is a logistic regression over hashed words, word pairs and byte
triples, each taken as its share of the text.  Its weights come from a bounded
sample of labelled texts, and a second part of the sample calibrates its output
to a probability, which is held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from bazaar.llm.frames import with_arrow_columns
from bazaar.llm.words import Words, windows, words

BITS = 16
KINDS = 3  # words, word pairs, byte triples
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated runs
THRESHOLD = 0.5

COUNTS = [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
VERDICT = [StructField("base_failed", BooleanType()), StructField("quality", DoubleType()), StructField("kept", BooleanType())]

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


@dataclass
class QualityModel:
    """Weights per kind and dimension, and the calibration of their sum."""

    weights: np.ndarray
    slope: float
    shift: float


def _per_row(found: Words, marks: np.ndarray, row_ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(marks)))
    return np.diff(sums[row_ends])


def text_counts(column: pa.Array) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """(first row, words, byte positions of the rows, rows x 5 counts as in COUNTS)."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    lines = words(column, b"\n", lower=False)
    for found, line in zip(words(column, lower=False), lines, strict=True):
        rows = len(found.counts)
        ends = np.concatenate(([0], np.cumsum(sizes[found.first_row: found.first_row + rows])))
        out = np.zeros((rows, 5), np.int64)
        out[:, 0] = found.counts
        # Code points start at every byte that does not continue one.
        points = np.concatenate(([0], np.cumsum((found.data & 0xC0) != 0x80)))
        out[:, 1] = np.bincount(found.rows, weights=points[found.ends] - points[found.starts], minlength=rows)
        out[:, 2] = _per_row(found, _IS_SYMBOL[found.data], ends)
        worded = np.searchsorted(found.starts, line.ends) > np.searchsorted(found.starts, line.starts)
        order = np.lexsort((line.hashes[worded], line.rows[worded]))
        hashes, owner = line.hashes[worded][order], line.rows[worded][order]
        same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        out[:, 3] = np.bincount(owner[1:][same], minlength=rows)
        runs, owner, at = windows(found, 3, short=False)
        order = np.lexsort((runs, owner))
        same = (runs[order][1:] == runs[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        again = np.zeros(len(runs), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        inside = np.zeros(len(found.hashes), bool)
        for step in range(3):
            inside[at[again] + step] = True
        out[:, 4] = np.bincount(found.rows[inside], minlength=rows)
        yield found.first_row, found, ends, out


def features(found: Words, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per kind: (dimension, row) of every feature in these texts."""
    shift = np.uint64(64 - BITS)
    yield (found.hashes >> shift).astype(np.int64), found.rows
    pairs, rows, _ = windows(found, 2, short=False)
    yield (pairs >> shift).astype(np.int64), rows
    data = found.data.astype(np.uint32)
    last = max(len(data) - 2, 0)
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    code = (data[:last] * np.uint32(65537) + data[1: last + 1] * np.uint32(257) + data[2:]) * np.uint32(2654435761)
    inside = row[:last] == row[2:]
    yield (code >> np.uint32(32 - BITS)).astype(np.int64)[inside], row[:last][inside]


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 150) -> QualityModel:
    """Logistic regression by gradient steps scaled per weight; classes weigh alike."""
    size = KINDS << BITS
    owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    dims, shares = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
    test = np.arange(len(rows)) % 4 == 3
    share = np.where(good, 0.5 / max(good[~test].mean(), 1e-9), 0.5 / max(1 - good[~test].mean(), 1e-9))
    share = np.where(test, 0, share) / len(rows)
    weights, bias, squares, bias_square = np.zeros(size), 0.0, np.full(size, 1e-8), 1e-8
    margin = np.zeros(len(rows))
    for _ in range(rounds):
        error = share * (1 / (1 + np.exp(-margin)) - good)
        slope = np.bincount(dims, weights=shares * error[owner], minlength=size) + 1e-7 * weights
        squares += slope**2
        bias_square += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias -= 0.5 * error.sum() / np.sqrt(bias_square)
        margin = bias + np.bincount(owner, weights=shares * weights[dims], minlength=len(rows))
    # Calibration on rows that the weights have not seen.
    known, truth, a, b = margin[test], good[test], 1.0, 0.0
    for _ in range(500 if len(known) else 0):
        error = 1 / (1 + np.exp(-(a * known + b))) - truth
        spread = max(float((known**2).mean()), 1.0)
        a, b = max(a - 2 * float((error * known).mean()) / spread, 1e-3), b - 2 * float(error.mean())
    return QualityModel(weights.reshape(KINDS, -1), a, a * bias + b)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", examples: int = 2000) -> QualityModel:
    """Learn from about ``examples`` labelled texts of each class, taken by a hash.

    The sample is bounded, so that its features fit into the driver.  Rows
    without text or label are left out.  Without any the model keeps all.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, (F.col(label) > 0).alias("good")).distinct()
    counts = {r["good"]: r["n"] for r in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("quality")), F.lit(1 << 30)) / (1 << 30)
    most = F.when(F.col("good"), examples / counts.get(True, 1)).otherwise(examples / counts.get(False, 1))
    sample = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(known.where(chance < most)), key)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, ends, _ in text_counts(batch.column(0)):
                rows = len(found.counts)
                cells, shares = [], []
                for kind, (dims, owner) in enumerate(features(found, ends)):
                    cell, count = np.unique((owner << (BITS + 2)) + (kind << BITS) + dims, return_counts=True)
                    total = np.bincount(owner, minlength=rows)
                    cells.append(cell)
                    shares.append(count / total[cell >> (BITS + 2)])
                cell, value = np.concatenate(cells), np.concatenate(shares).astype("<f4")
                order = np.argsort(cell, kind="stable")
                cuts = np.searchsorted(cell[order], np.arange(rows + 1) << (BITS + 2))
                dims = (cell[order] & ((1 << (BITS + 2)) - 1)).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).slice(first, rows),
                    pa.array([dims[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                    pa.array([value[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                ], names=["good", "dims", "shares"])

    rows = sorted(
        (bytes(r["dims"]), bytes(r["shares"]), r["good"])
        for r in sample.select(text, "good").mapInArrow(extract, "good boolean, dims binary, shares binary").toLocalIterator())
    if not rows:
        return QualityModel(np.zeros((KINDS, 1 << BITS)), 1.0, 10.0)
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    return _fit([(np.frombuffer(d, "<u4"), np.frombuffer(s, "<f4")) for d, s, _ in rows], np.array([r[2] for r in rows], bool))


def judge(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add the counts, base_failed, quality (probability) and kept to every row.

    A text of fewer than LEAST_WORDS words, or with more than MOST_REPEATED
    percent of its words in repeated runs, fails at once; a null text counts as
    empty.  Otherwise a text is kept if its quality reaches ``threshold``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [*COUNTS, *VERDICT]
    at = [c for c in docs.columns if c.lower() not in {f.name for f in fields}].index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known = shared.value
        counts, margin = np.zeros((len(batch), 5), np.int64), np.zeros(len(batch))
        for first, found, ends, own in text_counts(batch.column(at)):
            rows = len(own)
            counts[first: first + rows] = own
            for weights, (dims, owner) in zip(known.weights, features(found, ends), strict=True):
                total = np.maximum(np.bincount(owner, minlength=rows), 1)
                margin[first: first + rows] += np.bincount(owner, weights=weights[dims], minlength=rows) / total
        failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])
        quality = 1 / (1 + np.exp(-(known.slope * margin + known.shift)))
        return [*[pa.array(c) for c in counts.T], pa.array(failed), pa.array(quality), pa.array(~failed & (quality >= threshold))]

    return with_arrow_columns(docs, fields, compute)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return judge(docs, fit(docs, spark.read.parquet(f"{root}/labels.parquet"))).drop("text")
