"""Finding benchmark passages in training texts by winnowing.

Every run of GRAM words has a hash.  Of each window of neighbouring hashes
only the smallest is kept as a fingerprint, so that a shared run of ``span``
words always leaves one fingerprint in common, wherever it lies.  Fingerprints
that a document shares with the benchmark are extended word by word to both
sides, and every run of at least ``span`` shared words counts as found.

The benchmark is read in blocks of a bounded number of words; each block is
sent to all tasks and held against all documents.  So memory stays the same
however many items there are, and a usual benchmark is one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from bazaar.llm.frames import with_arrow_columns, without
from bazaar.llm.words import NOT_ALPHANUMERIC, Words, windows, words
from bazaar.session import cut

GRAM = 7


def minima(hashes: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Positions that are the smallest of some ``size`` neighbours in their row.

    Of equal values the first counts.  A row with fewer values than ``size``
    gives the smallest of all that it has.
    """
    n = len(hashes)
    if not n:
        return np.empty(0, np.int64)
    best = np.arange(n)
    ends = np.cumsum(np.bincount(rows))
    last = ends[rows] - 1
    for step in range(1, size):
        other = np.minimum(np.arange(n) + step, last)
        better = hashes[other] < hashes[best]
        best = np.where(better, other, best)
    starts = np.diff(rows, prepend=-1) != 0
    whole = (np.arange(n) + size - 1 <= last) | starts
    return np.unique(best[whole])


@dataclass
class Block:
    """Part of the benchmark, as tasks look it up."""

    items: list[str] = field(default_factory=list)
    hashes: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))  # of all words
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))  # item's words
    prints: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))  # sorted
    places: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))  # word of each print
    short: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)  # length: hash, item


def _fingerprints(found: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, word position) of the winnowed runs of GRAM words."""
    grams, rows, at = windows(found, min(GRAM, span), short=False)
    kept = minima(grams, rows, span - min(GRAM, span) + 1)
    return grams[kept], at[kept]


def _block(ids: list[str], texts: list[str], span: int) -> Block:
    parts = list(words(pa.array(texts, pa.large_string()), NOT_ALPHANUMERIC))
    counts = np.concatenate([p.counts for p in parts]) if parts else np.empty(0, np.int64)
    out = Block(ids, np.concatenate([p.hashes for p in parts] or [np.empty(0, np.uint64)]))
    out.offsets = np.concatenate(([0], np.cumsum(counts)))
    prints, places, base = [], [], 0
    short: dict[int, list[tuple[int, int]]] = {}
    for part in parts:
        hashes, at = _fingerprints(part, span)
        full = part.counts[part.rows[at]] >= span
        prints.append(hashes[full])
        places.append(at[full] + base)
        base += len(part.hashes)
        grams, rows, _ = windows(part, span)
        for gram, row in zip(grams.tolist(), rows.tolist(), strict=True):
            if part.counts[row] < span:
                short.setdefault(int(part.counts[row]), []).append((gram, part.first_row + row))
    if prints:
        hashes, at = np.concatenate(prints), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        out.prints, out.places = hashes[order], at[order]
    for size, found in short.items():
        found.sort()
        out.short[size] = (
            np.array([f[0] for f in found], np.uint64), np.array([f[1] for f in found], np.int64))
    return out


def _lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (position in values, position in sorted keys) with equal values."""
    low = np.searchsorted(keys, values, side="left")
    many = np.searchsorted(keys, values, side="right") - low
    where = np.repeat(np.arange(len(values)), many)
    step = np.arange(len(where)) - np.repeat(np.cumsum(many) - many, many)
    return where, low[where] + step


def _extend(found: Words, block: Block, at: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of the equal runs around pairs of equal positions."""
    rows = found.rows[at]
    item = np.searchsorted(block.offsets, place, side="right") - 1
    own, theirs = found.offsets, block.offsets

    def grow(step: int) -> np.ndarray:
        here, there = at.copy(), place.copy()
        live = np.arange(len(at))
        while len(live):
            a, b = here[live] + step, there[live] + step
            ok = (a >= own[rows[live]]) & (a < own[rows[live] + 1])
            ok &= (b >= theirs[item[live]]) & (b < theirs[item[live] + 1])
            live, a, b = live[ok], a[ok], b[ok]
            same = found.hashes[a] == block.hashes[b]
            live = live[same]
            here[live], there[live] = a[same], b[same]
        return here

    return grow(-1), grow(1) + 1


def _hits(found: Words, block: Block, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, end word, item) of every shared run in these rows."""
    hashes, at = _fingerprints(found, span)
    where, which = _lookup(block.prints, hashes)
    at, place = at[where], block.places[which]
    low, high = _extend(found, block, at, place)
    item = np.searchsorted(block.offsets, place, side="right") - 1
    good = high - low >= span
    runs = [(low[good], high[good], item[good])]
    for size, (keys, items) in block.short.items():
        grams, _, at = windows(found, size, short=False)
        where, which = _lookup(keys, grams)
        runs.append((at[where], at[where] + size, items[which]))
    return tuple(np.concatenate([r[i] for r in runs]) for i in range(3))


def _merge(old: list[int] | None, low: np.ndarray, high: np.ndarray) -> list[int]:
    """Joined spans as first, end, first, end, ..., with earlier ones."""
    spans = sorted([*zip((old or [])[::2], (old or [])[1::2], strict=True), *zip(low.tolist(), high.tolist(), strict=True)])
    out: list[int] = []
    for a, b in spans:
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


FIELDS = [
    StructField("n_words", LongType()),
    StructField("hit_spans", ArrayType(LongType())),
    StructField("hit_items", ArrayType(StringType())),
]


def blocks(benchmark: DataFrame, span: int, item: str, text: str, most: int) -> Iterator[Block]:
    """The benchmark in blocks of at most ``most`` bytes of text, or one longer item."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        if ids and size + len(row[1]) > most:
            yield _block(ids, texts, span)
            ids, texts, size = [], [], 0
        ids.append(row[0] if row[0] is not None else "")
        texts.append(row[1])
        size += len(row[1])
    yield _block(ids, texts, span)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = 13,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add n_words, hit_spans and hit_items to every document.

    hit_spans lists the first and end word (from 0) of each part that also
    stands in the benchmark, as first, end, first, end, ...; hit_items has the
    items that it comes from, each once, sorted.  A run counts from ``span``
    words on; an item of fewer words counts when all its words occur.  A null
    or empty text has no words and no hits, an item without words is never
    found, and repeated items or documents each count for themselves.
    """
    found = without(docs, [f.name for f in FIELDS])
    for name, kind in (("hit_spans", "array<bigint>"), ("hit_items", "array<string>")):
        found = found.withColumn(name, F.lit(None).cast(kind))
    first = True
    for block in blocks(benchmark, span, item, item_text, block_bytes):
        if not first:
            found = cut(found, "passages")
        found, first = _against(found, block, span, text), False
    return found


def _against(docs: DataFrame, block: Block, span: int, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    docs = docs.withColumnsRenamed({"hit_spans": "_spans", "hit_items": "_items"})
    docs = without(docs, ["n_words"])
    names = docs.columns

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        bench = shared.value
        counts = np.zeros(len(batch), np.int64)
        spans = batch.column(names.index("_spans")).to_pylist()
        items = batch.column(names.index("_items")).to_pylist()
        for part in words(batch.column(names.index(text)), NOT_ALPHANUMERIC):
            counts[part.first_row: part.first_row + len(part.counts)] = part.counts
            low, high, item = _hits(part, bench, span)
            row = part.rows[low]
            order = np.argsort(row, kind="stable")
            edges = np.flatnonzero(np.diff(row[order], prepend=-1))
            for a, b in zip(edges, np.append(edges, len(order))[1:], strict=True):
                own = order[a:b]
                r, start = int(row[own[0]]), int(part.offsets[row[own[0]]])
                at = part.first_row + r
                spans[at] = _merge(spans[at], low[own] - start, high[own] - start)
                items[at] = sorted({*(items[at] or []), *[bench.items[i] for i in np.unique(item[own])]})
        return [
            pa.array(counts),
            pa.array([s or [] for s in spans], pa.list_(pa.int64())),
            pa.array([i or [] for i in items], pa.list_(pa.string())),
        ]

    return with_arrow_columns(docs, FIELDS, compute).drop("_spans", "_items")


def hit_words() -> Column:
    """Number of words inside the spans of ``find_passages``."""
    signed = F.transform("hit_spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, b: a + b)


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """True where benchmark words make up a twentieth of a text or more."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much of it stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items").cast("binary"), 256).alias("items_sha256"),
        contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )
