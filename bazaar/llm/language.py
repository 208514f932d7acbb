"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte pairs and triples, weighted by TF-IDF
and scaled to length one.  Each language is described by a few centroids,
found by clustering its example texts, because one average blurs prose, lists
and short notes.  A text gets the language of the centroid with the largest
cosine, and is marked as unknown when even that one is too far away.  How far that
is depends on how much different text there is and is measured on labelled texts that the centroids
have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from bazaar.llm.frames import id_remainder, with_arrow_columns
from bazaar.llm.words import LOWER, parts, text_bytes

DIMENSIONS = 4096
ROWS = 256  # rows of a dense matrix at once
UNKNOWN = "und"
# Different byte pairs and triples of a text, for which the distance limit is measured.
LENGTHS = 2 ** np.arange(3, 13)

# ASCII bytes that are no letters count as blanks, so that junk signs and
# digits do not look like a language.
_FOLD = LOWER.copy()
_FOLD[: 0x80] = [b if 0x61 <= b <= 0x7A else 0x20 for b in LOWER[: 0x80]]


@dataclass
class LanguageModel:
    """Inverse document frequencies, unit centroids with their languages, and the
    least cosine of a trusted prediction for each of LENGTHS."""

    idf: np.ndarray
    centroids: np.ndarray
    labels: list[str]
    limits: np.ndarray

    def least_cosine(self, counts: np.ndarray) -> np.ndarray:
        """The limit for texts with these counts, by how many dimensions they have."""
        return np.interp(np.log(np.maximum((counts > 0).sum(axis=1), 1)), np.log(LENGTHS), self.limits)


def _dims(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)


def gram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, rows x DIMENSIONS counts) for all rows of a text column."""
    data, offsets = text_bytes(column)
    for low in range(0, len(offsets) - 1, ROWS):
        high = min(low + ROWS, len(offsets) - 1)
        own = offsets[low: high + 1]
        counts = np.zeros((high - low) * DIMENSIONS, dtype=np.int64)
        for a, b in parts(own):
            text = _FOLD[data[own[a]: own[b]]]
            if len(text) < 2:
                continue
            # Upper-case letters of the Latin-1 block differ in one bit.
            text[1:][(text[:-1] == 0xC3) & (text[1:] >= 0x80) & (text[1:] <= 0x9E)] |= 0x20
            row = np.repeat(np.arange(a, b), np.diff(own[a: b + 1]))
            wide = text.astype(np.uint32)
            for size in (2, 3):
                if len(text) < size:
                    continue
                last = len(text) - size + 1
                code = np.full(last, size, dtype=np.uint32)
                for i in range(size):
                    code = code * np.uint32(257) + wide[i: last + i]
                same = row[:last] == row[size - 1:]
                cell = row[:last][same] * DIMENSIONS + _dims(code[same])
                first = a * DIMENSIONS
                seen = np.bincount(cell - first)
                counts[first: first + len(seen)] += seen
        yield low, counts.reshape(-1, DIMENSIONS)


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts.astype(np.float32)) * idf.astype(np.float32)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def _cluster(vectors: np.ndarray, most: int, rounds: int = 12) -> np.ndarray:
    """At most ``most`` unit centroids; starts from points far from each other."""
    chosen = [int(np.argmax(vectors @ vectors.sum(axis=0)))]
    while len(chosen) < min(most, len(vectors)):
        nearest = (vectors @ vectors[chosen].T).max(axis=1)
        if nearest.min() > 0.999:
            break
        chosen.append(int(np.argmin(nearest)))
    centroids = vectors[chosen]
    for _ in range(rounds):
        home = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[home == k].sum(axis=0) for k in range(len(centroids))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _distance_limits(unseen: list[np.ndarray], idf: np.ndarray, centroids: np.ndarray, margin: float) -> np.ndarray:
    """``margin`` times the least cosine of texts that the centroids have not seen.

    A text stands for shorter ones too, by random draws from its counts.  A limit
    covers all texts with at least half as many dimensions, so that it only grows.
    """
    rng = np.random.default_rng(0)
    sizes, cosines = [], []
    for length in (2 ** np.arange(2, 15)).tolist():
        drawn = [rng.multivariate_hypergeometric(row, min(length, row.sum())) for row in unseen if row.sum() > length / 2]
        if drawn:
            counts = np.stack(drawn)
            sizes.append((counts > 0).sum(axis=1))
            cosines.append((_unit(counts, idf) @ centroids.T).max(axis=1))
    limits = np.zeros(len(LENGTHS))
    if sizes:
        size, cosine = np.concatenate(sizes), np.concatenate(cosines)
        for i, length in enumerate(LENGTHS.tolist()):
            near = cosine[size >= length / 2]
            limits[i] = margin * near.min() if len(near) else limits[i - 1]
    return limits


def document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """In how many of all ``docs`` each dimension occurs; last, their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, dtype=np.int64)
        for batch in batches:
            for _, counts in gram_counts(batch.column(0)):
                total[:-1] += (counts > 0).sum(axis=0)
                total[-1] += len(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), pa.array(total)], names=["dim", "n"])

    out = np.zeros(DIMENSIONS + 1, dtype=np.int64)
    counted = docs.select(text).mapInArrow(count, "dim long, n long")
    for row in counted.groupBy("dim").agg(F.sum("n").alias("n")).collect():
        out[row["dim"]] = row["n"]
    return out


def fit(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    examples: int = 400,
    clusters: int = 6,
    margin: float = 0.5,
) -> LanguageModel:
    """Learn centroids from labelled rows; rows without text or label are left out.

    Term statistics come from all rows.  Centroids come from about
    ``examples`` rows per language, taken by a hash of their key, so that the
    driver holds a bounded sample whatever the input's size.  One in eight of them
    is kept from the centroids and sets the distance limit: ``margin`` times the
    least cosine seen among texts with as many dimensions.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    seen = document_frequencies(known, text)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1
    sizes = known.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n"))
    share = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    sample = (
        known.select(F.col(label).alias("label"), F.col(text).alias("text"), share.alias("share"))
        .join(F.broadcast(sizes), "label")
        .where(F.col("share") * F.col("n") < examples)
        .select("label", F.col("text"))
    )

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in gram_counts(batch.column(1)):
                cells = [np.minimum(c, 65535).astype("<u2").tobytes() for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(cells)), pa.array(cells, pa.binary())],
                    names=["label", "counts"])

    by_label: dict[str, list[bytes]] = {}
    for row in sample.mapInArrow(vectors, "label string, counts binary").toLocalIterator():
        by_label.setdefault(row["label"], []).append(bytes(row["counts"]))
    centroids, labels, unseen = [np.zeros((0, DIMENSIONS), np.float32)], [], []
    for name in sorted(by_label):
        rows = np.frombuffer(b"".join(sorted(by_label[name])), dtype="<u2").reshape(-1, DIMENSIONS)
        apart = np.arange(len(rows)) % 8 == 7
        unseen += list(rows[apart].astype(np.int64))
        unit = _unit(rows[~apart], idf)
        unit = unit[np.linalg.norm(unit, axis=1) > 0]
        if len(unit):
            found = _cluster(unit, clusters)
            centroids.append(found)
            labels += [name] * len(found)
    known_centroids = np.concatenate(centroids)
    limits = _distance_limits(unseen, idf, known_centroids, margin) if labels else np.zeros(len(LENGTHS))
    return LanguageModel(idf, known_centroids, labels, limits)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, lang_score (cosine, 0 to 1) and lang_rejected to every row.

    A null text, one without any letter, or a model that learnt from no rows
    gives ``und``, 0.0 and rejected.  Otherwise lang_pred is the nearest
    language, and lang_rejected tells that it is too far away to be trusted.
    Equal texts get equal results; of equally near centroids the first counts.
    """
    flagged = docs.withColumn("_has_letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = flagged.columns

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known = shared.value
        letters = batch.column(names.index("_has_letter")).to_numpy(zero_copy_only=False).astype(bool)
        best, score, least = np.zeros(len(batch), np.int64), np.zeros(len(batch)), np.zeros(len(batch))
        if known.labels:
            for first, counts in gram_counts(batch.column(names.index(text))):
                cosines = _unit(counts, known.idf) @ known.centroids.T
                best[first: first + len(counts)] = np.argmax(cosines, axis=1)
                score[first: first + len(counts)] = cosines.max(axis=1)
                least[first: first + len(counts)] = known.least_cosine(counts)
        ok = letters & bool(known.labels)
        score = np.where(ok, np.clip(score, 0, 1), 0.0)
        found = [known.labels[k] if good else UNKNOWN for k, good in zip(best, ok, strict=True)]
        return [pa.array(found, pa.string()), pa.array(score), pa.array(~ok | (score < least))]

    fields = [
        StructField("lang_pred", StringType()),
        StructField("lang_score", DoubleType()),
        StructField("lang_rejected", BooleanType()),
    ]
    names = [c for c in names if c.lower() not in {f.name for f in fields}]
    return with_arrow_columns(flagged, fields, compute).drop("_has_letter")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    Two thirds of the documents, chosen by a checksum of their id, teach the
    model; ``held_out`` marks the others, on which accuracy can be measured.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = id_remainder("doc_id", 3) == 1
    model = fit(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")
