"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at the
same byte, a group ends: the shortest stretches that both write in whole tokens.

To find the groups, every token points to the farthest-reaching token that it
overlaps, in either tokenizer.  Following the pointers leads from each token to the
last one of its group.  All tokens do so at once: replacing every pointer by the
pointer of its target doubles the way each round, so that a group of n tokens takes
log n rounds.

Parts of text that both tokenizers encode on their own (``units``) are aligned once,
however often they occur in a segment of documents.  How many documents link a pair
of ids is counted over segments: each sends every different pair once and gets its
count back.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, fields
from hashlib import sha256
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.packing import spread, squeeze
from bazaar.llm.units import BYTE_CHARACTERS, PIECES, spaced_parts
from bazaar.session import cut

SEGMENT = 6 << 20  # characters of text from which on a segment is closed
PARTS = 40_000  # parts aligned at once
PAIR = 1 << 32  # a pair of ids is first * PAIR + second
BIG = 1 << 12  # links from which on a group's repeated ids are counted first


class ByteTokens:
    """Ids of a byte-level BPE file; added tokens' strings are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        values = {c: b for b, c in enumerate(BYTE_CHARACTERS)}
        ranks = {bytes(values[c] for c in token): i for token, i in saved["model"]["vocab"].items()
                 if set(token) <= values.keys()}
        self.encoding = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, parts: list[str]) -> list[list[int]]:
        return [*map(self.encoding.encode_ordinary, parts)]


class PieceTokens:
    """Ids of a sentencepiece model that puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces if piece.strip("▁")):
            raise ValueError(f"{path} has pieces that go on after a space")
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)]
        self.space = self.model.encode("a ")[1:]

    def encode(self, parts: list[str]) -> list[list[int]]:
        """Ids of parts that begin with a space, which the model adds itself."""
        found = self.model.encode([part[1:] for part in parts], num_threads=1)
        return [ids or self.space for ids in found]


def group_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ends of two tokenizers' tokens over the same bytes, the group of each token.

    ``first`` and ``second`` hold the byte after every token, in order, and both end
    at the same byte.  Groups are numbered from 0.
    """
    n = len(first)
    across, back = np.searchsorted(second, first), np.searchsorted(first, second)
    own = np.arange(n)
    to = np.concatenate([np.where(second[across] > first, n + across, own), back]) if n else back
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            break
        to = farther
    numbers = np.cumsum(to[:n] == own) - 1
    return numbers[to[:n]], numbers[to[n:]]


def _counted(ids: np.ndarray, groups: np.ndarray, big: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, groups, times) in order of groups, with each id once in the groups that are ``big``."""
    many = big[groups]
    if not many.any():
        return ids, groups, np.ones(len(ids), np.int64)
    keys, times = np.unique(groups[many] * PAIR + ids[many], return_counts=True)
    ids, groups = np.concatenate([ids[~many], keys % PAIR]), np.concatenate([groups[~many], keys // PAIR])
    order = np.argsort(groups, kind="stable")
    return ids[order], groups[order], np.concatenate([np.ones((~many).sum(), np.int64), times])[order]


def linked_pairs(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """(pair, group, times) of all links between tokens of one group."""
    n = int(of_a[-1]) + 1 if len(of_a) else 0
    big = np.bincount(of_a, minlength=n) * np.bincount(of_b, minlength=n) >= BIG
    (a, of_a, times_a), (b, of_b, times_b) = _counted(a, of_a, big), _counted(b, of_b, big)
    sizes = np.bincount(of_b, minlength=n)
    firsts, repeats = np.cumsum(sizes) - sizes, sizes[of_a]
    left = np.repeat(np.arange(len(a)), repeats)
    right = np.arange(len(left)) + np.repeat(firsts[of_a] - np.cumsum(repeats) + repeats, repeats)
    return a[left] * PAIR + b[right], of_a[left], times_a[left] * times_b[right]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), counts


@dataclass
class Aligned:
    """The alignment of some parts of text.

    Per part: n_a, n_b, n_groups, and the groups as text (``1,2|7;3|8,9``: the ids
    of both tokenizers).  Per link of different ids: part, pair and times.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    part: np.ndarray
    pair: np.ndarray
    times: np.ndarray
    whole: np.ndarray  # whether both tokenizers give the part's own bytes


class Aligner:
    """Aligns the ids of a byte-level BPE file and a sentencepiece model."""

    def __init__(self, first: str, second: str):
        self.first, self.second = ByteTokens(first), PieceTokens(second)
        self.sizes = [np.array([*map(len, t.bytes)], np.int64) for t in (self.first, self.second)]

    def align(self, parts: list[str]) -> Aligned:
        """Align parts that begin with a space each."""
        slices = [self._align(parts[at: at + PARTS]) for at in range(0, max(len(parts), 1), PARTS)]
        for number, found in enumerate(slices):
            found.part += number * PARTS
        columns = ([getattr(found, f.name) for found in slices] for f in fields(Aligned))
        return Aligned(*[[*chain.from_iterable(c)] if isinstance(c[0], list) else np.concatenate(c) for c in columns])

    def _align(self, parts: list[str]) -> Aligned:
        found = [self.first.encode(parts), self.second.encode(parts)]
        whole = self._whole(parts, *found)
        if not whole.all():
            found = [[ids if ok else [] for ids, ok in zip(side, whole, strict=True)] for side in found]
        (a, n_a), (b, n_b) = map(_flat, found)
        of_a, of_b = group_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        part_of = np.repeat(np.arange(len(parts)), n_a)  # of each first token
        last = np.flatnonzero(np.diff(of_a, append=-1))  # of each group
        pair, group, times = linked_pairs(a, b, of_a, of_b)
        return Aligned(n_a, n_b, np.bincount(part_of[last], minlength=len(parts)),
                       self._texts(a, b, of_a, of_b, n_a + n_b), part_of[last][group], pair, times, whole)

    def _whole(self, parts: list[str], *found: list[list[int]]) -> np.ndarray:
        """For which parts both tokenizers give back all bytes."""
        tables = [t.bytes.__getitem__ for t in (self.first, self.second)]
        given = "".join(parts).encode()
        if all(b"".join(map(table, chain.from_iterable(side))) == given for table, side in zip(tables, found, strict=True)):
            return np.ones(len(parts), bool)
        return np.array([all(b"".join(map(table, ids)) == part.encode() for table, ids in zip(tables, both, strict=True))
                         for part, *both in zip(parts, *found, strict=True)], bool)

    def _texts(self, a, b, of_a, of_b, sizes) -> list[str]:
        """The groups of each part: ids joined by commas, sides by |, groups by ;."""
        sides = np.concatenate([of_a * 2, of_b * 2 + 1])
        order = np.argsort(sides, kind="stable")
        ids, sides = np.concatenate([a, b])[order], sides[order]
        steps = np.diff(sides, append=sides[-1:])
        marks = np.where(steps == 0, 0, np.where(sides % 2 == 0, 1, 2))
        words = [f"{i}{mark}" for i, mark in zip(ids.tolist(), np.array([",", "|", ";"])[marks].tolist(), strict=True)]
        ends = np.cumsum(sizes).tolist()
        return ["".join(words[start:end])[:-1] for start, end in zip([0, *ends], ends)]


_aligners: dict[tuple[str, str], Aligner] = {}

SEGMENT_COLUMNS = {
    "task": ("int", pa.int32()), "segment": ("int", pa.int32()),
    "rows": ("array<struct<key: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, n_parts: int>>",
             pa.list_(pa.struct([("key", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                                 ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("n_parts", pa.int32())]))),
    "parts": ("binary", pa.binary()),  # the parts of all rows, one row after the other
    "links": ("binary", pa.binary()),  # the part, pair and times of each link: all parts, then all pairs, then all times
    "n_links": ("int", pa.int32()),
    "pairs": ("array<struct<pair: long, docs: long>>", pa.list_(pa.struct([("pair", pa.int64()), ("docs", pa.int64())]))),
}


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` values each, one after the other."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    totals = np.concatenate([[0], np.cumsum(values)])
    return totals[ends[1:]] - totals[ends[:-1]]


def _texts_with_pairs(texts: list[np.ndarray], link_part: np.ndarray, link_pair: np.ndarray,
                      n_parts: int, n_pairs: int) -> np.ndarray:
    """In how many texts each pair is linked: a text's different parts, then their different pairs."""
    of_pair = link_pair[np.argsort(link_part, kind="stable")]
    sizes = np.bincount(link_part, minlength=n_parts)
    firsts, docs = np.cumsum(sizes) - sizes, np.zeros(n_pairs, np.int64)
    ends = np.cumsum([*map(len, texts)])
    for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // PARTS)) + 1):
        rows = np.repeat(np.arange(len(some)), [len(texts[i]) for i in some])
        held = np.unique(rows * n_parts + np.concatenate([texts[i] for i in some]))
        rows, parts = np.divmod(held, max(n_parts, 1))
        repeats = sizes[parts]
        at = np.arange(int(repeats.sum())) + np.repeat(firsts[parts] - np.cumsum(repeats) + repeats, repeats)
        seen = np.unique(np.repeat(rows, repeats) * n_pairs + of_pair[at])
        docs += np.bincount(seen % max(n_pairs, 1), minlength=n_pairs)
    return docs


def _segment(aligner: Aligner, keys: list, texts: list[np.ndarray], known: list[str]) -> dict:
    """The columns of a segment; ``texts`` holds the numbers of each text's parts in ``known``."""
    found = aligner.align(known)
    parts, counts = np.concatenate(texts), np.array([*map(len, texts)], np.int64)
    whole = _sums(~found.whole[parts], counts) == 0
    if not whole.all():
        texts = [t if ok else t[:0] for t, ok in zip(texts, whole, strict=True)]
        parts, counts = np.concatenate(texts), np.array([*map(len, texts)], np.int64)
    digests = [sha256(";".join(map(found.groups.__getitem__, t.tolist())).encode()).hexdigest() if len(t) else "" for t in texts]
    links = np.bincount(found.part, found.times, len(known)).astype(np.int64)
    pairs, place = np.unique(found.pair, return_inverse=True)
    docs = _texts_with_pairs(texts, found.part, place, len(known), len(pairs))
    per_row = [_sums(values[parts], counts).tolist() for values in (found.n_a, found.n_b, found.n_groups, links)]
    names = ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_parts"]
    return {
        "rows": [dict(zip(names, row, strict=True)) for row in zip(keys, *per_row, digests, counts.tolist(), strict=True)],
        "parts": squeeze(parts, 4), "links": squeeze(np.concatenate([found.part, place, found.times]), 4),
        "n_links": len(found.part),
        "pairs": [{"pair": p, "docs": d} for p, d in zip(pairs.tolist(), docs.tolist(), strict=True)],
    }


def align_segments(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align all texts, some whole ones to a row; see SEGMENT_COLUMNS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligners.get((first, second)) or _aligners.setdefault((first, second), Aligner(first, second))
        task, segments = TaskContext.get().partitionId(), count()

        def close() -> pa.RecordBatch:
            values = {"task": task, "segment": next(segments)} | _segment(aligner, keys, texts, [*known])
            return pa.RecordBatch.from_arrays(
                [pa.array([values[n]], kind) for n, (_, kind) in SEGMENT_COLUMNS.items()], names=[*SEGMENT_COLUMNS])

        keys, texts, known, size = [], [], _Numbers(), 0
        for batch in batches:
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                value = value.as_py() or ""
                parts = spaced_parts(f" {value}") if value else []
                keys.append(own)
                texts.append(np.fromiter(map(known.__getitem__, parts), np.int32, len(parts)))
                size += len(value)
                if size >= SEGMENT:
                    yield close()
                    keys, texts, known, size = [], [], _Numbers(), 0
        if keys:
            yield close()

    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in SEGMENT_COLUMNS.items())
    return docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`")).mapInArrow(run, schema)


class _Numbers(dict):
    """Numbers texts from 0 in the order in which they are first asked for."""

    def __missing__(self, text: str) -> int:
        number = self[text] = len(self)
        return number


def link_counts(pairs: DataFrame) -> DataFrame:
    """In how many documents each pair is linked (``docs``), and whether no pair of its first id has more (``best``)."""
    same_first = Window.partitionBy(F.expr(f"pair div {PAIR}L"))
    totals = pairs.groupBy("pair").agg(F.sum("docs").alias("docs"))
    return totals.withColumn("best", F.col("docs") == F.max("docs").over(same_first))


def aligned_texts(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How two tokenizers' tokens of each text go together.

    ``first`` is a byte-level BPE file and ``second`` a sentencepiece model, which every
    executor can read.  Returns per row: the key, n_a and n_b (tokens), n_groups,
    n_links (pairs of tokens in one group), n_best (links whose pair of ids is linked in
    at least as many documents as any other pair of its first id), count_sum (those
    numbers of documents, over all links) and groups_sha256, a digest of all groups.

    A text that is null or empty, or that one of the tokenizers does not give back
    byte by byte, has no tokens: its numbers are 0 and its digest is empty.  Each of
    several equal rows is a document of its own; an empty table gives no rows, and
    other columns are not looked at.
    """
    segments = cut(align_segments(docs, first, second, key, text), "aligned-segments")
    each = segments.select("task", "segment", F.posexplode("pairs").alias("place", "_pair")).select(
        "task", "segment", "place", "_pair.pair", "_pair.docs")
    answers = each.drop("docs").join(link_counts(each.select("pair", "docs")), "pair").groupBy("task", "segment").agg(
        F.collect_list(F.struct("place", "docs", "best")).alias("answers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, parts, links, n_links, found = (batch.column(c)[i] for c in range(5))
                *columns, counts = rows.values.flatten()
                parts = spread(parts.as_py(), int(counts.to_numpy().sum()), 4).astype(np.int64)
                part, pair, times = spread(links.as_py(), 3 * n_links.as_py(), 4).astype(np.int64).reshape(3, -1)
                place, docs, best = found.values.flatten() if found.is_valid else (pa.array([], pa.int64()),) * 3
                of_pair = np.zeros((2, len(place)), np.int64)
                of_pair[:, place.to_numpy()] = docs.to_numpy(), best.cast(pa.int64()).to_numpy()
                known = int(part.max()) + 1 if len(part) else 0
                known = max(known, int(parts.max()) + 1 if len(parts) else 0)
                sums = np.zeros((2, known), np.int64)
                for total, values in zip(sums, of_pair, strict=True):
                    np.add.at(total, part, values[pair] * times)
                totals, bests = (pa.array(_sums(s[parts], counts.to_numpy())) for s in sums)
                yield pa.RecordBatch.from_arrays(
                    [*columns, bests, totals],
                    names=["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"])

    schema = ("key long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "n_best long, count_sum long")
    back = segments.join(answers, ["task", "segment"], "left").select(
        "rows", "parts", "links", "n_links", "answers")
    return back.mapInArrow(run, schema).select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How every document's byte-level and sentencepiece tokens go together."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_texts(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                         os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
