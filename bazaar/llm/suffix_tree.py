"""Scoring of texts by a probabilistic suffix tree over words.

The model's states are contexts of up to two words.  A context is kept when the
words that follow it differ enough from those that follow its shorter suffix;
every word is then predicted by the longest kept suffix of what stands before
it.  A state gives the followers seen at least LEAST_SEEN times their discounted
share, and deals out the rest to all words by their frequencies in the whole corpus.

All counts are exact, and no task or driver holds the model.  The texts are cut
into segments, which are written once.  A segment sends each of its different runs
of one to three words once, with its count there, to the run's hash range, and gets
back how often the run stands in all texts.  In a second exchange it asks in the same
way which contexts are kept.  The answers come to the segment's words where they were
written.  However frequent a word is, a hash range gets one number for it from each
segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.frames import id_remainder
from bazaar.llm.packing import spread, squeeze
from bazaar.llm.words import mix, words
from bazaar.session import cut

END = np.uint64(0x5EED)  # stands after every text
SEGMENT = 700_000  # words that exchange their counts together
RANGES = 4  # hash ranges for each shuffle partition; a task holds one at a time
LEAST_SEEN = 2  # times that a known follower stands after its context
LEAST_GAIN = 6.0  # nats that a context must win for each of its followers
DISCOUNT = 0.75
KEY_BITS = 56  # of a run's key; the lowest two are its number of words
GAIN_STEPS = 16  # a nat's parts in which gains are summed, so that their order does not matter

SEGMENTS = "part long, home binary"
PIECES = "bucket int, part long, size long, keys binary, counts binary, gains binary"
FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ANSWERS = "bucket int, part long, size long, counts binary, vocabulary long, trained long"


@dataclass
class Runs:
    """The different runs of up to three words in a segment.

    keys: sorted.  at: for 1, 2 and 3 words, the number of the run that ends at
    each word, or -1 where the text does not reach back so far.
    """

    keys: np.ndarray
    at: list[np.ndarray]


def _runs(tokens: np.ndarray, sizes: np.ndarray) -> Runs:
    """Runs in texts of ``sizes`` words each."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys, ends, run = [], [], np.zeros(len(tokens), np.uint64)
    for size in (1, 2, 3):
        # A run's hash is made of the hash of the run before its last word.
        run[1:] = run[:-1].copy() if size > 1 else 0
        run = mix(run * np.uint64(31) + tokens)
        whole = np.flatnonzero(place >= size - 1)
        keys.append(run[whole] >> np.uint64(64 - KEY_BITS) & ~np.uint64(3) | np.uint64(size))
        ends.append(whole)
    every = np.concatenate(keys)
    order = np.argsort(every)
    ordered = every[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(ordered), np.int64)
    number[order] = np.cumsum(new) - 1
    at = []
    for whole, own in zip(ends, np.split(number, np.cumsum([len(e) for e in ends])[:-1]), strict=True):
        at.append(np.full(len(tokens), -1))
        at[-1][whole] = own
    return Runs(ordered[new], at)


def _before(at: np.ndarray) -> np.ndarray:
    """The run that ends before each word, or -1; no run goes on after a text's end."""
    return np.concatenate(([-1], at[:-1]))[: len(at)]


def _pack(table: pa.Table, tokens: np.ndarray) -> bytes:
    """A segment's texts and words as bytes."""
    different, at = np.unique(tokens, return_inverse=True)
    numbers = [np.diff(different, prepend=np.uint64(0)), at]
    parts = [squeeze(x, w) for x, w in zip(numbers, (7, 4), strict=True)]
    about = {f"{i}": f"{len(x)}" for i, x in enumerate(numbers)}
    sink = pa.BufferOutputStream()
    whole = pa.table({"texts": [_stream(table)], **{f"n{i}": pa.array([p], pa.binary()) for i, p in enumerate(parts)}})
    with pa.ipc.new_stream(sink, whole.schema.with_metadata(about)) as out:
        out.write_table(whole)
    return sink.getvalue().to_pybytes()


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(home: bytes) -> tuple[pa.Table, np.ndarray]:
    whole = pa.ipc.open_stream(home).read_all()
    sizes = [int(whole.schema.metadata[b"%d" % i]) for i in range(2)]
    different, at = (spread(whole[f"n{i}"][0].as_py(), sizes[i], w) for i, w in enumerate((7, 4)))
    return pa.ipc.open_stream(whole["texts"][0].as_py()).read_all(), np.cumsum(different, dtype=np.uint64)[at.astype(np.int64)]


def _pieces(part: int, keys: np.ndarray, counts: np.ndarray, gains: np.ndarray | None, buckets: int) -> pa.Table:
    """A segment's sorted keys and their numbers, cut by hash range."""
    range_of = (keys >> np.uint64(KEY_BITS - 32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.searchsorted(range_of, np.arange(buckets + 1, dtype=np.uint64)).tolist()
    return _table(PIECES, [
        (bucket, part, b - a, squeeze(np.diff(keys[a:b], prepend=np.uint64(0)), 7), squeeze(counts[a:b], 6),
         None if gains is None else squeeze(gains[a:b], 8))
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], kinds[kind]) for i, (name, kind) in enumerate(fields)})


def _keys(rows: list[dict]) -> np.ndarray:
    return np.concatenate([np.cumsum(spread(r["keys"], r["size"], 7), dtype=np.uint64) for r in rows])


def _answers(rows: list[dict], values: np.ndarray, vocabulary: int = 0, trained: int = 0) -> pa.Table:
    """``values``, one for each key of all ``rows``, for the segments that asked."""
    ends = np.cumsum([r["size"] for r in rows])
    return _table(ANSWERS, [
        (r["bucket"], r["part"], r["size"], squeeze(own, 6), 0 if i else vocabulary, 0 if i else trained)
        for i, (r, own) in enumerate(zip(rows, np.split(values, ends[:-1]), strict=True))])


def _count(table: pa.Table) -> pa.Table:
    """Twice each run's count in all texts, and one more for the first segment that has the run."""
    rows = table.to_pylist()
    found, first, at = np.unique(_keys(rows), return_index=True, return_inverse=True)
    n = np.bincount(at, np.concatenate([spread(r["counts"], r["size"], 6) for r in rows]), len(found)).astype(np.int64)
    answer = 2 * n[at]
    answer[first] += 1
    single = n[found & np.uint64(3) == 1]
    return _answers(rows, answer, int((single > 0).sum()), int(single.sum()))


def _keep(table: pa.Table) -> pa.Table:
    """What each kept context gives to its followers, in quarters of a word; 0 for others."""
    rows = table.to_pylist()
    found, at = np.unique(_keys(rows), return_inverse=True)
    given, gain = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
    np.add.at(given, at, np.concatenate([spread(r["counts"], r["size"], 6) for r in rows]).astype(np.int64))
    np.add.at(gain, at, np.concatenate([spread(r["gains"], r["size"], 8) for r in rows]).view(np.int64))
    return _answers(rows, np.where(gain > 0, given, 0)[at])


def _gathered(table: pa.Table) -> tuple[int, pa.Table, np.ndarray, list[np.ndarray]]:
    """A segment's number, texts and words, and the answers of each exchange in the order of its keys."""
    rows = sorted(table.to_pylist(), key=lambda r: (r["exchange"], r["bucket"] or 0))
    answers = [[spread(r["counts"], r["size"], 6) for r in rows if r["exchange"] == n] for n in (1, 2)]
    return rows[0]["part"], *_unpack(rows[0]["home"]), [
        np.concatenate([np.empty(0, np.uint64), *a]).astype(np.int64) for a in answers]


def _at_home(segments: DataFrame, *answers: DataFrame) -> GroupedData:
    """The segments with the answers of each exchange, for ``_gathered``."""
    found = segments.withColumn("exchange", F.lit(0))
    for number, own in enumerate(answers, 1):
        found = found.unionByName(own.drop("vocabulary", "trained").withColumn("exchange", F.lit(number)), allowMissingColumns=True)
    return found.groupBy("part")


def _asked(runs: Runs, n: np.ndarray) -> np.ndarray:
    """The runs that can be a state: only what is seen often enough has a known follower."""
    return np.flatnonzero((runs.keys & np.uint64(3) < 3) & (n >= LEAST_SEEN))


def _written(answers: DataFrame, name: str) -> DataFrame:
    """``answers`` written and read back; the shuffle files behind them go at once."""
    conf = answers.sparkSession.conf
    before = conf.get(FREES_SHUFFLES, "false")
    conf.set(FREES_SHUFFLES, "true")
    try:
        return cut(answers, name)
    finally:
        conf.set(FREES_SHUFFLES, before)


def score(docs: DataFrame, key: str, text: str, trains: str) -> DataFrame:
    """(key, trains, n_tokens, n_known, train_tokens, base_score, score) per text.

    The model learns from the rows where the column ``trains`` is true.  A null
    or empty text has only its end.  Rows that repeat are texts of their own, and an
    empty table gives no rows.  base_score is by word frequencies alone.
    """
    buckets = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, total = TaskContext.get().partitionId() << 24, [], 0

        def close() -> list[pa.RecordBatch]:
            home = _pack(pa.concat_tables([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting]))
            return _table(SEGMENTS, [(part, home)]).to_batches()

        for batch in batches:
            for found in words(batch.column(1)):
                which = slice(found.first_row, found.first_row + len(found.counts))
                texts = pa.table({"key": batch.column(0)[which], "trains": batch.column(2)[which].fill_null(False), "n": found.counts + 1})
                waiting.append((texts, np.insert(found.hashes >> np.uint64(8), found.offsets[1:], END)))
                total += len(waiting[-1][1])
                if total >= SEGMENT:
                    yield from close()
                    part, waiting, total = part + 1, [], 0
        if waiting:
            yield from close()

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, home in zip(*batch.columns, strict=True):
                texts, tokens = _unpack(home.as_py())
                sizes = texts["n"].to_numpy()
                runs = _runs(tokens, sizes)
                trained = np.repeat(texts["trains"].to_numpy(), sizes)
                counts = sum(np.bincount(at[trained & (at >= 0)], minlength=len(runs.keys)) for at in runs.at)
                yield from _pieces(part.as_py(), runs.keys, counts, None, buckets).to_batches()

    segments = cut(docs.select(key, text, trains).mapInArrow(cut_segments, SEGMENTS), "word-segments")
    counted = _written(segments.mapInArrow(send_counts, PIECES).groupBy("bucket").applyInArrow(_count, ANSWERS), "run-counts")
    vocabulary, trained = counted.agg(F.coalesce(F.sum("vocabulary"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
    rest = float(np.log10(trained + vocabulary + 1))

    def send_gains(table: pa.Table) -> pa.Table:
        part, texts, tokens, (answer, _) = _gathered(table)
        runs, n = _runs(tokens, texts["n"].to_numpy()), answer >> 1
        given, gains = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
        for size in (1, 2):
            # One place of every follower that this segment reports.
            place = np.full(len(n), -1)
            whole = np.flatnonzero(runs.at[size] >= 0)
            place[runs.at[size][whole]] = whole
            place = place[(place >= 0) & (answer & 1 > 0) & (n >= LEAST_SEEN)]
            context, own = runs.at[size - 1][place - 1], n[runs.at[size][place]]
            shorter = n[runs.at[size - 1][place]] / (n[runs.at[0][place - 1]] if size == 2 else trained)
            gain = own * np.log(own / n[context] / shorter) - LEAST_GAIN
            np.add.at(given, context, np.rint(4 * (own - DISCOUNT)).astype(np.int64))
            np.add.at(gains, context, np.rint(GAIN_STEPS * gain).astype(np.int64))
        asked = _asked(runs, n)
        return _pieces(part, runs.keys[asked], given[asked], gains[asked], buckets)

    def add_up(table: pa.Table) -> pa.Table:
        _, texts, tokens, (counts, answer) = _gathered(table)
        n, sizes = counts >> 1, texts["n"].to_numpy()
        runs = _runs(tokens, sizes)
        given = np.zeros(len(n) + 1)  # the last is for places without a context
        given[_asked(runs, n)] = answer / 4
        single = n[runs.at[0]]
        base = np.log10(single + 1.0) - rest
        own, free = base.copy(), np.ones(len(tokens), bool)
        for size in (2, 1):
            context = np.where(runs.at[size] >= 0, _before(runs.at[size - 1]), -1)
            here = np.flatnonzero(free & (given[context] > 0))
            total, seen = n[context[here]], n[runs.at[size][here]]
            left = np.maximum(1 - given[context[here]] / total, 1e-12)
            known = np.where(seen >= LEAST_SEEN, (seen - DISCOUNT) / total, 0)
            own[here] = np.log10(known + left * 10 ** base[here])
            free[here] = False
        row = np.repeat(np.arange(len(sizes)), sizes)
        sums = [np.bincount(row, x, len(sizes)) for x in (single > 0, base, own)]
        return pa.table({
            "key": texts["key"], "trains": texts["trains"], "n_tokens": texts["n"], "n_known": pa.array(sums[0].astype(np.int64)),
            "train_tokens": pa.array(np.full(len(sizes), trained)), "base_score": pa.array(sums[1]), "score": pa.array(sums[2])})

    kept = _written(_at_home(segments, counted).applyInArrow(send_gains, PIECES).groupBy("bucket").applyInArrow(_keep, ANSWERS), "states")
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _at_home(segments, counted, kept).applyInArrow(add_up, schema).withColumnRenamed("key", key)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, with a seventh of them held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", (id_remainder("doc_id", 7) != 2).alias("trains"))
    found = score(docs, "doc_id", "text", "trains")
    return found.withColumn("trains", ~F.col("trains")).withColumnRenamed("trains", "held_out")
