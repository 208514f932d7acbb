"""Near-duplicate texts: an exact Jaccard join of word n-gram sets in tries.

Two texts are linked when their sets of n-word runs overlap by a given share of
their union.  The join finds every link, in four steps:

1. All n-grams meet by hash range, packed into arrays.  One that stands in a
   single set cannot link anything, and a set with too few n-grams that others
   have is done.  The rest get one global order, the most frequent first.
2. The remaining sets, sorted by that order, are the leaves of one large trie.
   It is cut into blocks of neighbouring leaves, so that sets with much in
   common mostly share a block.
3. Linked sets share one of their rarest n-grams, because the others alone are
   too few for the overlap.  Only pairs of blocks that do are compared.
4. For a pair of blocks, one side becomes a trie and the other side's sets walk
   through it.  The overlap with a shared path is counted once for all sets
   below, and a subtree is left when even all that remains cannot suffice.

Equal sets are treated as one throughout.  Within a pair of blocks only links
that join something new are returned, which is all that groups need; a group of
many copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from bazaar.llm.components import connected
from bazaar.llm.frames import with_arrow_columns
from bazaar.llm.packing import spread, squeeze
from bazaar.llm.words import mix, windows, words
from bazaar.session import cut

NGRAM = 5
PERCENT = 80
PACKED = 1_500_000  # n-grams that a task packs at once
BLOCK_SETS = 512
BLOCK_GRAMS = 200_000
GRAM_BITS = 48

SET_FIELDS = [StructField("n_shingles", LongType()), StructField("_set", LongType())]


@dataclass
class Sets:
    """Distinct n-grams of some rows: hashes sorted, with their rows; sizes and set hashes."""

    hashes: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray
    names: np.ndarray


def gram_sets(column: pa.Array, ngram: int) -> Iterator[tuple[int, Sets]]:
    """(first row, sets) of all texts of a column, in parts of bounded size."""
    for part in words(column):
        hashes, rows, _ = windows(part, ngram)
        order = np.argsort(hashes, kind="stable")
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        hashes, rows = hashes[new], rows[new]
        sizes = np.bincount(rows, minlength=len(part.counts))
        names = np.zeros(len(part.counts), np.uint64)
        np.add.at(names, rows, mix(hashes))
        yield part.first_row, Sets(hashes, rows, sizes, mix(names + sizes.astype(np.uint64)))


def with_sets(docs: DataFrame, text: str, ngram: int = NGRAM) -> DataFrame:
    """Add the size and a 64-bit name of each text's set; equal sets have one name."""
    at = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, names = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.uint64)
        for first, sets in gram_sets(batch.column(at), ngram):
            sizes[first: first + len(sets.sizes)] = sets.sizes
            names[first: first + len(sets.sizes)] = sets.names
        return [pa.array(sizes), pa.array(names.view(np.int64))]

    return with_arrow_columns(docs, SET_FIELDS, compute)


def _packed_grams(docs: DataFrame, text: str, ngram: int, buckets: int) -> DataFrame:
    """The n-grams of all texts by bucket of their hash, many in a row."""
    schema = "bucket int, sets long, set_data binary, grams long, gram_data binary, owner_data binary"

    def pack(parts: list[Sets]) -> Iterator[pa.RecordBatch]:
        first = np.cumsum([0, *[len(p.sizes) for p in parts]])
        names = np.concatenate([p.names for p in parts])
        sizes = np.concatenate([p.sizes for p in parts])
        hashes = np.concatenate([p.hashes for p in parts])
        rows = np.concatenate([p.rows + f for p, f in zip(parts, first, strict=False)])
        # Of equal sets only the first takes part.
        _, at = np.unique(names, return_index=True)
        single = np.zeros(len(names), bool)
        single[at] = True
        hashes, rows = hashes[single[rows]] >> np.uint64(64 - GRAM_BITS), rows[single[rows]]
        order = np.argsort(hashes, kind="stable")
        hashes, rows = hashes[order], rows[order]
        edges = [int(b) for b in np.searchsorted(hashes, [((i << GRAM_BITS) + buckets - 1) // buckets for i in range(buckets + 1)])]
        out = []
        for bucket in range(buckets):
            a, b = edges[bucket], edges[bucket + 1]
            if a == b:
                continue
            used, owner = np.unique(rows[a:b], return_inverse=True)
            sets = np.concatenate([names[used], sizes[used].astype(np.uint64)])
            out.append((
                bucket, len(used), squeeze(sets, 8), b - a,
                squeeze(np.diff(hashes[a:b], prepend=np.uint64(0)), 6), squeeze(owner, 4)))
        if out:
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            for _, sets in gram_sets(batch.column(0), ngram):
                waiting.append(sets)
                count += len(sets.hashes)
                if count >= PACKED:
                    yield from pack(waiting)
                    waiting, count = [], 0
        if waiting:
            yield from pack(waiting)

    return docs.select(text).mapInArrow(run, schema)


def _runs(values: np.ndarray) -> np.ndarray:
    """For each of some sorted values, how many are equal to it."""
    edges = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))
    return np.repeat(np.diff(edges), np.diff(edges)) if len(values) else np.zeros(0, np.int64)


PARCEL = "bucket int, sets array<long>, sizes array<long>, counts array<long>, grams array<long>"


def _shared_grams(buckets: int):
    """The function that finds which n-grams of one hash range several sets have.

    It returns them by set, and the sets by range of their names.  An n-gram is
    a number whose order is the global one: its upper part falls with the
    number of sets that have it, its lower part is its hash.
    """

    def find(table: pa.Table) -> pa.Table:
        names, sizes, grams, owners, first = [], [], [], [], 0
        for row in table.to_pylist():
            sets = spread(row["set_data"], 2 * row["sets"], 8)
            names.append(sets[: row["sets"]])
            sizes.append(sets[row["sets"]:])
            grams.append(np.cumsum(spread(row["gram_data"], row["grams"], 6), dtype=np.uint64))
            owners.append(spread(row["owner_data"], row["grams"], 4).astype(np.int64) + first)
            first += row["sets"]
        names, at, same = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
        sizes = np.concatenate(sizes)[at].astype(np.int64)
        grams, owners = np.concatenate(grams), same[np.concatenate(owners)]
        order = np.argsort(grams, kind="stable")
        grams, owners = grams[order], owners[order]
        many = _runs(grams) > 1
        grams, owners = grams[many], owners[many]
        order = np.lexsort((owners, grams))
        grams, owners = grams[order], owners[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
        grams, owners = grams[new], owners[new]
        found = _runs(grams)
        grams, owners, found = grams[found > 1], owners[found > 1], found[found > 1]
        rank = (2047 - np.minimum(np.log2(found) * 32, 2047).astype(np.uint64)) << np.uint64(GRAM_BITS)
        home = (names % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((owners, home[owners]))
        owners, codes = owners[order], (rank | grams)[order].view(np.int64)
        edge = np.flatnonzero(np.diff(owners, prepend=-1))
        who, counts = owners[edge], np.diff(np.append(edge, len(codes)))
        cuts = np.searchsorted(home[who], np.arange(buckets + 1))
        ends = np.append(edge, len(codes))[cuts]
        lists = lambda values, at: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values))
        parcels = pa.table({
            "bucket": pa.array(np.arange(buckets), pa.int32()), "sets": lists(names[who].view(np.int64), cuts),
            "sizes": lists(sizes[who], cuts), "counts": lists(counts, cuts), "grams": lists(codes, ends)})
        return parcels.filter(pa.array(np.diff(cuts) > 0))

    return find


def _whole_sets(percent: int):
    """The function that puts sets together and keeps those that can be linked."""

    def gather(table: pa.Table) -> pa.Table:
        values = lambda name: pc.list_flatten(table[name]).to_numpy()
        sets, counts, grams = values("sets"), values("counts"), values("grams")
        names, at, same = np.unique(sets, return_index=True, return_inverse=True)
        sizes = values("sizes")[at]
        owners = np.repeat(same, counts)
        kept = np.bincount(owners, minlength=len(names)) * 100 >= sizes * percent
        grams, owners = grams[kept[owners]], owners[kept[owners]]
        order = np.lexsort((grams, owners))
        ends = np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=len(names))[kept])))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[order]))
        return pa.table({"set": names[kept], "size": sizes[kept], "grams": lists})

    return gather


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of sorted sets by the name of their first set."""
    block, sets, total = 0, BLOCK_SETS, 0
    for batch in batches:
        names = batch.column(0).to_numpy()
        out = np.empty(len(batch), np.int64)
        for i, size in enumerate(pc.list_value_length(batch.column(2)).to_pylist()):
            if sets >= BLOCK_SETS or total + size > BLOCK_GRAMS:
                block, sets, total = int(names[i]), 0, 0
            out[i], sets, total = block, sets + 1, total + size
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], names=[*batch.schema.names, "block"])


@dataclass
class _Node:
    """A path without branches, the sets that end there, and what lies below."""

    grams: frozenset
    last: int
    depth: int
    ends: list[int] = field(default_factory=list)
    below: list[_Node] = field(default_factory=list)
    longest: int = 0
    smallest: int = 0


def _trie(sets: list[np.ndarray], sizes: list[int]) -> list[_Node]:
    """The trie of ordered sets, as its first nodes."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
    top = _Node(frozenset(), -1, 0)
    todo = [(top, 0, len(order))]
    while todo:
        node, low, high = todo.pop()
        while low < high and len(sets[order[low]]) == node.depth:
            node.ends.append(order[low])
            low += 1
        while low < high:
            first = sets[order[low]]
            # All sets that go on with the same n-gram are neighbours.
            end = low + 1
            while end < high and sets[order[end]][node.depth] == first[node.depth]:
                end += 1
            other = sets[order[end - 1]]
            most = min(len(first), len(other))
            differ = np.flatnonzero(first[node.depth: most] != other[node.depth: most])
            depth = node.depth + int(differ[0]) if len(differ) else most
            path = first[node.depth: depth]
            child = _Node(frozenset(path.tolist()), int(path[-1]), depth)
            child.longest = max(len(sets[i]) for i in order[low:end])
            child.smallest = min(sizes[i] for i in order[low:end])
            node.below.append(child)
            todo.append((child, low, end))
            low = end
    return top.below


def _walk(trie: list[_Node], grams: np.ndarray, size: int, sizes: list[int], percent: int) -> Iterator[int]:
    """All sets of the trie that overlap enough with the given one."""
    own = frozenset(grams.tolist())
    todo = [(node, 0) for node in trie]
    while todo:
        node, overlap = todo.pop()
        overlap += len(own & node.grams)
        left = len(grams) - int(np.searchsorted(grams, node.last, side="right"))
        if (100 + percent) * (overlap + min(left, node.longest - node.depth)) < percent * (size + node.smallest):
            continue
        for i in node.ends:
            if (100 + percent) * overlap >= percent * (size + sizes[i]):
                yield i
        todo += [(child, overlap) for child in node.below]


def _links(percent: int):
    """The function that joins the sets of a pair of blocks."""

    def join(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        names = table["set"].to_numpy()
        blocks = table["block"].to_numpy()
        sizes = table["size"].to_pylist()
        lists = table["grams"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        values, edges = lists.values.to_numpy(), lists.offsets.to_numpy()
        sets = [values[edges[i]: edges[i + 1]] for i in range(len(names))]
        here = np.flatnonzero(blocks == low)
        own_sizes = [sizes[i] for i in here]
        trie = _trie([sets[i] for i in here], own_sizes)
        group = list(range(len(names)))

        def root(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        links = []
        for i in np.flatnonzero(blocks == high):
            for k in _walk(trie, sets[i], sizes[i], own_sizes, percent):
                a, b = root(int(i)), root(int(here[k]))
                if a != b:
                    group[a] = b
                    links.append((int(names[i]), int(names[here[k]])))
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return join


def set_links(docs: DataFrame, text: str, ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between names of different sets, enough to connect all groups.

    Hash ranges are as many as ``spark.sql.shuffle.partitions``, which should
    grow with the input as for any other shuffle.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = (
        _packed_grams(docs, text, ngram, buckets)
        .groupBy("bucket").applyInArrow(_shared_grams(buckets), PARCEL)
        .groupBy("bucket").applyInArrow(_whole_sets(percent), "set long, size long, grams array<long>")
    )
    shared = cut(shared, "shared")
    start = [F.get("grams", F.lit(i)) for i in range(4)]
    sets = cut(
        shared.repartitionByRange(*start).sortWithinPartitions(*start)
        .mapInArrow(_blocks, "set long, size long, grams array<long>, block long"), "sets")
    # Fewer common n-grams than ``percent`` of either set are no link.
    rare = F.size("grams") - F.ceil(F.col("size") * percent / 100).cast("int") + 1
    keys = sets.select("set", "block", F.explode(F.slice("grams", -rare, rare)).alias("gram"))
    places = keys.groupBy("gram", F.col("block").alias("other")).agg(F.count("*").alias("n"))
    pairs = (
        keys.join(places, "gram").where("block <> other or n > 1")
        .select("set", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .distinct()
    )
    return pairs.join(sets, "set").groupBy("low", "high").applyInArrow(_links(percent), "a long, b long")


def duplicate_groups(docs: DataFrame, key: str, text: str = "text", ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """Every row of ``docs`` less its text, with n_shingles and component_id.

    component_id is the smallest ``key`` that links lead to, itself included.
    Texts with fewer words than ``ngram`` have one n-gram of all their words.
    Null texts and those without words have none and are linked with nothing.
    Rows that repeat, and equal texts under other keys, are in one group.
    """
    rows = cut(with_sets(docs, text, ngram).drop(text), "set-names")
    roots = cut(connected(set_links(docs, text, ngram, percent)), "groups")
    rows = rows.join(roots, (F.col("_set") == F.col("node")) & (F.col("n_shingles") > 0), "left")
    rows = rows.withColumn("_set", F.coalesce("root", "_set")).drop("node", "root")
    firsts = rows.where("n_shingles > 0").groupBy(F.col("_set").alias("_group")).agg(F.min(key).alias("component_id"))
    found = rows.drop("component_id").join(firsts, (F.col("_set") == F.col("_group")) & (F.col("n_shingles") > 0), "left")
    return found.withColumn("component_id", F.coalesce("component_id", key)).drop("_set", "_group")


def first_of_groups(docs: DataFrame, key: str, text: str = "text", ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest ``key``.

    Of several such rows one stays.  Rows whose texts have no words all stay.
    """
    name = F.xxhash64(text)
    groups = duplicate_groups(docs.select(key, text, name.alias("_text")), key, text, ngram, percent)
    kept = (
        groups.where("n_shingles > 0").groupBy("component_id")
        .agg(F.min(F.struct(F.col(key).alias("_key"), "_text")).alias("_kept")).select("_kept.*")
    )
    own = Window.partitionBy("_key", "_text").orderBy(F.lit(0))
    same = F.col(key).eqNullSafe(F.col("_key")) & (name == F.col("_text"))
    single = docs.join(kept, same).withColumn("_copy", F.row_number().over(own)).where("_copy = 1")
    empty = docs.where(~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return single.select(*[F.col(f"`{c}`") for c in docs.columns]).unionAll(empty)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its 5-word set and its group of near copies."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return duplicate_groups(docs, "doc_id").select("doc_id", "n_shingles", "component_id")
