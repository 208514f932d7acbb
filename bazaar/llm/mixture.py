"""Mixing sources to target weights in blocks of equal length.

The words of a source, document after document, are cut into blocks of a fixed
length.  Every source gets a number of slots in the mix by its target.  All
slots are dealt over the output in pseudorandom order, which draws a
multinomial number of each source's slots for every output shard while the
totals stay exact.  A source's slots walk through its blocks in an order of its
own, so that no block is taken again before all have been taken, and the blocks
are joined by their index.

Everything is DataFrame functions.  Orders are permutations that are computed
for one index at a time ("swap or not": each round pairs the indexes and swaps
a pair or not by a hash), so nothing is sorted and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.prefix_sums import with_running_totals
from bazaar.session import cut

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5  # words of the mix by words of the input
MOST = 2  # times that a source may be repeated
BLOCK = 128  # words of a block
SHARD_SLOTS = 8192  # blocks of an output shard
ROUNDS = 12


def permuted(index: Column, size: Column, key: Column, back: bool = False) -> Column:
    """Place of ``index`` in a pseudorandom order of 0 .. size - 1; ``back`` undoes it."""

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(key, turn) - x, size)
        chance = F.xxhash64(turn, key, F.greatest(x, other))
        return F.when(chance.bitwiseAND(F.lit(1)) == 1, other).otherwise(x)

    rounds = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    return F.aggregate(F.array(*[F.lit(r) for r in rounds]), index.cast("long"), swap)


def source_targets(docs: DataFrame, source: str, size: str) -> DataFrame:
    """Per source: number, size, target, blocks, slots and first slot.

    Sources in order of code points, null last, weigh WEIGHTS in turn.  A
    target above MOST times its source's size is cut to that, and what is cut
    goes to the other sources by their weights, until none is above.
    """
    every = Window.partitionBy(F.lit(0))
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.sum(size).cast("long").alias("source_size"))
    number = F.row_number().over(every.orderBy(F.col("_source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    sizes = sizes.withColumn("source_no", number).withColumn(
        "_weight", F.element_at(weights, F.col("source_no") % len(WEIGHTS) + 1))
    # Sources reach their limit in order of size by weight.  If those before
    # one are at their limits, it and the later ones share the rest by weight;
    # the first that stays within its limit tells the level for all later ones.
    ratio = every.orderBy(F.col("source_size") / F.col("_weight"), "source_no")
    full = F.coalesce(
        F.sum("source_size").over(ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * MOST
    open_weight = F.sum("_weight").over(ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * SHARE - full) / open_weight
    limit = F.col("source_size") * MOST / F.col("_weight")
    sizes = sizes.withColumn("_level", F.when(level <= limit, level)).withColumn("_limit", limit)
    reached = F.min(F.when(F.col("_level").isNotNull(), F.struct("_limit", "source_no", "_level"))).over(every)
    target = F.least(reached["_level"] * F.col("_weight"), F.col("source_size") * float(MOST))
    sizes = sizes.withColumn("target", F.coalesce(target, F.lit(0.0)))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("source_size") / BLOCK).cast("long"))
    slots = F.round(F.try_divide(F.col("blocks") * F.col("target"), F.col("source_size"))).cast("long")
    sizes = sizes.withColumn("slots", F.coalesce(slots, F.lit(0)))
    earlier = every.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("slots").over(earlier), F.lit(0))
    return sizes.withColumn("first_slot", first).select(
        "_source", "source_no", "source_size", "target", "blocks", "slots", "first_slot")


def draw_slots(sources: DataFrame, seed: int = 0) -> DataFrame:
    """All slots of the mix: shard, slot, source_no and block.

    Slots of one shard hold each source in multinomial numbers.
    """
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    step = max(1, total // 1024)
    # A source covers a run of ranks; equal joins on coarse steps find it.
    steps = F.sequence(
        (F.col("first_slot") / step).cast("long"),
        ((F.col("first_slot") + F.col("slots") - 1) / step).cast("long"))
    runs = sources.where("slots > 0").select("*", F.explode(steps).alias("_step"))
    slots = (
        sources.sparkSession.range(total)
        .withColumnRenamed("id", "slot")
        .withColumn("_rank", permuted(F.col("slot"), F.lit(total), F.lit(seed)))
        .withColumn("_step", (F.col("_rank") / step).cast("long"))
        .join(runs, "_step")
        .where("_rank >= first_slot and _rank < first_slot + slots")
    )
    turn = (F.col("_rank") - F.col("first_slot")) % F.col("blocks")
    return slots.select(
        (F.col("slot") / SHARD_SLOTS).cast("long").alias("shard"),
        "slot",
        "source_no",
        permuted(turn, F.col("blocks"), F.col("source_no") + seed + 1).alias("block"),
    )


def times_taken(block: Column, seed: int = 0) -> Column:
    """How many slots ``draw_slots`` gives to a block, from its source's columns."""
    turn = permuted(block, F.col("blocks"), F.col("source_no") + seed + 1, back=True)
    more = (turn < F.col("slots") % F.col("blocks")).cast("long")
    return F.floor(F.col("slots") / F.col("blocks")) + more


def count_words(text: str) -> Column:
    """Number of words of a text column; a null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def place_words(docs: DataFrame, source: str, order: list[str]) -> DataFrame:
    """Add the source's columns, and ``before``: words of the source before the row.

    ``docs`` has a column ``size`` with its number of words.
    """
    sources = source_targets(docs, source, "size")
    placed = with_running_totals(docs, "size", order, [source])
    return placed.join(sources, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes.

    Repeated rows count for themselves; an empty or null text takes part with
    no words.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", count_words("text").alias("size"))
    placed = cut(place_words(docs, "source", ["doc_id", "size"]), "placed")
    sources = placed.groupBy(
        "source_no", "source_size", "target", "blocks", "slots", "first_slot").agg(F.count("*"))
    block = F.explode(F.sequence(
        F.floor(F.col("before") / BLOCK), F.floor((F.col("before") + F.col("size") - 1) / BLOCK)))
    pieces = placed.where("size > 0").select("source_no", "position", "before", "size", block.alias("block"))
    start, end = F.col("block") * BLOCK, F.col("block") * BLOCK + BLOCK
    pieces = pieces.withColumn(
        "words", F.least(end, F.col("before") + F.col("size")) - F.greatest(start, F.col("before")))
    taken = (
        pieces.join(draw_slots(sources), ["source_no", "block"])
        .groupBy("source_no", "position")
        .agg(F.sum("words").alias("taken"))
    )
    return placed.join(taken, ["source_no", "position"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, text: str, source: str, order: list[str]) -> DataFrame:
    """The documents as the mix takes them, one row per time.

    A row has those words, with the blanks after them, that are taken so many
    times; rows without any are left out.  So a text that is taken as a whole
    stays as it is, and one that is taken one and a half times comes whole and
    then in part.
    """
    columns = docs.columns
    sized = docs.withColumn("size", count_words(text))
    placed = place_words(sized, source, order)
    first = F.floor(F.col("before") / BLOCK)
    last = F.floor((F.col("before") + F.greatest(F.col("size"), F.lit(1)) - 1) / BLOCK)
    times = F.transform(F.sequence(first, last), lambda b: times_taken(b))
    placed = placed.where("size > 0").withColumn("_times", times).withColumn("_first", first)
    placed = placed.withColumn("_time", F.explode(F.sequence(F.lit(1), F.greatest(F.array_max("_times"), F.lit(1)))))
    placed = placed.where(F.array_max("_times") >= F.col("_time"))
    words = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    at = lambda i: F.floor((F.col("before") + i) / BLOCK) - F.col("_first") + 1
    some = F.array_join(F.filter(words, lambda _, i: F.element_at("_times", at(i).cast("int")) >= F.col("_time")), "")
    whole = F.array_min("_times") >= F.col("_time")
    return placed.withColumn(text, F.when(whole, F.col(text)).otherwise(some)).select(*columns)
