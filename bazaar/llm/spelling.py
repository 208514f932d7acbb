"""Spelling variants: words one letter apart, and the common word each rare one stands for.

Near words are found by a bit-sliced index.  For every place and letter a bitset
says which words of the vocabulary have that letter there.  A word is compared with
64 others at once by going through its letters: one set holds the words that agree
so far, others those that agree but for one replaced or one inserted letter.  For
inserted letters the index is read one place farther on.

Comparing all words with all would grow with the square of the vocabulary.  So a word
is cut into three stretches.  Two near words agree outside the stretch in which they
first differ, and only words that agree there meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import cut

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
STRETCHES = 3
GROUP = 10_000  # words of the vocabulary for each part that the words of one length are dealt to
INDEXED = 1 << 15  # words in one index
AT_ONCE = 1 << 18  # 64-bit sets worked on at once
NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a row per run of letters of each text, in lower case, as ``word``."""
    runs = F.regexp_extract_all(lower_ascii(F.col(f"`{text}`")), F.lit(WORD), F.lit(0))
    return docs.select("*", F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """(word, n): words of at least ``shortest`` letters that occur at least ``fewest`` times."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= fewest)


def _letters(words: np.ndarray, length: int) -> np.ndarray:
    """Code points of words, one row each, 0 after a word's end."""
    return words.astype(f"U{length}").view(np.uint32).reshape(len(words), length)


def _index(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Bitsets over the words, by place and letter."""
    n = -(-len(codes) // 64) * 64
    padded = np.zeros((n, codes.shape[1]), np.uint32)
    padded[: len(codes)] = codes
    bits = [np.packbits(padded[:, at] == letters[:, None], axis=1, bitorder="little") for at in range(codes.shape[1])]
    return np.stack(bits).view(np.uint64)


def near_words(short: np.ndarray, words: np.ndarray, length: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``words`` are one edit from which of ``short``, as two arrays of places.

    ``short`` have ``length`` letters, ``words`` as many or one more.  Only pairs
    that first differ from letter ``start`` on and before ``end`` are given.
    """
    if start == end:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    queries, found = _letters(short, length), ([], [])
    letters = np.unique(queries)
    queries = np.searchsorted(letters, queries)
    for first in range(0, len(words), INDEXED):
        codes = _letters(words[first: first + INDEXED], length + 1)
        index = _index(codes, letters)
        longer = np.packbits(np.pad(codes[:, length] != 0, (0, -len(codes) % 64)), bitorder="little").view(np.uint64)
        filled = np.packbits(np.pad(np.ones(len(codes), bool), (0, -len(codes) % 64)), bitorder="little").view(np.uint64)
        step = max(1, AT_ONCE // len(filled))
        for low in range(0, len(queries), step):
            some = queries[low: low + step]
            same = np.broadcast_to(filled, (len(some), len(filled)))  # agree so far
            replaced = np.zeros_like(same)  # agree but for one letter
            inserted = same  # agree but for one letter more
            before, through = same, np.zeros_like(same)  # agree up to the start and up to the end
            for at in range(length):
                here, next_one = index[at, some[:, at]], index[at + 1, some[:, at]]
                replaced = (replaced & here) | (same & ~here)
                same = same & here
                inserted = (inserted & next_one) | same
                before = same if at + 1 == start else before
                through = same if at + 1 == end < length else through
            hits = ((replaced & ~longer) | (inserted & longer)) & before & ~through
            rows, columns = np.nonzero(hits)
            bits = np.unpackbits(hits[rows, columns].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            which, bit = np.nonzero(bits)
            found[0].append(rows[which] + low)
            found[1].append(columns[which] * 64 + bit + first)
    return np.concatenate(found[0]), np.concatenate(found[1])


def _near_in_group(key: tuple, group: pa.Table) -> pa.Table:
    """Per word of a group: how many near words it has there, and the most frequent of them."""
    length, stretch = key[0].as_py(), key[1].as_py()
    words, counts = np.array(group["word"].to_pylist(), object), group["n"].to_numpy()
    order = np.lexsort([words, -counts])  # the most frequent first, then the smallest
    words, counts = words[order], counts[order]
    short = np.flatnonzero(np.array([len(w) == length for w in words], bool))
    if not len(short):
        return NEAR.empty_table()
    a, b = near_words(words[short], words, length, length * stretch // STRETCHES, length * (stretch + 1) // STRETCHES)
    a = short[a]
    longer = np.array([len(w) > length for w in words], bool)[b]
    one, other = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    best = np.full(len(words), len(words))
    np.minimum.at(best, one, other)
    n_near = np.bincount(one, minlength=len(words))
    has = np.flatnonzero(n_near)
    return pa.table([words[has], n_near[has], counts[best[has]], words[best[has]]], NEAR)


def with_near_words(vocab: DataFrame) -> DataFrame:
    """Add n_near (words one inserted, deleted or replaced letter away) and the most
    frequent of them: near and near_n, null without any.

    ``vocab`` has each word once, with its frequency n.
    """
    size = vocab.count()
    # A word meets words of its own length and of one letter more or less, each time as
    # one of ``length`` letters or of one more.
    placed = vocab.select(
        "word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")).select(
        "*", F.explode(F.array(*map(F.lit, range(STRETCHES)))).alias("stretch"))
    # What follows the stretch is taken from the right, where one letter more in it shifts nothing.
    before = F.expr(f"left(word, int(length * stretch div {STRETCHES}))")
    after = F.expr(f"right(word, int(length - length * (stretch + 1) div {STRETCHES}))")
    groups = placed.withColumn("part", F.pmod(F.xxhash64(before, after), F.lit(max(1, size // GROUP))))
    found = groups.groupBy("length", "stretch", "part").applyInArrow(
        _near_in_group, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best"))
    return vocab.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.col("_best.near").alias("near"), (-F.col("_best.less")).alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: where following ``form`` from word to word ends; the word itself without a form.

    Each round doubles the way that has been followed.
    """
    links = cut(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = cut(links.join(further, "root", "left"), "word-roots")
        links = joined.select("word", F.coalesce("_next", "root").alias("root"))
        if joined.where("_next is not null").isEmpty():
            break
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(vocab: DataFrame, times: int = 10) -> DataFrame:
    """For each word the form that it is probably a misspelling of.

    The form is the near word of largest n (of equals the smallest in code-point
    order), if that n is at least ``times`` the word's.  Returns word, form, root
    (the form's form, and so on), n, n_near and form_n.  An empty vocabulary gives
    no rows.
    """
    near = with_near_words(vocab)
    takes = F.col("near_n") >= times * F.col("n")
    forms = cut(near.select("word", "n", "n_near", F.when(takes, F.col("near")).alias("form"),
                            F.when(takes, F.col("near_n")).alias("form_n")), "word-forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def with_slips(words: DataFrame, key: str = "doc_id", every: int = 31) -> DataFrame:
    """Leave a letter out of one in ``every`` different words of a document.

    The crc32 of key and word says which word and which letter, so that reruns agree.
    A null key counts as empty.
    """
    name = F.concat(F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")), F.lit(":"), F.col("word"))
    at = (F.col("_hash") % F.length("word")).cast("int")
    shorter = F.concat(F.substring(F.col("word"), F.lit(1), at), F.substring(F.col("word"), at + 2, F.length("word")))
    return words.withColumn("_hash", F.crc32(name.cast("binary"))).withColumn(
        "word", F.when(F.col("_hash") % every == 0, shorter).otherwise(F.col("word"))).drop("_hash")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the long words of all documents, some of which lose a letter first."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    long_words = words_of(docs).where(F.length("word") >= 7).drop("text")
    return spelling_variants(cut(vocabulary(with_slips(long_words)), "vocabulary"))
