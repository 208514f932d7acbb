"""How many tokens a byte-level BPE tokenizer makes of each text, without the ids.

A piece of text starts as one symbol a byte.  The adjacent pair that was learnt
first is merged again and again, and every merge leaves one symbol less.  Pairs
wait in a heap by rank and place, symbols are linked to their neighbours, so that
a piece of n bytes takes n log n steps however long it is.
"""

from __future__ import annotations

import json
import os
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField

from bazaar.llm.frames import with_arrow_columns
from bazaar.llm.units import BYTE_CHARACTERS, PIECES, spaced_parts

REMEMBERED = 700_000  # parts of text, and pieces, whose counts a task keeps
LONGEST = 100  # characters from which on a part is not kept
# Below this character all versions of Unicode agree on what is a letter or a number.
SETTLED = "\u0558"
SPLIT = regex.compile(PIECES)


class _Remembered(dict):
    """Counts by text, worked out when first asked for; starts afresh when full."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, text: str) -> int:
        found = self.count(text)
        if len(text) < LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = found
        return found


class TokenCounter:
    """Counts tokens as the tokenizers library does for a byte-level BPE file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        model, added = saved["model"], saved["added_tokens"]
        splitter = saved["pre_tokenizer"] or {}
        if (saved["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or model.get("dropout") or model.get("ignore_merges")
                or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        names = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(names)) if names else None
        self.symbols = model["vocab"]
        self.byte_symbols = [self.symbols[c] for c in BYTE_CHARACTERS]
        self.pairs = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.pairs[self.symbols[left], self.symbols[right]] = rank, self.symbols[left + right]
        self.pieces = _Remembered(self.count_piece)
        self.parts = _Remembered(self.count_part)

    def count_piece(self, piece: str) -> int:
        """Symbols left of a piece when no pair can be merged any more."""
        pairs, symbols = self.pairs, [self.byte_symbols[b] for b in piece.encode()]
        left = size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        # A heap entry is rank * size + place of the pair's left symbol.
        heap = [pairs[pair][0] * size + at for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in pairs]
        heapify(heap)
        while heap:
            rank, at = divmod(heappop(heap), size)
            right = after[at]
            if right == size:
                continue
            found = pairs.get((symbols[at], symbols[right]))
            if found is None or found[0] != rank:
                continue  # one of the two has been merged since
            symbols[at], symbols[right] = found[1], None
            left -= 1
            follower = after[at] = after[right]
            if follower < size:
                before[follower] = at
                new = pairs.get((found[1], symbols[follower]))
                if new:
                    heappush(heap, new[0] * size + at)
            leader = before[at]
            if leader >= 0:
                new = pairs.get((symbols[leader], found[1]))
                if new:
                    heappush(heap, new[0] * size + leader)
        return left

    def count_part(self, part: str) -> int:
        if part.isascii() or max(part) < SETTLED:
            return sum(map(self.pieces.__getitem__, SPLIT.findall(part)))
        return sum(self.pieces[part[a:b]] for _, (a, b) in self.split(part))

    def count(self, text: str) -> int:
        """Tokens of a text; an added token's own string counts as one."""
        texts = self.added.split(text) if self.added else [text]
        return len(texts) - 1 + sum(sum(map(self.parts.__getitem__, spaced_parts(t))) for t in texts)


_counters: dict[str, TokenCounter] = {}


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is a byte-level BPE file of the tokenizers library that every
    executor can read.  A null or empty text has no bytes and no tokens.  Rows that
    repeat are counted each, columns of the new names are replaced, and an empty
    table stays empty.
    """

    def counts(batch: pa.RecordBatch) -> list[pa.Array]:
        counter = _counters.get(tokenizer) or _counters.setdefault(tokenizer, TokenCounter(tokenizer))
        texts = batch.column(batch.schema.get_field_index(text))
        found = pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())
        return [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), found, pc.greater(found, limit)]

    return with_arrow_columns(docs, [
        StructField("n_bytes", LongType()), StructField("n_tokens", LongType()),
        StructField("over_limit", BooleanType())], counts)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed a context of 1024 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
