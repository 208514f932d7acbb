"""Token ids of whole texts, for tokenizers that never join words across blanks.

Texts are cut into units, many rows at once, and every different unit is encoded
once.  A unit is a word between blanks.  Many tokenizers lower-case a text and then
encode its runs of letters, its digits and its runs of signs one by one; for those
these pieces are the units, of which far fewer differ.  Words with characters that
are neither ASCII nor accented Latin letters still go to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bazaar.llm.units import BYTE_CHARACTERS
from bazaar.llm.words import BLANKS, LOWER, hash_spans, parts, text_bytes

CHUNK = 1 << 20  # bytes of text worked on at once
KNOWN = 6_000_000  # ids of known units that a Python process keeps, from task to task
PLACES = 1 << 21  # known units that can be looked up

BLANK, LETTER, DIGIT, SIGN, WHOLE = range(5)
# The kind of each byte: where words are units, and where pieces are.
WORD_KINDS = np.full(256, WHOLE, np.uint8)
WORD_KINDS[[*BLANKS]] = BLANK
PIECE_KINDS = WORD_KINDS.copy()
PIECE_KINDS[0x21:0x7F] = SIGN
PIECE_KINDS[0x30:0x3A] = DIGIT
# U+00C0 to U+00FF are 0xC3 and another byte; two of them, 0x97 and 0xB7, are signs.
PIECE_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x97), *range(0x98, 0xB7), *range(0xB8, 0xC0), 0xC3]] = LETTER
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]
BYTE_CODES = np.array([ord(c) for c in BYTE_CHARACTERS], "<u2")


def encodes_pieces(saved: dict) -> bool:
    """Whether a tokenizer's file has it lower-case texts, then encode the matches of PATTERN."""
    splitters = (saved["pre_tokenizer"] or {}).get("pretokenizers", [])
    steps = (saved["normalizer"] or {}).get("normalizers", [])
    return (
        steps == [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
        and [s["type"] for s in splitters] == ["Split", "ByteLevel"]
        and splitters[0] == {"type": "Split", "pattern": {"Regex": PATTERN}, "behavior": "Removed", "invert": True}
        and not splitters[1]["add_prefix_space"] and not splitters[1]["use_regex"]
        and not saved["post_processor"] and not saved["truncation"] and not saved["padding"] and not saved["model"]["dropout"]
        and all(t["content"].startswith("<|") for t in saved["added_tokens"]))


def _keep_whole(kind: np.ndarray, rows: np.ndarray) -> None:
    """Give all bytes of a word the kind WHOLE if one has it; ``rows`` are the bytes where rows start, and the end."""
    cuts = np.union1d(np.flatnonzero(kind == BLANK), rows)
    found = np.unique(np.searchsorted(cuts, np.flatnonzero(kind == WHOLE), side="right"))
    starts, ends = cuts[found - 1], cuts[found]
    change = np.zeros(len(kind) + 1, np.int8)
    change[starts + (kind[starts] == BLANK)] += 1
    change[ends] -= 1
    kind[np.cumsum(change[:-1], dtype=np.int8) > 0] = WHOLE


def _join_endings(data: np.ndarray, kind: np.ndarray, begins: np.ndarray, fresh: np.ndarray) -> None:
    """Let an apostrophe that begins a piece take an ending such as 's or 'll with it."""
    at = np.flatnonzero((data[:-1] == ord("'")) & begins[:-1] & (kind[:-1] == SIGN) & (kind[1:] == LETTER) & ~fresh[1:])
    for ending in ENDINGS:
        hits = at[at + len(ending) < len(data)]
        for i, byte in enumerate(ending, 1):
            hits = hits[(data[hits + i] == byte) & ~fresh[hits + i]]
        begins[hits + 1] = False
        after = hits + len(ending) + 1
        begins[after[after < len(data)]] = True


def units(column: pa.Array, kinds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut all rows into units, in parts of bounded size that cover all rows in order.

    Gives the part's bytes, starts, ends and hashes of its units, which of them are
    whole words, and how many units come before each row and before the end.
    """
    data, offsets = text_bytes(column)
    for a, b in parts(offsets, CHUNK):
        rows, part = offsets[a: b + 1] - offsets[a], data[int(offsets[a]): int(offsets[b])]
        kind = kinds[part]
        if kinds is PIECE_KINDS:
            kind[:-1][(part[:-1] == ord("<")) & (part[1:] == ord("|"))] = WHOLE  # may begin an added token
            if (kind == WHOLE).any():
                _keep_whole(kind, rows)
            lower = LOWER[part]
            lower[1:][(part[:-1] == 0xC3) & (part[1:] < 0x9F)] += 0x20
            part = np.where(kind == WHOLE, part, lower)
        fresh = np.zeros(len(part) + 1, bool)
        fresh[rows] = True
        fresh = fresh[:-1]
        begins = fresh | (kind == DIGIT)
        begins[1:] |= kind[1:] != kind[:-1]
        if kinds is PIECE_KINDS:
            _join_endings(part, kind, begins, fresh)
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(part))
        kept = kind[starts] != BLANK
        starts, ends = starts[kept], ends[kept]
        yield part, starts, ends, hash_spans(part, starts, ends), kind[starts] == WHOLE, np.searchsorted(starts, rows)


def _second_places(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(PLACES)).astype(np.int64)


class TextEncoder:
    """Encodes whole texts with a file of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        with open(path, encoding="utf-8") as file:
            self.kinds = PIECE_KINDS if encodes_pieces(json.load(file)) else WORD_KINDS
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts = np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.int32)
        self.counts, self.ids = np.zeros(PLACES, np.int32), np.empty(0, np.uint16)

    def encode(self, column: pa.Array, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, ids per row) of all rows of a text column, with the id ``end`` after each row."""
        for data, starts, ends, hashes, whole, offsets in units(column, self.kinds):
            if len(self.ids) > KNOWN:
                self._forget()
            places = (hashes >> np.uint64(32)).astype(np.int64) % PLACES
            missed = np.flatnonzero(self.hashes[places] != hashes)
            places[missed] = _second_places(hashes[missed])
            counts, first = self.counts[places], self.starts[places]
            new = missed[(self.hashes[places[missed]] != hashes[missed])]
            if len(new):
                different, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
                at = new[at]
                new_counts, new_first = self._learn(data, starts[at], ends[at], whole[at])
                counts[new], first[new] = new_counts[which], new_first[which]
                # A unit takes its second place if the first is taken; there the last one stays.
                at = (different >> np.uint64(32)).astype(np.int64) % PLACES
                at = np.where(self.counts[at] == 0, at, _second_places(different))
                self.hashes[at], self.counts[at], self.starts[at] = different, new_counts, new_first
            before = np.concatenate(([0], np.cumsum(counts)))
            ids = self.ids[np.repeat(first - before[:-1], counts) + np.arange(before[-1])]
            row_ends = before[offsets[1:]]
            yield np.insert(ids, row_ends, end), np.diff(row_ends, prepend=0) + 1

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode some units; return how many ids each has, and from where in ``self.ids``."""
        raw, symbols = data.tobytes(), BYTE_CODES[data].tobytes().decode("utf-16-le")
        spans = [*zip(starts.tolist(), ends.tolist(), whole.tolist(), strict=True)]
        words = [raw[a:b].decode() for a, b, is_whole in spans if is_whole]
        encoded = iter(self.tokenizer.encode_batch_fast(words, add_special_tokens=False))
        ids, counts = [], []
        for a, b, is_whole in spans:
            found = next(encoded).ids if is_whole else [t.id for t in self.merge(symbols[a:b])]
            ids += found
            counts.append(len(found))
        counts, flat = np.array(counts, np.int64), np.array(ids, np.int64)
        if len(flat) and flat.max() > 0xFFFF:
            raise ValueError("ids above 65535 do not fit this format")
        first = np.cumsum(counts) - counts + len(self.ids)
        self.ids = np.concatenate([self.ids, flat.astype(np.uint16)])
        return counts, first
