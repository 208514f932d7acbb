"""Words of whole texts, found and hashed for many rows at once.

The text jobs split millions of texts into words and compare runs of words.
Doing that per row in Python is slow, so the helpers here work on the UTF-8
bytes of a whole Arrow column: one table look-up tells separators from word
bytes, and prefix sums of a polynomial give every word a 64-bit hash.

A word hash is sum(value[byte] * BASE**i) over the word's bytes, modulo 2**64,
then mixed; equal words have equal hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1
# Bytes of text worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 2 << 20

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & MASK, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, grown on demand."""

    up = _powers(BASE, 1)
    down = _powers(pow(BASE, -1, 1 << 64), 1)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            cls.up, cls.down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """The words of some consecutive rows.

    first_row: number of the first row within the column.
    counts: words per row.  starts, ends: byte positions in ``data``.
    hashes: a 64-bit hash per word.
    """

    first_row: int
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """Where each row's words start, and the end."""
        return np.concatenate(([0], np.cumsum(self.counts)))

    @property
    def rows(self) -> np.ndarray:
        """Row (from 0 in this part) of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and row offsets; nulls have no bytes."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data, offsets


def parts(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``most`` bytes, or of one longer row."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        end = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
        end = min(max(end, at + 1), rows)
        yield at, end
        at = end


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    n = len(data)
    up, down = _Powers.get(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(VALUES[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(column: pa.Array, separators: bytes = BLANKS, lower: bool = True) -> Iterator[Words]:
    """Words of every row, in parts of bounded size that cover all rows in order."""
    data, offsets = text_bytes(column)
    is_word = np.ones(256, dtype=bool)
    is_word[np.frombuffer(separators, dtype=np.uint8)] = False
    for a, b in parts(offsets):
        low, own = int(offsets[a]), offsets[a: b + 1] - offsets[a]
        part = data[low: int(offsets[b])]
        if lower:
            part = LOWER[part]
        n = len(part)
        inside = np.zeros(n + 1, dtype=bool)
        inside[:n] = is_word[part]
        # A word starts after a separator or at the start of a row.
        begins = inside[:n].copy()
        begins[1:] &= ~inside[: n - 1] if n else begins[1:]
        cuts = own[:-1][own[:-1] < n]
        begins[cuts] = inside[cuts]
        stops = inside[:n] & ~inside[1:]
        lasts = own[1:][own[1:] > 0] - 1
        stops[lasts] = inside[lasts]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes = hash_spans(part, starts, ends)
        counts = np.diff(np.searchsorted(starts, own))
        yield Words(a, counts, starts, ends, hashes, part)


def windows(found: Words, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a row.

    Returns (hash, row, position of the first word).  With ``short``, a row of
    fewer words, but not none, gives one run of all its words, with the hash
    that the same words have as a run of their own number.
    """
    hashes, counts, offsets = found.hashes, found.counts, found.offsets
    n = len(hashes)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(min(size, n)):
        total[: n - i] += hashes[i:] * np.uint64(pow(BASE, i + 1, 1 << 64))
    left = np.repeat(offsets[1:], counts) - np.arange(n)
    keep = left >= size
    if short:
        for row in np.flatnonzero((counts > 0) & (counts < size)):
            a, b = offsets[row], offsets[row + 1]
            value = sum(int(h) * pow(BASE, i + 1, 1 << 64) for i, h in enumerate(hashes[a:b]))
            total[a] = value & MASK
            keep[a] = True
    at = np.flatnonzero(keep)
    return mix(total[at]), found.rows[at], at
