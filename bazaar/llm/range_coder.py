"""Lossless coding of token ids by adaptive context mixing and a range coder.

A block of ids is coded on its own: all statistics start afresh in it.  For the
next id there are three predictions: what followed the last two ids before,
what followed the last id before, and how often every id was a surprise so far.
The coder first writes which of them holds, with frequencies mixed from how
reliable the first two have been; an id that neither predicts is then written by
its order-0 frequency.

A block is cut into lanes of equal length that are coded side by side and share
the statistics, because only long arrays are fast in numpy.  Encoding and
decoding run the same model code, so they cannot disagree.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
LANES = 8192  # at most, in a block
LEAST_STEPS = 64  # ids in a lane, unless the block has fewer
IDS = 1 << 16
STEP = 24  # added to a count
LIMIT = 1 << 20  # counts of reliability are halved from here
WORD, LEAST = U(32), U(1 << 32)  # bits of a word, and the least range kept
SHARE_BITS = U(16)
SHARES = 1 << 16  # of the range, that the outcomes of the guesses divide
LEVEL_BITS = 3
LEVELS = 1 << LEVEL_BITS  # of how sure a guess is
EAGER, PAUSE = 8, 8  # the sums of surprises are renewed in each of the first steps, then after so many
# The level after a wrong guess, for each level, then after a right one.
NEXT_LEVEL = np.array([*(i >> 1 for i in range(LEVELS)), *(min(i + 1, LEVELS - 1) for i in range(LEVELS))])


def _choose(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a`` where ``first`` holds, else ``b``: np.where for integers, but fast where neither is rare."""
    return b ^ ((a ^ b) & -first.astype(np.int64))


class _Coder:
    """Range coders of several lanes; ``words`` are 32 bits each, a row for each lane."""

    def __init__(self, words: np.ndarray, decoding: bool):
        n = len(words)
        self.words, self.decoding = words.reshape(-1), decoding
        self.first = np.arange(n) * words.shape[1]
        self.at = self.first.copy()  # next word of each lane
        self.range = np.full(n, (1 << 64) - 1, U)
        # Encoding, where the range begins; decoding, how far behind that the coded number lies.
        self.low = np.zeros(n, U)
        if decoding:
            self.low[:] = words[:, 0].astype(U) << WORD | words[:, 1]
            self.at += 2

    def narrow(self, lanes: np.ndarray | slice, share: np.ndarray, start: np.ndarray, count: np.ndarray) -> None:
        """Go on behind a symbol with ``count`` shares of the range, before which ``start`` come."""
        old, skipped, size = self.low[lanes], share * start, share * count
        if self.decoding:
            low = old - skipped
        else:
            low = old + skipped
            self._carry(self.at[lanes][low < old])
        self.low[lanes], self.range[lanes] = low, size
        move = np.flatnonzero(size < LEAST)
        lanes = move if isinstance(lanes, slice) else lanes[move]
        low, at = low[move], self.at[lanes]
        if self.decoding:
            self.low[lanes] = low << WORD | self.words[at]
        else:
            self.words[at] = low >> WORD
            self.low[lanes] = low << WORD
        self.range[lanes] = size[move] << WORD
        self.at[lanes] = at + 1

    def _carry(self, at: np.ndarray) -> None:
        """Add one to the numbers that end before these words."""
        while len(at):
            at = at - 1
            self.words[at] += np.uint32(1)
            at = at[self.words[at] == 0]

    def finish(self) -> None:
        """Write the one word that, followed by zeros, lies in the range."""
        last = self.low + (LEAST - U(1))
        self._carry(self.at[last < self.low])
        self.words[self.at] = last >> WORD
        self.at += 1


class _Followers:
    """The id that last followed each context, and how sure that is."""

    def __init__(self):
        self.known = np.zeros(IDS, np.int32)  # id * LEVELS + level: small enough to stay in the processor's cache
        self.outcomes = np.ones((LEVELS, 3), np.int64)

    def look(self, context: np.ndarray) -> None:
        self.context, found = context, self.known[context].astype(np.int64)
        self.guess, self.level = found >> LEVEL_BITS, found & (LEVELS - 1)

    def learn(self, value: np.ndarray, right: np.ndarray) -> None:
        """Go up a level after a right guess and down after a wrong one; an unsure guess is replaced."""
        kept = _choose(self.level > 1, self.guess, value)
        self.known[self.context] = (kept << LEVEL_BITS) + NEXT_LEVEL[self.level + (right.astype(np.int64) << LEVEL_BITS)]

    def count(self, outcomes: np.ndarray) -> None:
        """Add what came of the guesses, by level."""
        self.outcomes += STEP * outcomes
        if self.outcomes.max() > LIMIT:
            self.outcomes = (self.outcomes >> 1) | 1


class _Surprises:
    """How often each id came unforeseen.  The sums are renewed every few steps."""

    def __init__(self):
        self.counts, self.new, self.steps = np.ones(IDS, np.int32), [], 0

    def renew(self) -> None:
        if self.steps < EAGER or self.steps % PAUSE == 0:
            if self.new:
                self.counts += (STEP * np.bincount(np.concatenate(self.new), minlength=IDS)).astype(np.int32)
                self.new = []
            self.ends = np.cumsum(self.counts, dtype=np.int32)
            self.sizes, self.total = self.counts.copy(), U(self.ends[-1])
        self.steps += 1

    def search(self, places: np.ndarray) -> np.ndarray:
        """Which id each place belongs to; places in order are found much faster."""
        ordered = np.sort(places * LANES + np.arange(len(places)))
        out = np.empty(len(places), np.int64)
        out[ordered & (LANES - 1)] = np.searchsorted(self.ends, (ordered // LANES).astype(np.int32), side="right")
        return out


def _code(coder: _Coder, ids: np.ndarray) -> None:
    """Code ``ids`` (steps x lanes), or fill them in."""
    every = slice(None)
    one, two, surprises = _Followers(), _Followers(), _Surprises()
    last, before = np.zeros(ids.shape[1], np.int64), np.zeros(ids.shape[1], np.int64)
    for row in ids:
        two.look((last * 40503 + before * 30011 >> 2) & (IDS - 1))
        one.look(last)
        # How often each outcome is expected, for every pair of levels: few numbers, looked up by all lanes.
        ends = np.cumsum((two.outcomes[:, None] + one.outcomes).reshape(-1, 3), axis=1)
        ends = ends * (SHARES - 3) // ends[:, 2:] + [1, 2, 3]
        starts = np.concatenate([np.zeros_like(ends[:, :1]), ends[:, :2]], axis=1)
        pair = (two.level << LEVEL_BITS) + one.level
        share = coder.range >> SHARE_BITS
        if coder.decoding:
            first, second = ends[:, 0].astype(U), ends[:, 1].astype(U)
            outcome = (coder.low >= share * first[pair]).astype(np.int64) + (coder.low >= share * second[pair])
            value = _choose(outcome == 0, two.guess, one.guess)
        else:
            value = row.astype(np.int64)
            outcome = (two.guess != value) * (2 - (one.guess == value).astype(np.int64))
        came = pair * 3 + outcome
        coder.narrow(every, share, starts.reshape(-1).astype(U)[came], (ends - starts).reshape(-1).astype(U)[came])
        miss = np.flatnonzero(outcome == 2)
        if len(miss):
            surprises.renew()
            share = coder.range[miss] // surprises.total
            if coder.decoding:
                places = np.minimum(coder.low[miss] // share, surprises.total - U(1))
                value[miss] = surprises.search(places.astype(np.int64))
            new = value[miss]
            size = surprises.sizes[new]
            coder.narrow(miss, share, (surprises.ends[new] - size).astype(U), size.astype(U))
            surprises.new.append(new)
        if coder.decoding:
            row[:] = value
        seen = np.bincount(came, minlength=3 * LEVELS * LEVELS).reshape(LEVELS, LEVELS, 3)
        one.count(seen.sum(axis=0))
        two.count(seen.sum(axis=1))
        one.learn(value, one.guess == value)
        two.learn(value, two.guess == value)
        before, last = last, value


def _shape(count: int) -> tuple[int, int]:
    """(steps, lanes) of a block of ``count`` ids."""
    steps = max(-(-count // LANES), min(count, LEAST_STEPS))
    return steps, -(-count // steps)


def encode_blocks(ids: np.ndarray, block: int) -> list[bytes]:
    """Code ids below 65536 in blocks of ``block`` ids; the last may be shorter.

    A coded block has the number of 32-bit words of every lane, then all words.
    """
    out = []
    for at in range(0, len(ids), block):
        part = ids[at: at + block]
        steps, lanes = _shape(len(part))
        padded = np.zeros(steps * lanes, np.uint16)
        padded[: len(part)] = part
        # An id takes two steps, each of which writes one word at most.
        coder = _Coder(np.zeros((lanes, 2 * steps + 1), np.uint32), decoding=False)
        _code(coder, np.ascontiguousarray(padded.reshape(lanes, steps).T))
        coder.finish()
        counts = coder.at - coder.first
        used = np.arange(len(coder.words) // lanes) < counts[:, None]
        out.append(counts.astype("<u4").tobytes() + coder.words[used.reshape(-1)].astype("<u4").tobytes())
    return out


def decode_blocks(blocks: list[bytes], total: int, block: int) -> np.ndarray:
    """The ``total`` ids that ``encode_blocks`` has coded."""
    out = np.empty(total, np.uint16)
    for i, data in enumerate(blocks):
        part = out[i * block: (i + 1) * block]
        steps, lanes = _shape(len(part))
        counts = np.frombuffer(data, "<u4", lanes)
        words = np.zeros((lanes, int(counts.max()) + 1), np.uint32)
        words[np.arange(words.shape[1]) < counts[:, None]] = np.frombuffer(data, "<u4", offset=4 * lanes)
        ids = np.empty((steps, lanes), np.uint16)
        _code(_Coder(words, decoding=True), ids)
        part[:] = ids.T.reshape(-1)[: len(part)]
    return out
