"""Spelling variants, token counts and token alignment, against plain versions of each.

All texts are made up for these tests, odd characters and tokenizer marks included.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from bazaar.llm import spelling, token_alignment, token_counts
from bazaar.llm.units import spaced_parts

SCHEMA = "doc_id long, text string, n_tokens string, word string, length int"
PARTS = [
    "a", "b", " ", "  ", "\n", "\t", "é", "ß", "1", "23", "'s", "'ll", "<|endoftext|>", "<|endof", "</s>", "漢", "　",
    "🙂", ".", "--", "\x00", "\x1c", "\x85", "the", " the", "꟎", "\xa0", "ﬁ", "\r\n", "İ", "é", " letters", "Zürich"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(16))) for _ in range(400)]
    return [None, "", " ", "▁ is a mark", *odd, *odd[:20], "abcab" * 3000, " ".join(odd) * 20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with further columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_parts_join_to_the_text(texts):
    assert all("".join(spaced_parts(t)) == t for t in texts if t)


def test_token_counts_are_those_of_the_library(docs, texts, folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = token_counts.with_token_counts(docs, path, limit=9).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit, row.word) == (len(text.encode()), n, n > 9, "y")


def plain_alignment(first: list, second: list) -> list:
    """Groups of two lists of (id, bytes), by walking along both."""
    groups, at, other = [([], [])], [0, 0], 0
    first, second = list(first), list(second)
    while first or second:
        side = 0 if first and (at[0] <= at[1] or not second) else 1
        number, token = (first, second)[side].pop(0)
        groups[-1][side].append(number)
        at[side] += len(token)
        if at[0] == at[1]:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_equals_walking_along_both(docs, texts, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [os.path.join(folder, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    sides = [token_alignment.ByteTokens(paths[0]).bytes, token_alignment.PieceTokens(paths[1]).bytes]
    groups, held = {}, Counter()
    for i, text in enumerate(texts):
        whole = f" {text}"
        ids = [first.encode(whole, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        pairs = [[(n, side[n]) for n in numbers] for side, numbers in zip(sides, ids, strict=True)]
        if any(b"".join(t for _, t in p) != whole.encode() for p in pairs):
            pairs = [[], []]
        groups[i] = plain_alignment(*pairs)
        held.update({(a, b) for g in groups[i] for a in g[0] for b in g[1]})
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    found = token_alignment.aligned_texts(docs, *paths).collect()
    assert len(found) == len(texts)
    for row in found:
        own = groups[row.doc_id]
        links = [(a, b) for g in own for a in g[0] for b in g[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        assert tuple(row)[1:] == (
            sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(links),
            sum(held[link] == most[link[0]] for link in links), sum(held[link] for link in links),
            sha256(text.encode()).hexdigest() if text else "")


def test_links_of_large_groups_are_complete():
    rng = np.random.default_rng(1)
    of_a, of_b = np.repeat([0, 1, 2], [3, 90, 2]), np.repeat([0, 1, 2], [2, 80, 1])
    a, b = rng.integers(0, 9, len(of_a)), rng.integers(0, 9, len(of_b))
    pair, group, times = token_alignment.linked_pairs(a, b, of_a, of_b)
    found = Counter()
    for key, n in zip(zip(pair.tolist(), group.tolist(), strict=True), times.tolist(), strict=True):
        found[key] += n
    assert found == Counter((int(x) * token_alignment.PAIR + int(y), int(g)) for x, g in zip(a, of_a, strict=True)
                            for y, h in zip(b, of_b, strict=True) if g == h)


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes a to b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    forms = {}
    for word, n in counts.items():
        others = sorted((w for w in counts if near(word, w)), key=lambda w: (-counts[w], w))
        form = others[0] if others and counts[others[0]] >= 10 * n else None
        forms[word] = form, len(others)
    out = {}
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        out[word] = form, root, counts[word], n_near, counts.get(form)
    return out


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(900)}
    words |= {"x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 149}
    counts = {w: rng.choice([2, 3, 30, 300, 3000]) for w in words}
    monkeypatch.setattr(spelling, "GROUP", 100)
    found = spelling.spelling_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == plain_variants(counts)
    assert len(found) == len(counts)


def test_near_words_in_small_indexes(monkeypatch):
    rng = random.Random(6)
    words = np.array(sorted({"".join(rng.choice("ab") for _ in range(rng.choice([7, 8]))) for _ in range(400)}), object)
    short = np.array([w for w in words if len(w) == 7], object)
    monkeypatch.setattr(spelling, "INDEXED", 70)
    monkeypatch.setattr(spelling, "AT_ONCE", 10)
    found = Counter()
    for start, end in ((0, 2), (2, 4), (4, 7)):
        a, b = spelling.near_words(short, words, 7, start, end)
        found.update(zip(short[a], words[b], strict=True))
    assert found == Counter((a, b) for a in short for b in words if near(a, b))


def test_words_and_slips(spark):
    texts = [None, "", "ÉCOLE Straßen-Ordnung ordnung 12", "x" * 40 + " Ordnung", *["Ordnungen Zusammenhang"] * 60]
    docs = spark.createDataFrame([(i or None, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    expected = Counter()
    for i, text in enumerate(texts):
        for run in ("".join(c if c.isascii() and c.isalpha() or "\xc0" <= c <= "\xff" else " " for c in text or "")).split():
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i or ''}:{word}".encode())
            expected[word[: h % len(word)] + word[h % len(word) + 1:] if h % 31 == 0 else word] += 1
    found = spelling.vocabulary(spelling.with_slips(spelling.words_of(docs)), shortest=0, fewest=1).collect()
    assert {r.word: r.n for r in found} == {w: n for w, n in expected.items() if w}
    assert any(w not in ("zusammenhang", "ordnungen") and w[:3] in ("zus", "ord") for w in expected)


def test_empty_tables(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    paths = [os.path.join(folder, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_counts.with_token_counts(none, paths[0]).count() == 0
    assert token_alignment.aligned_texts(none, *paths).count() == 0
    assert spelling.spelling_variants(spelling.vocabulary(spelling.words_of(none.select("text")))).count() == 0
