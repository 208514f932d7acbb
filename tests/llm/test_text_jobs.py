"""The text jobs against brute force, on small rows invented for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from bazaar.llm import (
    decontaminate,
    language,
    licences,
    line_runs,
    mixture,
    near_duplicates,
    quality,
    range_coder,
    shards,
    suffix_tree,
    token_files,
    word_ids,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score double"


def text_of(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("ab cd ef gh ij kl mn op qr st uv wx".split()) + str(rng.randrange(60)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with nulls, empty and short ones, copies and repeated rows."""
    rng = random.Random(4)
    base = [text_of(rng, n) for n in (1, 3, 5, 60, 80, 120, 400)]
    texts = [None, "", " \n\t", *base, *base[3:5]]
    for text in base[3:]:
        for edits in (1, 2, 4, 30):
            words = text.split()
            for i in rng.sample(range(len(words)), edits):
                words[i] = "X"
            texts.append("\n".join(words))
    out = [(i, t, f"s{i % 4}" if i % 5 else None, 0.5) for i, t in enumerate(texts)]
    return [*out, out[3], out[6]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_are_those_of_brute_force(docs, no_docs, rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for k, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[k])
    expected = sorted((r[0], len(s), rows[g][0]) for r, s, g in zip(rows, sets, group, strict=True))
    found = near_duplicates.duplicate_groups(docs.select("doc_id", "text"), "doc_id")
    assert sorted(tuple(r) for r in found.select("doc_id", "n_shingles", "component_id").collect()) == expected
    kept = near_duplicates.first_of_groups(docs, "doc_id")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({e[2] for e in expected})
    assert near_duplicates.duplicate_groups(no_docs.select("doc_id", "text"), "doc_id").count() == 0


def test_benchmark_passages_cover_short_and_long_items(spark, docs, rows):
    items = [("long", " ".join(rows[8][1].split()[10:40])), ("short", " ".join(rows[7][1].split()[3:6])), ("none", None), ("blank", " ")]
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    spans = {r.doc_id: (r.hit_spans, r.hit_items) for r in found.collect()}
    assert spans[8] == ([10, 40], ["long"])
    assert ([3, 6], ["short"]) == spans[7]
    assert spans[0] == ([], [])
    in_blocks = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=1)
    assert {r.doc_id: (r.hit_spans, r.hit_items) for r in in_blocks.collect()} == spans


def test_shards_are_contiguous_and_balanced(spark, no_docs):
    sizes = spark.range(1000).selectExpr("id", "id % 7 + 1 AS size")
    found = shards.balanced_shards(sizes, 4, "size", ["id"]).orderBy("id").collect()
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    totals = Counter()
    for r in found:
        totals[r.shard] += r.size
    assert max(totals.values()) - min(totals.values()) <= 14
    for shard in range(4):
        slots = [r.slot for r in found if r.shard == shard]
        assert slots == list(range(len(slots)))
    assert shards.balanced_shards(no_docs.selectExpr("doc_id AS id", "1 AS size"), 4, "size", ["id"]).count() == 0


def test_slots_and_times_taken_agree(spark):
    docs = spark.createDataFrame([("a", 5000), ("b", 900), (None, 300), ("c", 0)], "source string, size long")
    sources = mixture.source_targets(docs, "source", "size")
    targets = {r["_source"]: (r.source_size, r.target) for r in sources.collect()}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * 6200)
    assert all(t <= 2 * s for s, t in targets.values())
    drawn = Counter((r.source_no, r.block) for r in mixture.draw_slots(sources).collect())
    blocks = sources.where("blocks > 0").selectExpr("*", "explode(sequence(0L, blocks - 1)) AS block")
    times = blocks.select("source_no", "block", mixture.times_taken(blocks["block"]).alias("n")).collect()
    assert {(r.source_no, r.block): r.n for r in times if r.n} == dict(drawn)


def test_mixed_texts_keep_their_words(docs, no_docs):
    mixed = mixture.repeat_documents(docs, "text", "source", ["doc_id", "size"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in mixed.collect():
        assert row.text == texts[row.doc_id] or set(row.text.split()) <= set(texts[row.doc_id].split())
    assert mixture.repeat_documents(no_docs, "text", "source", ["doc_id", "size"]).count() == 0


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, list(range(65536))[::9], [1, 2, 3, 65535] * 900])
def test_range_coder_round_trip(ids):
    blocks = range_coder.encode_blocks(np.array(ids, np.int64), 512)
    assert range_coder.decode_blocks(blocks, len(ids), 512).tolist() == ids


def test_range_coder_ends_its_lanes_in_one_word():
    ids = np.random.default_rng(5).geometric(0.01, 50_000)
    blocks = range_coder.encode_blocks(ids, 1 << 20)
    assert np.array_equal(range_coder.decode_blocks(blocks, len(ids), 1 << 20), ids)
    share = np.bincount(ids)[np.unique(ids)] / len(ids)
    assert sum(map(len, blocks)) * 8 < -1.18 * np.log2(share) @ share * len(ids)


def test_token_files_hold_the_tokenizers_ids(docs, rows):
    import zlib

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows]
    expected = sorted((i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    found = token_files.through_files(docs).orderBy("start").collect()
    assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in found] == expected
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]


def test_pieces_of_words_are_encoded_once_and_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), word_ids.TextEncoder(path)
    learnt, learn = [], encoder._learn
    encoder._learn = lambda data, starts, *rest: learnt.append(len(starts)) or learn(data, starts, *rest)
    # Made up, so that letters, endings, signs and added tokens meet in every way.
    bits = ["'s", "'T", "'re", "''", "L'LL", "é", "É", "e\u0301", "ß", "×", "\u0085", "\x1c", "\x00", "<|endoftext|>", "<|", "|>",
            "9", "12", "²", "İ", "Σ", "中", "_", "--", "Bc", "the", "%%%", " ", " ", "\n", "\u00a0"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(3000)] + [None, ""]
    for column in (pa.array(texts), pa.array(texts[::-1])):
        found = [row.tolist() for ids, counts in encoder.encode(column, 1) for row in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in column.to_pylist()]
    learnt.clear()
    words = [a + b + c for a in ("apple", "Apple", "APPLE") for b in ("", "-", "7") for c in ("Pear", "pear.", "PEAR!")]
    assert sum(len(counts) for _, counts in encoder.encode(pa.array(words), 1)) == len(words)
    assert sum(learnt) <= 7  # apple, pear, applepear and signs, not 27 words


def test_known_pieces_take_little_memory():
    encoder = word_ids.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tables = sum(a.nbytes for a in (encoder.hashes, encoder.starts, encoder.counts))
    assert tables + 2 * word_ids.KNOWN <= 48_000_000  # in every Python process of an executor


def test_repeated_passages_go_from_later_texts(spark, no_docs):
    rng = random.Random(1)
    passage = "\n".join(text_of(rng, 20) for _ in range(3))
    own = [text_of(rng, 30) for _ in range(4)]
    data = [(1, f"{own[0]}\n{passage}"), (2, f"{passage}\n\n{own[1]}"), (3, f"{own[2]}\n{passage}\n{own[3]}\n{passage}"), (4, None), (5, "")]
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(spark.createDataFrame(data, "doc_id long, text string"), "doc_id").collect()}
    assert found == {1: data[0][1], 2: f"\n{own[1]}", 3: f"{own[2]}\n{own[3]}", 4: None, 5: ""}
    assert line_runs.remove_repeated_runs(no_docs, "doc_id").count() == 0


def without_repeats(data, least):
    """Words that stay of each row, by comparing all runs of ``least`` words."""
    seen, out = set(), []
    for key, text in sorted(data, key=lambda r: r[0]):
        found, gone = (text or "").split(), set()
        for i in range(len(found) - least + 1):
            run = tuple(found[i: i + least])
            if run in seen:
                gone.update(range(i, i + least))
            seen.add(run)
        out.append((key, [w for i, w in enumerate(found) if i not in gone]))
    return out


def test_repeated_passages_go_wherever_lines_break(spark):
    """Invented texts that share passages just under and over the limit, inside lines of their own."""
    rng = random.Random(12)
    shared = [text_of(rng, n).split() for n in (11, 12, 13, 30, 90)]
    data = [(0, "a " * 40), (1, None), (2, ""), (3, text_of(rng, 20_000))]
    for i in range(4, 120):
        found = text_of(rng, rng.randrange(30)).split()
        for part in rng.sample(shared, 2):
            low = rng.randrange(len(part) // 2)
            found += part[low:] if rng.random() < 0.5 else part
            found += text_of(rng, rng.randrange(4)).split()
        data.append((i, "".join(w + rng.choice(" \n") for w in found)))
    data += [(200, data[3][1]), (201, data[9][1]), (202, data[9][1] + " é"), (203, " ".join(data[3][1].split()[5000:5100]))]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in data], "doc_id long, text string, id int, key int, removed_spans int").repartition(5)
    found = line_runs.remove_repeated_runs(docs, "doc_id", least=12)
    assert found.columns == ["doc_id", "text", "id", "key", "removed_spans"]
    rows = found.orderBy("doc_id").collect()
    assert [(r.doc_id, (r.text or "").split()) for r in rows] == without_repeats(data, 12)
    assert {(r.id, r.key) for r in rows} == {(1, 2)}
    texts = dict(data)
    assert all(r.text == texts[r.doc_id] for r in rows if not r.removed_spans)


def test_suffix_tree_learns_what_follows(spark):
    rng = random.Random(2)
    data = [(i, " ".join("the cat sat" if rng.random() < 0.5 else text_of(rng, 1) for _ in range(60)), i % 5 > 0) for i in range(200)]
    docs = spark.createDataFrame([*data, (900, None, False)], "doc_id long, text string, trains boolean")
    found = suffix_tree.score(docs, "doc_id", "text", "trains")
    held = found.where("not trains and n_tokens > 1").agg({"score": "sum", "base_score": "sum"}).first()
    assert held["sum(score)"] > 0.9 * held["sum(base_score)"] > held["sum(base_score)"]
    assert found.where("doc_id = 900").first().n_tokens == 1


def suffix_tree_scores(data):
    """Scores by plain counting of all contexts."""
    ends = [(i, [*(t or "").split(), "</s>"], trains) for i, t, trains in data]
    n = Counter(tuple(w[i - k: i + 1]) for _, w, trains in ends if trains for i in range(len(w)) for k in range(3) if i >= k)
    total, different = sum(c for r, c in n.items() if len(r) == 1), sum(len(r) == 1 for r in n)
    gain, given = Counter(), Counter()
    for run, c in n.items():
        if len(run) > 1 and c > 1:
            shorter = n[run[1:]] / (n[run[1:-1]] if len(run) == 3 else total)
            gain[run[:-1]] += c * np.log(c / n[run[:-1]] / shorter) - 6
            given[run[:-1]] += c - 0.75
    out = {}
    for key, w, _ in ends:
        out[key] = 0
        for i in range(len(w)):
            base = np.log10((n[(w[i],)] + 1) / (total + different + 1))
            context = next((c for c in (tuple(w[i - 2: i]) if i > 1 else (), (w[i - 1],) if i else ()) if c and gain[c] > 0), None)
            if context:
                seen, left = n[(*context, w[i])], max(1 - given[context] / n[context], 1e-12)
                base = np.log10((seen - 0.75 if seen > 1 else 0) / n[context] + left * 10 ** base)
            out[key] += base
    return out


def test_suffix_tree_counts_every_follower(spark):
    rng = random.Random(8)
    data = [(i, " ".join(rng.choice(["a b c", "a d", "b c e", text_of(rng, 1)]) for _ in range(rng.randrange(70))), i % 4 > 0) for i in range(150)]
    docs = spark.createDataFrame([*data, (900, None, True)], "doc_id long, text string, trains boolean").repartition(5)
    found = {r.doc_id: r.score for r in suffix_tree.score(docs, "doc_id", "text", "trains").collect()}
    assert found == pytest.approx(suffix_tree_scores([*data, (900, None, True)]))
    assert suffix_tree.score(docs.limit(0), "doc_id", "text", "trains").count() == 0


def test_suffix_tree_keeps_rare_followers_of_a_large_corpus(spark):
    rng = random.Random(9)
    filler = [f"w{i}" for i in range(50_000)]
    data = [(i, " ".join([*rng.choices(filler, k=5000), "rare pair"]) if i < 5 else " ".join(rng.choices(filler, k=5000)), True) for i in range(200)]
    docs = spark.createDataFrame([*data, (900, "rare pair", False)], "doc_id long, text string, trains boolean")
    row = suffix_tree.score(docs, "doc_id", "text", "trains").where("doc_id = 900").first()
    assert row.score > row.base_score + 4


def test_languages_of_held_out_texts(spark, no_docs):
    rng = random.Random(3)
    sounds = {"aa": "tha ing ere ond", "bb": "üsch eit ung zen", "cc": "ção eau ñez oui"}
    data = [(i, " ".join("".join(rng.choices(sounds[k].split(), k=3)) for _ in range(25)), k) for i in range(120) for k in sounds]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 3 > 0"))
    odd = spark.createDataFrame([(-1, None, "aa"), (-2, "12 !!", "aa")], docs.schema)
    found = language.identify(docs.where("doc_id % 3 = 0").unionAll(odd), model).collect()
    assert all(r.lang_pred == ("und" if r.doc_id < 0 else r.lang) for r in found)
    assert {r.lang_pred for r in language.identify(docs, language.fit(no_docs.selectExpr("*", "'x' AS lang"))).collect()} == {"und"}


def test_unlearnt_languages_are_rejected_and_short_texts_kept(spark):
    """Languages of invented syllables; the third is never learnt."""
    rng = random.Random(6)
    sounds = {"aa": "tha ing ere ond wes lom", "bb": "üsch eit ung zen kra pfu", "cc": "qvo xij zyk wgu jbo hqe"}

    def text(lang: str, words: int) -> str:
        return " ".join("".join(rng.choices(sounds[lang].split(), k=3)) for _ in range(words))

    known = [(i, text(k, rng.randrange(3, 80)), k) for i in range(150) for k in ("aa", "bb")]
    model = language.fit(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    data = [(i, text(k, n), k) for i in range(20) for k in sounds for n in (4, 30, 300)]
    found = language.identify(spark.createDataFrame(data, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_rejected == (r.lang == "cc") for r in found)


def test_quality_counts_and_verdict(spark):
    rng = random.Random(5)
    data = [(i, text_of(rng, 80) if i % 2 else "!! ".join(text_of(rng, 80).upper().split())) for i in range(200)]
    docs = spark.createDataFrame([*data, (900, None), (901, "a # b\na # b\n")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 100)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.judge(docs, quality.fit(docs, labels)).collect()}
    assert all(found[i].kept == bool(i % 2) for i in range(100, 200))
    assert (found[901].n_words, found[901].n_symbols, found[901].n_dup_lines, found[901].n_repeat_words) == (6, 2, 1, 6)
    assert found[900].base_failed and not found[900].kept


def test_licence_notices_are_found_among_prose(spark):
    rng = random.Random(6)
    notices = {1: ("Released under the MIT License.", "MIT"), 2: ("Licensed under CC BY-NC 4.0.", "CC-BY-NC")}
    data = [(i, "\n".join([text_of(rng, 20), notices.get(i, (text_of(rng, 6), ""))[0], text_of(rng, 9)])) for i in range(40)]
    docs = spark.createDataFrame([*data, (90, None), (91, "")], "doc_id long, text string")
    found = licences.find_notices(docs, "doc_id").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(1, 1, "MIT"), (2, 1, "CC-BY-NC")}


def test_a_frequent_word_is_sent_once_for_each_segment():
    runs = suffix_tree._runs(np.full(100_000, 7, np.uint64), np.array([60_000, 40_000]))
    sent = suffix_tree._pieces(0, runs.keys, np.full(3, 100_000), None, 4)
    assert sum(sent["size"].to_pylist()) == 3
