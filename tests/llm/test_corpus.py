"""Operators on training text, against brute force on small made-up texts.

The texts are invented for the tests.  They include nulls, empty and very long texts,
repeated rows and columns named like those that the operators use themselves.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from rollbucket.llm import decontamination, kneser_ney, language_id, maxent_lm, near_duplicates
from rollbucket.llm import packing, quality_rules, queries, sharding, token_counts, toxicity

ENGLISH = "the of and to in is that it was for on are with as his they be at one have this from".split()
GERMAN = "der die und das ist nicht mit auf für eine über dem wird sich auch nach große straße schön".split()
SPACE_WORD = r"[^\x20\x09-\x0D]+"
FOLDER = os.environ.get("TOKENIZER_DIR", "")
VOCABULARY = os.path.join(FOLDER, "word_bpe_49k.json")


def low(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "A.", "One two", "é" * 5000, "x " * 3000, "Don't £5, <|endoftext|> Σ. ab§ c,"]
    for i in range(80):
        words = ENGLISH if i % 2 else GERMAN
        text = " ".join(rng.choice(words) + rng.choice(["", "", ",", "."]) for _ in range(rng.randrange(20, 200)))
        texts += [text] * (1 + (i % 10 == 0)) + ([text.replace("the", "a", 1)] if i % 7 == 0 else [])
    texts += ["same line\nsame line\nother\nsame line", "w " + "a b c d e f g h " * 4]
    return [(i if i else None, text, "en" if i % 2 else "de", i, "mine") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # ``n_words``, ``_row`` and ``features`` clash with names that operators use.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, features string").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.filter("false")


def test_packing_is_an_exact_round_trip(documents, nothing, rows):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    pieces = packing.packed(documents, path, window=256).toPandas()
    tokenizer = Tokenizer.from_file(path)
    assert pieces.groupby("sequence_id").length.sum().max() <= 256
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == np.cumsum([0, *part.length[:-1]]).tolist()
    for doc_id, text, *_ in rows[1:]:
        mine = pieces[pieces.doc_id == doc_id].sort_values("start")
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(mine.token_ids), "<u4").tolist() == want
        assert set(mine.doc_tokens) == {len(want)}
    assert packing.packed(nothing, path).count() == 0


def test_cuts_cost_least():
    rng = random.Random(3)
    for _ in range(50):
        places = [0, *np.cumsum([rng.randrange(1, 8) for _ in range(9)]).tolist()]
        penalties = [0, *[rng.choice([0.0, 2.0, 5.0]) for _ in range(9)]]

        def least(end):
            return 0 if not end else min(least(start) + 12 - places[end] + places[start] + penalties[end]
                                         for start in range(end) if places[end] - places[start] <= 12)

        cuts = packing.best_cuts(places, penalties, 12)
        cost = sum(12 - places[b] + places[a] + penalties[b] for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == 9 and cost == least(9)


def test_quality_counts(spark, documents, nothing, rows):
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(20)], "doc_id long, quality int")
    found = quality_rules.with_quality(documents, labels).toPandas()
    for text, *counts in found[["text", *quality_rules.COUNTS]].values.tolist():
        words = re.findall(SPACE_WORD, text or "")
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        repeated = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 8)}
        lines = Counter(line for line in (text or "").split("\n") if re.search(SPACE_WORD, line))
        assert counts == [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                          sum(lines.values()) - len(lines), len(repeated)]
    assert quality_rules.with_quality(nothing, labels).count() == 0
    assert quality_rules.with_quality(documents, labels.filter("false")).count() == len(rows)


def test_quality_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(400):
        words = [rng.choice(ENGLISH) for _ in range(60)]
        good, toxic = int(i % 4 > 0), int(i % 5 == 0)
        if not good:
            words = [w + "$$%" for w in words]
        if toxic:  # made-up insults
            words[rng.randrange(50)] = rng.choice(["Blorgface", "snerkling"])
            words[rng.randrange(50)] = "blorgface"
        rows.append((i, " ".join(words)))
        if i < 300:
            labels.append((i, good, toxic))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    judged = quality_rules.with_quality(documents, labels).filter("doc_id >= 300").collect()
    assert all(r["kept"] == (r["doc_id"] % 4 > 0) for r in judged if not r["base_failed"])
    scored = toxicity.with_toxicity(documents, labels).filter("doc_id >= 300").collect()
    assert sum((r["toxicity"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scored) >= 98
    assert toxicity.with_toxicity(documents.filter("false"), labels).count() == 0


def test_token_counts_are_those_of_the_best_segmentation(documents, rows):
    scores = {"▁": -3.0, "▁th": -2.0, "e": -1.5, "th": -2.5, "he": -1.9, "▁the": -4.5, "r": -1.0, "er": -1.2}

    def best(path):
        table = [(0.0, 0)]
        for end in range(1, len(path) + 1):
            size = len(path[end - 1].encode())
            options = [(table[end - 1][0] - 20 * size, table[end - 1][1] + size)]
            options += [(table[s][0] + scores[path[s:end]], table[s][1] + 1) for s in range(end) if path[s:end] in scores]
            table.append(max(options, key=lambda x: x[0]))
        return table[-1][1]

    words = sorted({w for _, text, *_ in rows for w in (text or "").split() if len(w) < 50})
    assert dict(token_counts.TrieCounts(scores)(words)) == {w: best("▁" + w) for w in words}
    counted = token_counts.with_token_counts(documents, os.path.join(FOLDER, "piece_bpe_32k.model"))
    assert counted.filter("text is null").first()["n_tokens"] == 0 and counted.count() == len(rows)


@pytest.mark.parametrize("block_words", [10_000, 20])
def test_item_passages(spark, documents, rows, block_words):
    sample = [text for _, text, *_ in rows if text and len(text.split()) > 30]
    items = [(str(i), " ".join(text.split()[5:5 + n]).upper()) for i, (text, n) in
             enumerate(zip(sample * 2, [4, 13, 20, 2, 13, 30, 1, 25] * 3))] + [(None, "One, TWO"), ("z", None), ("y", "?")]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for name, text in items:
        words = re.findall(word, low(text))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(name or "null")
    found = decontamination.with_item_passages(
        documents, spark.createDataFrame(items, "item_id string, text string"), block_words=block_words)
    found = found.select("text", "found", decontamination.hit_words().alias("n_hit"),
                         decontamination.without_passages("text", "found").alias("rest")).collect()
    for row in found:
        words, hit, names = re.findall(word, low(row["text"])), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[tuple(words[i:i + size])]
        assert (row["found"]["n_words"], row["n_hit"], row["found"]["items"]) == (len(words), len(hit), sorted(names))
        assert re.findall(word, low(row["rest"])) == [w for i, w in enumerate(words) if i not in hit]


def test_language_model_scores(documents, nothing, rows):
    scored = maxent_lm.with_scores(documents, F.col("doc_id") % 3 != 0, head_words=10).toPandas()
    split = {i: re.findall(SPACE_WORD, low(text)) + ["\n"] for i, text, *_ in rows}
    counts = Counter(w for i, words in split.items() if i and i % 3 for w in words)
    size = sum(counts.values())
    for row in scored.dropna(subset="doc_id").itertuples():
        words = split[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), size)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (size + len(counts) + 1)) for w in words))
    held = scored[(scored.doc_id % 3 == 0) & (scored.n_known > scored.n_tokens / 2)]
    assert held.score.sum() > held.base_score.sum() and (scored.score <= 0).all()
    assert maxent_lm.with_scores(nothing, F.lit(True)).count() == 0
    assert maxent_lm.with_scores(documents, F.lit(False)).count() == len(rows)


def test_language_model_tells_phrases_from_shuffled_words(spark):
    rng = random.Random(3)
    # Made-up prose of fixed phrases, and the same words in random order.
    phrases = ["at this one", "from that have", "they be his", "with the as", "it was for", "are on in"]
    prose = [" ".join(rng.choice(phrases) for _ in range(60)) for _ in range(300)]
    mixed = [" ".join(rng.sample(text.split(), 180)) for text in prose[250:]]
    documents = spark.createDataFrame(list(enumerate(prose + mixed)), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in maxent_lm.with_scores(documents, F.col("doc_id") < 250).collect()}
    assert all(score[i] > score[i + 50] + 20 for i in range(250, 300))


def test_branch_chances_of_all_words_add_up():
    rng = np.random.default_rng(4)
    weights = rng.normal(size=(70_001 + maxent_lm.NODES, maxent_lm.BRANCHES)).astype(np.float32)
    every = np.arange(maxent_lm.CLASSES)
    before, skip = (np.full(len(every), rng.integers(1, 2**63), np.uint64) for _ in range(2))
    assert math.isclose((10 ** maxent_lm.class_chances(weights, every, before, skip)).sum(), 1, rel_tol=1e-4)
    sizes = rng.integers(1, 100, len(every)).astype(float)
    chances = 10 ** maxent_lm.class_chances(maxent_lm.first_weights(sizes, 70_001), every, before, skip)
    assert np.allclose(chances, sizes / sizes.sum(), rtol=0.02)


def test_near_duplicate_groups(documents, nothing, rows):
    def fingerprint(text):
        words = re.findall(SPACE_WORD, low(text))
        parts = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(p.encode(), seed=42) for p in parts]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    groups = near_duplicates.near_duplicate_groups(documents).toPandas()
    prints = {n: fingerprint(text) for _, text, _, n, _ in rows}
    assert {r.n_words: r.fingerprint % 2**64 for r in groups.itertuples()} == prints
    smallest = {n: n for n in prints}
    for _ in prints:
        for a in prints:
            smallest[a] = min(smallest[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    # Row 0 has no id; its group, that of texts without words, goes by the next one's.
    assert {r.n_words: r.component_id for r in groups.itertuples()} == {n: s or 1 for n, s in smallest.items()}
    assert groups.first_of_group.sum() == len(set(smallest.values()))
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("crowd", [1_000_000, 5])
def test_links_join_all_near_fingerprints(spark, crowd):
    rng = random.Random(crowd)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for _ in range(900)}
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = near_duplicates.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), crowd)
    found = {r["node"]: r["root"] for r in near_duplicates.connected(links).collect()}
    free, parts = {v for v, in signed}, []
    while free:
        part = front = {free.pop()}
        while front:
            front = {b for b in free if any(((a ^ b) % 2**64).bit_count() <= 2 for a in front)}
            free -= front
            part = part | front
        parts.append(part)
    assert all({found.get(v, v) for v in part} == {min(part)} for part in parts)


def test_perplexity(spark, documents, nothing, rows):
    labels = spark.createDataFrame([(i, 1) for i in range(9, 60)], "doc_id long, quality int")
    scored = kneser_ney.with_perplexity(documents, labels, VOCABULARY)
    assert scored.count() == len(rows) and scored.filter("perplexity is null or perplexity < 1").count() == 0
    assert kneser_ney.with_perplexity(nothing, labels, VOCABULARY).count() == 0
    assert kneser_ney.with_perplexity(documents, labels.filter("false"), VOCABULARY).filter("limit is null").count() == len(rows)


@pytest.mark.parametrize("head_pairs", [1_000_000, 40, 0])
def test_perplexity_is_that_of_a_plain_kneser_ney_model(spark, head_pairs):
    rng = random.Random(8)
    phrases = ["at this one", "from that have", "they be his", "with the as"]  # made-up prose of fixed phrases
    rows = [(i, "en", " ".join(rng.choice(phrases) for _ in range(40))) for i in range(300)]
    rows += [(i + 300, "en", " ".join(rng.sample(text.split(), 120))) for i, _, text in rows[:50]]
    rows += [(350, "en", "Zyqx the, vlorp 17 at this one"), (351, "en", "\u5b57 the")]
    labels = spark.createDataFrame([(i, 1) for i in range(250)], "doc_id long, quality int")
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r["doc_id"]: r for r in kneser_ney.with_perplexity(
        documents, labels, VOCABULARY, head_pairs=head_pairs).collect()}
    assert sum(found[i]["trusted_like"] for i in range(250, 300)) >= 45
    assert not any(found[i]["trusted_like"] for i in range(300, 350))

    tokenizer = Tokenizer.from_file(VOCABULARY)
    split = {i: ["|", *tokenizer.encode(text, add_special_tokens=False).ids, "|"] for i, _, text in rows}
    learnt = [r["doc_id"] for r in labels.filter("pmod(xxhash64(doc_id), 10) != 0").collect()]
    pairs = Counter(p for i in learnt for p in zip(split[i], split[i][1:]))
    kinds, size = Counter(b for _, b in pairs), tokenizer.get_vocab_size() + 1

    def taken_off(counts):
        n = Counter(counts.values())
        off = kneser_ney.discounts(n[1], n[2], n[3], n[4])
        return {key: off[min(count, 3)] for key, count in counts.items()}

    off, kinds_off = taken_off(pairs), taken_off(kinds)

    def chance(a, b):
        lower = (kinds[b] - kinds_off.get(b, 0) + sum(kinds_off.values()) / size) / len(pairs)
        total = sum(n for p, n in pairs.items() if p[0] == a)
        if not total:
            return lower
        spared = sum(off[p] for p in pairs if p[0] == a) / total
        return (pairs[a, b] - off.get((a, b), 0)) / total + spared * lower

    for i in (260, 310, 350, 351):
        bits = [-math.log2(chance(*p)) for p in zip(split[i], split[i][1:])]
        assert math.isclose(found[i]["perplexity"], 2 ** (sum(bits) / len(bits)), rel_tol=1e-9)


def test_every_text_is_held_to_a_limit(spark):
    rng = random.Random(9)
    texts = [("en", " ".join(rng.choice(ENGLISH) for _ in range(40))) for _ in range(200)]
    # Made-up junk in a language without trusted texts, and texts without words.
    texts += [("xx", "zq7#kx9$ vvq0@ " * 20), ("xx", texts[0][1]), ("en", None), ("en", " "), ("xx", "")]
    documents = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")
    found = kneser_ney.with_perplexity(documents, labels, VOCABULARY).filter("doc_id >= 200").orderBy("doc_id").collect()
    assert [r["trusted_like"] for r in found] == [False, True, False, False, False]
    assert all(r["limit"] for r in found)


def test_language(documents, nothing):
    found = language_id.with_language(documents.withColumn("lang", F.when(F.col("text").rlike("und|der"), "de").when(
        F.col("text").rlike("the|of"), "en")), learn_from=F.col("doc_id") % 3 > 0)
    held = found.filter("doc_id % 3 = 0 and lang is not null")
    assert held.filter("lang != lang_pred").count() <= 0.05 * held.count()
    assert {r["lang_pred"] for r in found.filter("text is null or trim(text) = ''").collect()} == {"und"}
    assert found.filter("lang_score not between 0 and 1").count() == 0
    assert language_id.with_language(nothing).count() == 0


def test_every_language_is_learnt_in_turns(spark):
    # Made up for the test: each label has a letter of its own.
    texts = [(i, f"l{i % 30}", f" {chr(0x4e00 + 50 * (i % 30))}{chr(0x4e01 + 50 * (i % 30))}" * 9) for i in range(90)]
    documents = spark.createDataFrame(texts, "doc_id long, lang string, text string")
    found = language_id.with_language(documents, languages=7).collect()
    assert all(r.lang_pred == r.lang for r in found)


@pytest.mark.parametrize("length, texts", [(30, 3000), (40_000, 2), (5, 1)])
def test_profiles_in_turns_are_those_of_one_table(monkeypatch, length, texts):
    rng = random.Random(length)
    some = ["".join(chr(rng.randrange(0x4e00, 0x9000)) for _ in range(length)) for _ in range(texts)]
    found, lettered = language_id.Profiles(16)(some)
    alone = [language_id.Profiles(16)([text])[0][0] for text in some[:3]]
    assert lettered.all() and np.allclose(found[:3], alone, atol=1e-2)
    monkeypatch.setattr(language_id, "_AT_ONCE", 10 ** 9)
    monkeypatch.setattr(language_id, "_DENSE", 10 ** 12)
    assert np.allclose(language_id.Profiles(16)(some[:200])[0], found[:200], atol=1e-2)


def test_a_text_measures_the_same_alone_and_among_others():
    # Made up for the test: "fool" and "idiot" stand for insults.
    texts = ["you fool", "", "idiot", "a b c d e f g h i you", "fool a-b", "-x y-", "x", " ", "Ü you idiot!", "f-o-o-l you"] * 3
    toxic = np.array(["fool" in t or "idiot" in t for t in texts]).astype(int)
    lexicon, you = toxicity.Lexicon(pa.array(texts), toxic), toxicity._second_person()
    measure = lambda some: toxicity.measured(pa.array(some), lambda block: toxicity.measures(block, lexicon, you))
    together = measure(texts)
    for i, text in enumerate(texts):
        alone = measure([text])
        assert all(alone[name][0] == together[name][i] for name in toxicity.MEASURES), text
    near = dict(zip(texts, together["lexicon_near_you"]))
    assert near["you fool"] == 0.5 and near["idiot"] == 0
    assert dict(zip(texts, together["obfuscated_rate"]))["f-o-o-l you"] == 3 / 5


def test_word_ids_are_those_of_the_tokenizer():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer, ids = Tokenizer.from_file(path), packing.word_ids(path)
    texts = ["H\u0331AUS T\u0308 J\u030c Y\u030a W\u030a", "ÉCOLE Straße ABC", "PLAIN text", "<|ENDOFTEXT|> É <|endoftext|>"]
    for text, found in zip(texts, ids(texts)):
        assert found.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_shards_are_exact_and_uniform(documents, nothing, rows):
    dealt = sharding.shuffled_shards(documents, 7, strata=3).toPandas()
    assert sorted(dealt.n_words) == sorted(n for _, _, _, n, _ in rows)
    for _, part in dealt.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert np.ptp(dealt.groupby("shard").size()) <= 1
    assert sharding.shuffled_shards(nothing, 7).count() == 0
    draws = [sharding.communication_matrix([6, 4], 2, seed)[0][0] for seed in range(4000)]
    want = [math.comb(5, k) * math.comb(5, 6 - k) / math.comb(10, 6) for k in range(7)]
    assert np.allclose(np.bincount(draws, minlength=7) / 4000, want, atol=0.03)


def test_shards_receive_whole_texts(spark, rows, tmp_path, monkeypatch):
    texts = {i: text for i, text, *_ in rows[1:]} | {-1: "long made-up text " * 300_000}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    dealt, deal = [], sharding.shuffled_shards
    monkeypatch.setattr(sharding, "shuffled_shards", lambda *a, **k: dealt.append(deal(*a, **k)) or dealt[-1])
    found = queries.document_shards(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["text"] for r in dealt[0].select("doc_id", "text").collect()} == texts
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {
        i: (len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for i, text in texts.items()}
