"""A hashed maximum-entropy language model, learnt from and applied to whole corpora.

A word's probability is that of its class after the two words before it, times that of
the word within its class.  The thousands of most frequent words are classes of their own,
others are classed by their ending.  Classes are the leaves of a tree, and a softmax chooses
the branch at every node.  Its features are hashed from the node and the real words before:
the last word, the one before that (a skip), and both.  Words within a class, unseen ones
included, have discounted relative frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rollbucket.llm.tables import least_common, saved
from rollbucket.llm.textblocks import Block, blocks, measured, sums

BRANCHES, LEVELS = 8, 4
CLASSES = BRANCHES ** LEVELS  # 0: end of text; then frequent words; then endings
ENDINGS = 1024
FREQUENT = CLASSES - ENDINGS - 1
NODES = (CLASSES - 1) // (BRANCHES - 1)
# The feature table grows with the vocabulary: a row of weights for so many distinct words.
WORDS_PER_ROW = 5
_SLICE = 1 << 13  # places worked on at once, so that they stay in the processor's cache


def _endings(block: Block, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    last = [block.data[np.maximum(end - back, start)].astype(np.int64) for back in (1, 2, 3)]
    return (last[0] * 31 + last[1] * 1709 + last[2] * 517) % 65521 % ENDINGS


class Counts:
    """Sums of counts by key that stay small by adding up equal keys now and then."""

    def __init__(self, most: int = 1_000_000):
        self.most, self.size = most, 0
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, keys: np.ndarray, more: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, more, counts))
        self.size += len(keys)
        if self.size > 2 * self.most:
            self.total()
            self.most = max(self.most, self.size)

    def total(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys, more, counts = map(np.concatenate, zip(*self.parts))
        keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
        self.parts = [(keys, more[first], np.bincount(place, counts, len(keys)).astype(np.int64))]
        self.size = len(keys)
        return self.parts[0]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a partition's words: 64-bit hash, ending, count."""
    counts = Counts()
    for batch in batches:
        for block in blocks(batch["text"], lower=True):
            start, end, _ = block.runs()
            words, first, count = np.unique(block.hashes(start, end), return_index=True, return_counts=True)
            counts.add(words, _endings(block, start[first], end[first]), count)
    words, ending, count = counts.total()
    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(ending), pa.array(count)],
                                     names=["word", "ending", "n"])


def classes_in(block: Block, frequent: np.ndarray, order: np.ndarray):
    """Each text's classes with its end, and the hashes and classes of the words alone.

    ``frequent`` holds the sorted hashes of the words that are classes, ``order`` their ranks.
    Returns word hashes, word classes, each text's first word, and for every place, ends
    included, its class and the hashes of the word before and the one before that (0: none).
    """
    start, end, first = block.runs()
    words = block.hashes(start, end)
    kind = 1 + FREQUENT + _endings(block, start, end)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        kind = np.where(frequent[at] == words, 1 + order[at], kind)
    place = np.arange(len(words)) + np.repeat(np.arange(len(block)), np.diff(first))
    line, word = np.zeros(len(words) + len(block), np.int64), np.zeros(len(words) + len(block), np.uint64)
    line[place], word[place] = kind, words
    before = np.concatenate([[0], word[:-1]]).astype(np.uint64)
    skip = np.concatenate([[0], before[:-1]]).astype(np.uint64)
    skip[first[:-1] + np.arange(len(block))] = 0
    return words, kind, first, line, before, skip


def _decisions(line: np.ndarray, before: np.ndarray, skip: np.ndarray, features: int):
    """For each level of the tree: the rows of the node and its features at every place, and the branch taken.

    The rows of all ``features`` come first, those of the nodes follow.
    """
    half = np.uint64(32)
    contexts = [before, skip * np.uint64(0xC2B2AE3D27D4EB4F), before ^ (skip * np.uint64(0x165667B19E3779F9))]
    first, bits = 0, BRANCHES.bit_length() - 1
    for level in range(LEVELS):
        below = bits * (LEVELS - level - 1)
        path = line >> below
        node = first + (path >> bits)
        salt = (node + 1).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        rows = [node + features]
        for context in contexts:
            row = context + salt
            row *= np.uint64(0xFF51AFD7ED558CCD)
            row >>= half
            row *= np.uint64(features)
            row >>= half
            rows.append(row.view(np.int64))
        yield rows, path & (BRANCHES - 1)
        first += BRANCHES ** level


def branch_chances(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """The probabilities of all branches, from the weights of the node and of the features in ``rows``."""
    z = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        z += weights.take(row, axis=0)
    np.exp(z, out=z)
    z /= (z @ np.ones(BRANCHES, np.float32))[:, None]
    return z


def class_chances(weights: np.ndarray, line: np.ndarray, before: np.ndarray, skip: np.ndarray) -> np.ndarray:
    """log10 of the probability of the class at every place."""
    found = np.zeros(len(line))
    for at in range(0, len(line), _SLICE):
        some = slice(at, at + _SLICE)
        for rows, branch in _decisions(line[some], before[some], skip[some], len(weights) - NODES):
            found[some] += np.log10(branch_chances(weights, rows)[np.arange(len(branch)), branch])
    return found


_SUMS = [f"{kind}{branch}" for kind in ("met", "expected") for branch in range(BRANCHES)]


def _slopes(model):
    """How often each feature of a partition met each branch, and how often the model expects it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, order, weights = model.value
        features = len(weights) - NODES
        met, expected = np.zeros((2, features * BRANCHES), np.float32)
        pairs = expected.view(np.complex64)  # two neighbouring branches are added at once
        for batch in batches:
            for block in blocks(batch["text"], lower=True):
                line, before, skip = classes_in(block, frequent, order)[3:]
                for at in range(0, len(line), _SLICE):
                    some = slice(at, at + _SLICE)
                    for rows, branch in _decisions(line[some], before[some], skip[some], features):
                        chances = branch_chances(weights, rows).view(np.complex64)
                        for row in rows[1:]:
                            np.add.at(met, row * BRANCHES + branch, np.float32(1))
                            row = row * (BRANCHES // 2)
                            for pair in range(BRANCHES // 2):
                                np.add.at(pairs[pair:], row, chances[:, pair])
        sums = np.hstack([met.reshape(-1, BRANCHES), expected.reshape(-1, BRANCHES)])
        seen = np.flatnonzero(sums.any(axis=1))
        for at in range(0, len(seen), _SLICE):
            some = seen[at:at + _SLICE]
            yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, np.ascontiguousarray(sums[some].T))],
                                             names=["feature", *_SUMS])
    return count


def trained_weights(learnt: DataFrame, frequent: np.ndarray, order: np.ndarray, sizes: np.ndarray, features: int,
                    rates: tuple[float, ...] = (0.5, 0.35)) -> np.ndarray:
    """Fit all softmaxes by distributed gradient steps, each over another equal share of the texts.

    Every step sends the weights out, sums counts and expectations where the texts lie and
    brings back one row for each feature.  ``sizes`` tells how frequent each class is.
    """
    spark = learnt.sparkSession
    # A task sends up to one row for each feature, so several files share a task where there are many.
    tasks = max(spark.sparkContext.defaultParallelism, learnt.rdd.getNumPartitions() // 8)
    weights = first_weights(sizes, features)
    for step, rate in enumerate(rates):
        shared = spark.sparkContext.broadcast((frequent, order, weights))
        share = learnt.filter(F.pmod(F.xxhash64("text"), F.lit(len(rates))) == step).coalesce(tasks)
        sums = (share.mapInArrow(_slopes(shared), "feature bigint, " + ", ".join(f"{name} float" for name in _SUMS))
                .groupBy("feature").agg(*[F.sum(name).cast("float").alias(name) for name in _SUMS])).toArrow()
        total = np.zeros((features, 2 * BRANCHES), np.float32)
        total[sums["feature"].to_numpy()] = np.stack([sums[name].to_numpy() for name in _SUMS], axis=1)
        weights = stepped(weights, total[:, :BRANCHES], total[:, BRANCHES:], rate)
        shared.unpersist()
    return weights


def first_weights(sizes: np.ndarray, features: int) -> np.ndarray:
    """Weights that know only how frequent each class is."""
    weights = np.zeros((features + NODES, BRANCHES), np.float32)
    sizes, last = sizes + 0.01, len(weights)
    while len(sizes) > 1:
        branches = sizes.reshape(-1, BRANCHES)
        sizes = branches.sum(axis=1)
        weights[last - len(sizes):last] = np.log(branches / sizes[:, None])
        last -= len(sizes)
    return weights


def stepped(weights: np.ndarray, met: np.ndarray, expected: np.ndarray, rate: float,
            prior: float = 20.0) -> np.ndarray:
    """One step up the gradient ``met - expected``, scaled by what was expected.

    The logarithm keeps steps bounded where a branch was hardly expected, ``prior`` keeps those
    of rare features small.
    """
    size = expected.sum(axis=1, keepdims=True)
    usual = prior * expected / np.maximum(size, 1e-9) + 1e-6
    weights = weights.copy()
    weights[:len(met)] += rate * np.log((met + usual) / (expected + usual))
    return weights


class Model(NamedTuple):
    """What every task needs; bounded, however large the vocabulary."""

    frequent: np.ndarray  # sorted hashes of the words that are classes
    order: np.ndarray  # and their ranks
    weights: np.ndarray
    head: np.ndarray  # hashes of the commonest words, sorted, and their counts
    head_counts: np.ndarray
    tokens: int
    distinct: int
    discount: float
    class_tokens: np.ndarray
    class_distinct: np.ndarray

    def base(self, count):
        return np.log10((count + 1) / (self.tokens + self.distinct + 1))

    def inner(self, count: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """log10 of a word's probability within its class."""
        total = np.maximum(self.class_tokens[kind], 1)
        unseen = np.where(self.class_distinct[kind] > 0, self.discount * self.class_distinct[kind], total)
        chance = np.where(count > 0, count - self.discount, unseen) / total
        return np.where(kind <= FREQUENT, 0.0, np.log10(np.minimum(chance, 1)))


RARE = pa.struct([("word", pa.int64()), ("class", pa.int32()), ("times", pa.int32())])


def _scored(model):
    @arrow_udf("struct<n_tokens:bigint,n_known:bigint,base:double,score:double,"
               "rare:array<struct<word:bigint,class:int,times:int>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = model.value
        for texts in batches:
            rare: list[tuple[np.ndarray, ...]] = []

            def measure(block: Block) -> dict[str, np.ndarray]:
                words, kind, first, line, before, skip = classes_in(block, m.frequent, m.order)
                at = np.minimum(np.searchsorted(m.head, words), max(len(m.head) - 1, 0))
                common = m.head[at] == words if len(m.head) else np.zeros(len(words), bool)
                count = np.where(common, m.head_counts[at], 0) if len(m.head) else np.zeros(len(words))
                ends = first + np.arange(len(first))
                text = np.repeat(np.arange(len(block)), np.diff(first))[~common]
                key = words[~common] + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                _, some, times = np.unique(key, return_index=True, return_counts=True)
                some, times = some[order := np.argsort(text[some], kind="stable")], times[order]
                rare.append((words[~common][some], kind[~common][some], times))
                return {"n_tokens": np.diff(ends), "n_known": sums(common, first),
                        "base": sums(np.where(common, m.base(count), 0.0), first),
                        "score": sums(class_chances(m.weights, line, before, skip), ends)
                        + sums(np.where(common, m.inner(count, kind), 0.0), first),
                        "rare": np.bincount(text[some], minlength=len(block))}

            found = measured(texts, measure, lower=True)
            word, kind, times = map(np.concatenate, zip(*rare))
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(found.pop("rare"))]).astype(np.int32),
                pa.StructArray.from_arrays([pa.array(word.view(np.int64)), pa.array(kind.astype(np.int32)),
                                            pa.array(times.astype(np.int32))], fields=list(RARE)))
            yield pa.StructArray.from_arrays([*map(pa.array, found.values()), lists], names=[*found, "rare"])
    return score


def with_scores(documents: DataFrame, learn_from: Column, text: str = "text", head_words: int = 250_000,
                most_features: int = 1 << 21) -> DataFrame:
    """Add the log10 probability of each whole text under a model of the texts in ``learn_from``.

    Words are separated by ASCII white space, A-Z lower-cased; every text ends with one end
    token.  New columns: ``n_tokens``; ``n_known`` (tokens that the learnt texts have);
    ``train_tokens``; ``base_score``, the sum of add-one unigram log10 probabilities; and
    ``score``, the model's.  All unseen words of a class count as one event.  Null texts are
    empty.  With nothing to learn from, every class is equally likely.

    The counts of all words stay distributed.  Tasks hold those of the ``head_words``
    commonest; the rest of each text's words are looked up by a join.  Features of words before
    are hashed into a row of weights for every five distinct words, up to ``most_features`` rows
    (of 32 bytes, which each task holds three times while it learns).
    """
    spark = documents.sparkSession
    learnt = documents.filter(learn_from).select(F.col(text).alias("text"))
    counts = saved(learnt.select("text").mapInArrow(_word_counts, "word bigint, ending bigint, n bigint")
                   .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "words")
    texts = learnt.count()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").collect()
    frequent = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    single = F.col("word").isin([r["word"] for r in top])
    by_class = counts.groupBy(F.when(~single, F.col("ending")).alias("ending")).agg(
        F.sum("n").alias("n"), F.count("*").alias("v"), F.sum((F.col("n") == 1).cast("int")).alias("once"),
        F.sum((F.col("n") == 2).cast("int")).alias("twice")).collect()
    tokens, distinct = texts + sum(r["n"] for r in by_class), (texts > 0) + sum(r["v"] for r in by_class)
    once, twice = sum(r["once"] for r in by_class), sum(r["twice"] for r in by_class)
    class_tokens, class_distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in by_class:
        if r["ending"] is not None:
            class_tokens[1 + FREQUENT + r["ending"]], class_distinct[1 + FREQUENT + r["ending"]] = r["n"], r["v"]

    least = least_common(counts, head_words)
    head = counts.filter(F.col("n") >= least).select("word", "n").toArrow()
    hashes, many = head["word"].to_numpy().view(np.uint64), head["n"].to_numpy()
    order = np.argsort(hashes)

    ranks = np.argsort(frequent)
    frequent = frequent[ranks]
    sizes = class_tokens.copy()
    sizes[0], sizes[1:1 + len(top)] = texts, [r["n"] for r in top]
    features = min(max(distinct // WORDS_PER_ROW, 1 << 16), most_features)
    weights = trained_weights(learnt, frequent, ranks, sizes, features)
    model = Model(frequent, ranks, weights, hashes[order], many[order], tokens, distinct,
                  (once / (once + 2 * twice)) if once else 0.5, class_tokens, class_distinct)
    scored = saved(documents.withColumn("_s", _scored(spark.sparkContext.broadcast(model))(F.col(text))).drop(text)
                   .withColumn("_row", F.monotonically_increasing_id()), "scored")
    return _with_rare_words(scored, counts.filter(F.col("n") < least).select("word", "n"), model, texts)


def _with_rare_words(scored: DataFrame, counts: DataFrame, m: Model, texts: int) -> DataFrame:
    """Add what the rarer words bring to each text's sums, by joining them with their counts."""
    kinds = F.broadcast(scored.sparkSession.createDataFrame(pa.table(
        {"class": np.arange(CLASSES, dtype=np.int32), "total": m.class_tokens, "kinds": m.class_distinct})))
    norm = float(m.tokens + m.distinct + 1)
    total = F.greatest("total", F.lit(1.0))
    chance = (F.when(F.col("n") > 0, F.col("n") - m.discount)
              .when(F.col("kinds") > 0, m.discount * F.col("kinds")).otherwise(total))
    rare = (scored.select("_row", F.inline("_s.rare")).join(counts, "word", "left").join(kinds, "class")
            .withColumn("n", F.coalesce("n", F.lit(0)))
            .groupBy("_row").agg(
                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("_known"),
                F.sum(F.col("times") * F.log10((F.col("n") + 1) / norm)).alias("_base"),
                F.sum(F.when(F.col("class") > FREQUENT, F.col("times") * F.log10(F.least(F.lit(1.0), chance / total)))
                      .otherwise(0.0)).alias("_score")))
    more = {name: F.coalesce(name, F.lit(0)) for name in ("_known", "_base", "_score")}
    end = float(m.base(texts)) if m.tokens else 0.0
    return (scored.join(rare, "_row", "left")
            .withColumns({"n_tokens": F.col("_s.n_tokens"),
                          "n_known": F.col("_s.n_known") + more["_known"] + (1 if texts else 0),
                          "train_tokens": F.lit(m.tokens).cast("bigint"),
                          "base_score": F.col("_s.base") + more["_base"] + end,
                          "score": F.col("_s.score") + more["_score"]})
            .drop("_s", "_row", *more))
