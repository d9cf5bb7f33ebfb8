"""Toxicity scores from boosted trees over a few dense measures of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rollbucket.llm.tables import labelled_texts
from rollbucket.llm.textblocks import LOWER, SPACE, Block, blocks, measured, sums

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "usted", "ustedes")
STEMS = (3, 4, 5, 6, 7, 8, 1000)  # a word counts under its first so many bytes, and whole
MEASURES = ("lexicon_rate", "lexicon_words", "lexicon_near_you", "you_rate", "capital_rate", "shouted_rate",
            "punctuation_rate", "exclamation_rate", "obfuscated_rate", "mean_word")

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_MARK = ~_LETTER & ~SPACE
_MARK[:33] = _MARK[48:58] = False


def _core(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of runs of letters, and each text's first run."""
    return block.runs(~_LETTER)


class Lexicon:
    """Stems that turn up in toxic texts far more often than in others, learnt from labels.

    A stem counts if at least three toxic texts have it and its share of toxic texts is
    over 15 times its share of others.  To measure a text that the lexicon was learnt from,
    its own occurrence is taken out first, so that such texts look like new ones.
    """

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        stems: dict[int, list[np.ndarray]] = {0: [np.zeros(0, np.uint64)], 1: [np.zeros(0, np.uint64)]}
        done = 0
        for block in blocks(texts, lower=True):
            start, end, first = _core(block)
            for i in range(len(block)):
                a, b = start[first[i]:first[i + 1]], end[first[i]:first[i + 1]]
                stems[int(toxic[done + i])].append(np.unique(np.concatenate(
                    [block.hashes(a, np.minimum(a + n, b)) for n in STEMS])))
            done += len(block)
        self.stem, bad = np.unique(np.concatenate(stems[1]), return_counts=True)
        self.stem, bad = self.stem[bad >= 3], bad[bad >= 3]
        other, count = np.unique(np.concatenate(stems[0]), return_counts=True)
        at = np.searchsorted(other, self.stem)
        same = np.append(other, 0)[at] == self.stem
        good = np.where(same, np.append(count, 0)[at], 0)
        share = max(int(toxic.sum()), 1) / max(int((1 - toxic).sum()), 1)

        def counts(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
            return (bad >= 3) & (bad > 15 * share * (good + 0.5))

        # For new texts, for toxic ones and for others that were learnt from.
        self.rules = {None: counts(bad, good), 1: counts(bad - 1, good), 0: counts(bad, np.maximum(good - 1, 0))}
        used = self.rules[None] | self.rules[1] | self.rules[0]
        self.stem = self.stem[used]
        self.rules = {label: rule[used] for label, rule in self.rules.items()}
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.stem >> np.uint64(48)] = True

    def holds(self, hashes: np.ndarray, label: int | None) -> np.ndarray:
        found = self.seen[hashes >> np.uint64(48)]
        some = hashes[found]
        at = np.minimum(np.searchsorted(self.stem, some), max(len(self.stem) - 1, 0))
        if len(some):
            found[found] = (self.stem[at] == some) & self.rules[label][at]
        return found


def _second_person() -> np.ndarray:
    [block] = blocks(pa.array([" ".join(SECOND_PERSON)]))
    start, end, _ = _core(block)
    return np.sort(block.hashes(start, end))


def measures(block: Block, lexicon: Lexicon, you: np.ndarray, label: int | None = None) -> dict[str, np.ndarray]:
    """The dense measures of each text; ``label`` is that of texts the lexicon was learnt from."""
    low = Block(LOWER[block.data], block.bounds)
    start, end, first = _core(block)
    words = np.maximum(np.diff(first), 1)
    size = np.maximum(np.diff(block.bounds), 1)
    bad = np.zeros(len(start), bool)
    for n in STEMS:
        bad |= lexicon.holds(low.hashes(start, np.minimum(start + n, end)), label)
    whole = low.hashes(start, end)
    at = np.minimum(np.searchsorted(you, whole), len(you) - 1)
    addressed = you[at] == whole
    # Up to four words away in the same text.
    place, text = np.arange(len(start)), np.repeat(np.arange(len(block)), np.diff(first))
    so_far = np.concatenate([[0], np.cumsum(addressed)])
    near = so_far[np.minimum(place + 5, first[text + 1])] > so_far[np.maximum(place - 4, first[text])]
    capital = np.concatenate([[0], np.cumsum(_CAPITAL[block.data])])
    shouted = (capital[end] - capital[start] == end - start) & (end - start > 1)
    # A mark between letters, as in a word spelt around a filter.
    inner = np.zeros(len(block.data), bool)
    inner[1:-1] = _MARK[block.data[1:-1]] & _LETTER[block.data[:-2]] & _LETTER[block.data[2:]]
    full = block.bounds[:-1] < block.bounds[1:]
    inner[block.bounds[:-1][full]] = inner[block.bounds[1:][full] - 1] = False
    return {"lexicon_rate": sums(bad, first) / words, "lexicon_words": sums(bad, first).astype(float),
            "lexicon_near_you": sums(bad & near, first) / words, "you_rate": sums(addressed, first) / words,
            "capital_rate": sums(_CAPITAL[block.data], block.bounds) / size,
            "shouted_rate": sums(shouted, first) / words,
            "punctuation_rate": sums(_MARK[block.data], block.bounds) / size,
            "exclamation_rate": sums(block.data == 33, block.bounds) / size,
            "obfuscated_rate": sums(inner, block.bounds) / words, "mean_word": sums(end - start, first) / words}


def with_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  label: str = "toxic", learn_from: Column | None = None, trees: int = 12,
                  training_rows: int = 8000) -> DataFrame:
    """Add ``toxicity``: the calibrated probability, 0 to 1, that a text is toxic.

    Boosted trees over :data:`MEASURES` are fitted on at most ``training_rows`` labelled
    documents (those for which ``learn_from``, a condition on ``doc_id``, holds) and
    calibrated by isotonic regression on a quarter of them that the trees did not see.
    Only the text decides a score.  Null texts score like empty ones.  If the labels hold
    fewer than two classes, every score is the share of toxic ones.  A column already
    named ``toxicity`` is replaced.
    """
    spark, documents = documents.sparkSession, documents.drop("toxicity")
    known = labelled_texts(documents, labels, label, training_rows, text, doc_id, learn_from)
    texts, toxic = known["text"].combine_chunks(), known["label"].to_numpy().astype(int)
    if len(set(toxic.tolist())) < 2:
        return documents.withColumn("toxicity", F.lit(float(toxic.mean()) if len(toxic) else 0.0))
    lexicon, you = Lexicon(texts, toxic), _second_person()
    rows = []
    for value in (0, 1):
        found = measured(texts.filter(pa.array(toxic == value)), lambda block: measures(block, lexicon, you, value))
        rows.append(pd.DataFrame(found).assign(label=float(value)))
    rows = pd.concat(rows)[[*MEASURES, "label"]]
    rows["held"] = np.arange(len(rows)) % 4 == 3
    points = spark.createDataFrame(rows).coalesce(1).select(
        array_to_vector(F.array(*MEASURES)).alias("measures"), "label", "held").cache()
    model = GBTClassifier(featuresCol="measures", maxIter=trees, maxDepth=3, stepSize=0.3, seed=0).fit(
        points.filter(~F.col("held")))
    raw = vector_to_array("probability")[1]
    curve = IsotonicRegression(featuresCol="raw").fit(
        model.transform(points.filter("held")).select("label", raw.alias("raw")))
    points.unpersist()
    shared = spark.sparkContext.broadcast((lexicon, you))

    @arrow_udf("array<double>")
    def measures_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in batches:
            found = measured(some, lambda block: measures(block, *shared.value))
            flat = np.stack([found[name] for name in MEASURES], axis=1).ravel()
            yield pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(MEASURES), dtype=np.int32), flat)

    # The document travels as one column, so that none of its names can clash with the models'.
    scored = model.transform(documents.select(
        F.struct("*").alias("document"), array_to_vector(measures_of(F.col(text))).alias("measures")))
    scored = curve.setPredictionCol("toxicity").transform(scored.withColumn("raw", raw))
    return scored.select("document.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "toxicity")).alias("toxicity"))
