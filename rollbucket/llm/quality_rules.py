"""Quality rules: fixed limits on a text's words and a learned, calibrated verdict."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rollbucket.llm.tables import labelled_texts
from rollbucket.llm.textblocks import NEWLINE, SPACE, Block, blocks, measured, mixed, sums

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
_BITS = 18  # hashed features of each kind: words, and runs of four bytes
_TEXT_SALT = np.uint64(0x9E3779B97F4A7C15)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _twins(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours in sort order that have the same key in the same text."""
    keys = mixed(keys + text.astype(np.uint64) * _TEXT_SALT)
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    return order[:-1][same], order[1:][same]


def text_counts(block: Block, run: int = 8) -> dict[str, np.ndarray]:
    """The counts that the rules look at, for each text of the block.

    ``word_chars``: characters in words; ``n_symbols``: of ``#*$%&|<>``; ``n_dup_lines``:
    lines with a word that equal an earlier line; ``n_repeat_words``: words inside runs of
    ``run`` words that the text has twice or more.
    """
    start, end, first = block.runs()
    text = np.repeat(np.arange(len(block)), np.diff(first))
    visible = ~SPACE[block.data] & ((block.data & 0xC0) != 0x80)

    lines, line_ends, first_line = block.runs(NEWLINE)
    line_text = np.repeat(np.arange(len(block)), np.diff(first_line))
    full = np.searchsorted(start, lines) < np.searchsorted(start, line_ends)
    later = _twins(block.hashes(lines[full], line_ends[full]), line_text[full])[1]

    words, count = block.hashes(start, end), max(len(start) - run + 1, 0)
    windows = np.zeros(count, np.uint64)
    for k in range(run):
        windows = windows * _TEXT_SALT + words[k:k + count]
    whole = np.flatnonzero(text[:count] == text[run - 1:])
    twins = whole[np.concatenate(_twins(windows[whole], text[whole]))] if len(whole) else whole
    cover = np.zeros(len(start) + 1, np.int64)
    twins = np.unique(twins)
    cover[twins] += 1
    cover[twins + run] -= 1
    return {"n_words": np.diff(first), "word_chars": sums(visible, block.bounds),
            "n_symbols": sums(SYMBOL[block.data], block.bounds),
            "n_dup_lines": np.bincount(line_text[full][later], minlength=len(block)),
            "n_repeat_words": sums(np.cumsum(cover[:-1]) > 0, first)}


def _features(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words and for runs of four bytes: hashed feature numbers, and each text's first."""
    start, end, first = block.runs()
    grams, first_gram = block.grams(4)
    places = np.uint64(64 - _BITS)
    return [((block.hashes(start, end) >> places).astype(np.int64), first),
            ((grams >> places).astype(np.int64) + (1 << _BITS), first_gram)]


def logits(block: Block, weights: np.ndarray) -> np.ndarray:
    """The mean weight of a text's words plus that of its runs of four bytes."""
    return sum(sums(weights[number], first) / np.maximum(np.diff(first), 1)
               for number, first in _features(block))


def _fitted(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Weights of a logistic regression on sparse rows, by adaptive gradient steps."""
    weights, seen = np.zeros(2 << _BITS), np.full(2 << _BITS, 1e-8)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(rows)), 1 + len(rows) // 64):
            if not len(some):
                continue
            number = np.concatenate([rows[i][0] for i in some])
            value = np.concatenate([rows[i][1] for i in some])
            row = np.repeat(np.arange(len(some)), [len(rows[i][0]) for i in some])
            z = np.bincount(row, weights[number] * value, len(some))
            miss = labels[some] - 1 / (1 + np.exp(-z))
            gradient = np.bincount(number, miss[row] * value, len(weights))
            seen += gradient ** 2
            weights += gradient / np.sqrt(seen)
    return weights


def _calibration(z: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn held-out logits into probabilities, by Newton's method."""
    x, fit = np.stack([z, np.ones(len(z))]), np.array([1.0, 0.0])
    labels = (labels * len(z) + 0.5) / (len(z) + 1)  # never quite sure
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -30, 30)))
        bend = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        fit += np.clip(np.linalg.solve(bend, x @ (labels - p) - 1e-3 * (fit - [1, 0])), -2, 2)
    return float(fit[0]), float(fit[1])


class QualityModel:
    """Probability that a text is good, from its hashed words and runs of four bytes."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        rows = []
        for block in blocks(texts):
            kinds = _features(block)
            for i in range(len(block)):
                number, value = zip(*[np.unique(n[f[i]:f[i + 1]], return_counts=True) for n, f in kinds])
                rows.append((np.concatenate(number), np.concatenate([v / max(v.sum(), 1) for v in value])))
        held = np.arange(len(rows)) % 5 == 0
        learnt = np.flatnonzero(~held)
        self.weights = _fitted([rows[i] for i in learnt], labels[learnt])
        z = np.array([self.weights[n] @ v for n, v in rows])
        self.slope, self.shift = _calibration(z[held], labels[held]) if held.any() else (1.0, 0.0)
        self.weights = self.weights.astype(np.float32)

    def __call__(self, block: Block) -> np.ndarray:
        z = self.slope * logits(block, self.weights) + self.shift
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def with_quality(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 label: str = "quality", least: float = 0.5, training_rows: int = 6000) -> DataFrame:
    """Add the counts of :func:`text_counts`, ``p_good``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words or with over 30 % of its words in
    repeated runs.  ``kept`` is false for those, and for texts whose calibrated probability
    of being good is under ``least``.  The model is fitted on at most ``training_rows``
    labelled documents; without any, ``p_good`` is 0.5 and the base rules decide.  Null
    texts are like empty ones.  Columns already named like the new ones are replaced.
    """
    known = labelled_texts(documents, labels, label, training_rows, text, doc_id)
    model = documents.sparkSession.sparkContext.broadcast(QualityModel(
        known["text"].combine_chunks(), known["label"].to_numpy().astype(float)))

    @arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ",p_good:double>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = measured(texts, lambda block: text_counts(block) | {"p_good": model.value(block)})
            yield pa.StructArray.from_arrays([pa.array(found[c]) for c in (*COUNTS, "p_good")],
                                             names=[*COUNTS, "p_good"])

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (documents.withColumn("_judged", judged(F.col(text)))
            .withColumns({c: F.col(f"_judged.{c}") for c in (*COUNTS, "p_good")}).drop("_judged")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least)))
