"""Language identification by hyperdimensional profiles of letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rollbucket.llm.tables import saved

UNKNOWN = "und"
# Trigrams looked at together, and numbers in a table of texts by trigrams.
_AT_ONCE, _DENSE = 16_384, 4_000_000


class Profiles:
    """Bundles of the letter trigrams of texts, as vectors of ``size`` numbers.

    Each letter has a fixed random vector of ones and minus ones.  A trigram's vector is
    the product of its letters' vectors, shifted by their places; a text's is the sum of
    its trigrams'.  All that is not a letter counts as one blank between words.
    """

    def __init__(self, size: int = 512):
        self.size = size
        self.number = np.full(0x110000, -1, np.int32)  # of each character met; 0: no letter
        self.letters = [self._vector(0)]
        self.known = np.zeros(0, np.int64)
        self.vectors = np.zeros((0, size), np.float32)

    def _vector(self, letter: int) -> np.ndarray:
        return np.random.default_rng(letter).choice(np.array([-1, 1], np.float32), self.size)

    def _numbers(self, characters: np.ndarray) -> np.ndarray:
        new = self.number[characters] < 0
        for code in np.unique(characters[new]).tolist():
            lower = ord(chr(code).lower()[0])
            if not chr(code).isalpha():
                self.number[code] = 0
            elif lower != code and self.number[lower] >= 0:
                self.number[code] = self.number[lower]
            else:
                self.number[[code, lower]] = len(self.letters)
                self.letters.append(self._vector(lower))
        return self.number[characters]

    def _places(self, grams: np.ndarray) -> np.ndarray:
        """Rows of the trigrams' vectors, making those not met before."""
        if len(self.known) > 60_000:  # rare scripts; forget, so that memory is bounded
            self.known, self.vectors = self.known[:0], self.vectors[:0]
        new = np.setdiff1d(grams, self.known)
        if len(new):
            letters = np.stack(self.letters)
            made = (np.roll(letters, 2, 1)[new >> 42] * np.roll(letters, 1, 1)[(new >> 21) & 0x1FFFFF]
                    * letters[new & 0x1FFFFF])
            self.known = np.concatenate([self.known, new])
            order = np.argsort(self.known)
            self.known, self.vectors = self.known[order], np.concatenate([self.vectors, made])[order]
        return np.searchsorted(self.known, grams)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A vector for each text, and whether it has a letter."""
        joined = np.frombuffer("".join(f"\n{t}\n" for t in texts).encode("utf-32-le", "replace"), np.uint32)
        ends = np.cumsum([len(t) + 2 for t in texts])
        number = self._numbers(joined).astype(np.int64)
        text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        keep = np.ones(len(number), bool)
        keep[1:] = (number[1:] > 0) | (number[:-1] > 0) | (text[1:] != text[:-1])
        number, text = number[keep], text[keep]
        lettered = np.bincount(text[number > 0], minlength=len(texts)) > 0
        grams = (number[:-2] << 42) | (number[1:-1] << 21) | number[2:]
        whole = text[:-2] == text[2:]
        some, place = np.unique(grams[whole], return_inverse=True)
        return self._bundled(some, place, text[:-2][whole], len(texts)), lettered

    def _bundled(self, grams: np.ndarray, place: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """The sum of the vectors of all trigrams of each text; ``place`` points into ``grams``.

        Trigrams are taken in turns, so that memory is bounded in large alphabets too.
        """
        total = np.zeros((texts, self.size), np.float32)
        if len(grams) > _AT_ONCE:
            order = np.argsort(place, kind="stable")
            place, text = place[order], text[order]
        for at in range(0, len(grams), _AT_ONCE):
            rows = self._places(grams[at:at + _AT_ONCE])
            vectors = self.vectors[rows]
            part = slice(*np.searchsorted(place, [at, at + _AT_ONCE])) if len(grams) > _AT_ONCE else slice(None)
            cell = text[part] * len(vectors) + place[part] - at
            if texts * len(vectors) <= _DENSE:
                total += np.bincount(cell, minlength=texts * len(vectors)).reshape(texts, -1).astype(np.float32) @ vectors
                continue
            cell, times = np.unique(cell, return_counts=True)
            for i in range(0, len(cell), _AT_ONCE):
                of, gram = np.divmod(cell[i:i + _AT_ONCE], len(vectors))
                first = np.flatnonzero(np.diff(of, prepend=-1))
                total[of[first]] += np.add.reduceat(
                    vectors[gram] * times[i:i + _AT_ONCE, None].astype(np.float32), first)
        return total


def _groups(texts: pa.Array, size: int = 300_000) -> Iterator[list[str]]:
    some, length = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        length += len(some[-1])
        if length > size:
            yield some
            some, length = [], 0
    if some:
        yield some


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def with_language(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", lang: str = "lang",
                  learn_from: Column | None = None, training_rows: int = 2000,
                  languages: int = 10_000) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) of each whole text.

    A language's prototype is the sum of the profiles of about ``training_rows`` of its
    documents, chosen evenly by a hash of their id among those for which ``learn_from``
    holds.  The prediction is the prototype with the largest cosine, which is the score.
    All languages are learnt; tasks hold about ``languages`` prototypes at a time and go over
    the texts again for more.  Columns already named like the two new ones are replaced.
    A null text, or one without letters, is ``und`` with score 0, as is every text if
    nothing can be learnt from.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("label"), F.col(text).alias("text"))
    rows = rows.filter(F.col("label").isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    # Written first, so that its size is known and texts are not shuffled by language for it.
    share = saved(rows.groupBy("label").count().select("label", (float(training_rows) / F.col("count")).alias("share")),
                  "languages")
    size = Profiles().size
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        profiles = Profiles()
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                chosen = batch["text"].filter(pa.compute.equal(batch["label"], label))
                for some in _groups(chosen):
                    sums[label] = sums.get(label, 0) + _unit(profiles(some)[0]).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["label", "profile"])

    parts = rows.join(share, "label").filter(spread < F.col("share")).select("label", "text").mapInArrow(
        bundled, "label string, profile array<double>")
    sums = (parts.select("label", F.posexplode("profile")).groupBy("label", "pos").agg(F.sum("col").alias("value"))
            .groupBy("label").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("profile")))
    sums = saved(sums.select("label", "profile.value", F.xxhash64("label").alias("place")), "language-profiles")
    rounds = max(1, -(-sums.count() // languages))
    found = []
    for turn in range(rounds):
        some = sums.filter(F.pmod("place", F.lit(rounds)) == turn).orderBy("label").toArrow()
        values = some["value"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        prototypes = _unit(np.concatenate([values, np.zeros((1, size))]).astype(np.float32))
        shared = documents.sparkSession.sparkContext.broadcast(([*some["label"].to_pylist(), UNKNOWN], prototypes))
        found.append(_compared(shared)(F.col(text)))
    best = found[0] if rounds == 1 else F.greatest(*found)
    return (documents.withColumn("_found", best)
            .withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}).drop("_found"))


def _compared(shared):
    """The closest of some prototypes to each text, and its cosine."""
    @arrow_udf("struct<score:double,lang:string>")
    def compared(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, prototypes = shared.value
        profiles = Profiles()
        for texts in batches:
            found, scores = [], []
            for some in _groups(texts):
                vectors, lettered = profiles(some)
                cosine = _unit(vectors) @ prototypes.T
                cosine[:, -1] = np.where(lettered & (len(names) > 1), -2, 2)
                best = cosine.argmax(axis=1)
                found.extend(names[i] for i in best.tolist())
                scores.append(np.where(best == len(names) - 1, 0, cosine[np.arange(len(some)), best]))
            score = np.clip(np.concatenate(scores or [np.zeros(0)]), 0, 1).astype(float)
            yield pa.StructArray.from_arrays([pa.array(score), pa.array(found, pa.string())], names=["score", "lang"])

    return compared
