"""Perplexity of texts under a modified Kneser-Ney model of the tokens of trusted texts.

The model predicts each token, and the end of the text, from the token before.  A vocabulary
splits rare words into parts that trusted texts do have, so every word has a probability and
common words are tokens of their own.  What is known of single tokens is as large as the
vocabulary; counts of pairs stay distributed, and texts meet them in a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rollbucket.llm.packing import word_ids
from rollbucket.llm.tables import least_common, saved
from rollbucket.llm.textblocks import sums

_TEXTS = 256  # texts whose tokens are held at once
_SLICE = 1 << 20  # tokens looked up at once
_BROADCAST_IDS = 4_000_000  # with more trusted documents than this, texts are shuffled to find theirs


def token_pairs(texts: pa.Array, vocabulary: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: the numbers of all pairs of neighbouring tokens, and each text's first pair.

    A pair's number is the first token times ``size`` plus the second one, where ``size - 1``
    stands for both borders of a text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    ids_of = word_ids(vocabulary)
    border = np.array([len(ids_of.word_end)], "<u4")
    for at in range(0, len(texts), _TEXTS):
        ids = [part for some in ids_of(texts.slice(at, _TEXTS).to_pylist()) for part in (some, border)]
        first = np.concatenate([[0], np.cumsum([len(some) + 1 for some in ids[::2]])])
        token = np.concatenate([border, *ids]).astype(np.int64)
        yield token[:-1] * (int(border[0]) + 1) + token[1:], first


def _counted(vocabulary: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(pairs, return_counts=True) for pairs, _ in token_pairs(batch["text"], vocabulary)]
            if found:
                pairs, n = map(np.concatenate, zip(*found))
                pairs, place = np.unique(pairs, return_inverse=True)
                n = np.bincount(place, n).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])
    return count


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(int(n or 0), 1) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    off = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1, 0.95, 1.9, 2.9])
    off[0] = 0
    return off


class Model(NamedTuple):
    """What is known of single tokens; as large as the vocabulary."""

    off: np.ndarray  # what to take off the count of a pair
    total: np.ndarray  # how often each token stands before another
    spared: np.ndarray  # the share of its followers that discounts leave to unseen ones
    chance: np.ndarray  # each token's probability where the pair is unseen

    def unseen(self, pairs: np.ndarray) -> np.ndarray:
        """The probability of each pair's second token after the first, if no trusted text has the pair."""
        return self.spared[pairs // len(self.total)] * self.chance[pairs % len(self.total)]

    def gain(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What it adds to the log2 probability that trusted texts have the pair ``n`` times."""
        seen = (n - self.off[np.minimum(n, 3)]) / self.total[pairs // len(self.total)]
        return np.log2(1 + seen / self.unseen(pairs))


def trained(pairs: DataFrame, size: int) -> Model:
    """The model of counted pairs (``pair``, ``n``) of ``size`` tokens, the border included."""
    few = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    off = discounts(*pairs.agg(*few).first())
    total, left = np.zeros((2, size))
    after = (pairs.groupBy(F.floor(F.col("pair") / size).alias("token"))
             .agg(F.sum("n").alias("total"), F.count("*").alias("all"), *few[:2]).toArrow())
    one, two, every = (after[name].to_numpy() for name in ("n1", "n2", "all"))
    total[after["token"].to_numpy()] = after["total"].to_numpy()
    left[after["token"].to_numpy()] = one * off[1] + two * off[2] + (every - one - two) * off[3]

    kinds = np.zeros(size, np.int64)
    before = pairs.groupBy((F.col("pair") % size).alias("token")).agg(F.count("*").alias("kinds")).toArrow()
    kinds[before["token"].to_numpy()] = before["kinds"].to_numpy()
    kinds_off = discounts(*[(kinds == k).sum() for k in (1, 2, 3, 4)])[np.minimum(kinds, 3)]
    every = kinds.sum()
    chance = (kinds - kinds_off + kinds_off.sum() / size) / every if every else np.full(size, 1 / size)
    return Model(off, np.maximum(total, 1), np.where(total > 0, left / np.maximum(total, 1), 1.0), chance)


def _gains(model):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gain = model.value.gain(batch["pair"].to_numpy(), batch["n"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["pair"], pa.array(gain)], names=["pair", "gain"])
    return weigh


def _scored(shared, vocabulary: str):
    @arrow_udf("struct<tokens:bigint,log2:double,rare:array<struct<pair:bigint,times:int>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, head, gains = shared.value
        for texts in batches:
            parts = []
            for pairs, first in token_pairs(texts, vocabulary):
                log2, known = np.empty(len(pairs)), np.zeros(len(pairs), bool)
                for at in range(0, len(pairs), _SLICE):
                    some = slice(at, at + _SLICE)
                    log2[some] = np.log2(model.unseen(pairs[some]))
                    if len(head):
                        place = np.minimum(np.searchsorted(head, pairs[some]), len(head) - 1)
                        known[some] = head[place] == pairs[some]
                        log2[some] += np.where(known[some], gains[place], 0)
                rare = np.flatnonzero(~known)
                text = np.searchsorted(first, rare, "right") - 1
                space = len(model.total) ** 2
                rare, times = np.unique(text * space + pairs[rare], return_counts=True)
                parts.append((np.diff(first), sums(log2, first), np.bincount(rare // space, minlength=len(first) - 1),
                              rare % space, times))
            if not parts:
                parts = [(np.zeros(0, np.int64),) * 5]
            tokens, log2, many, rare, times = map(np.concatenate, zip(*parts))
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(many)]).astype(np.int32),
                pa.StructArray.from_arrays([pa.array(rare), pa.array(times.astype(np.int32))], names=["pair", "times"]))
            yield pa.StructArray.from_arrays(
                [pa.array(tokens), pa.array(log2.astype(np.float64)), lists], names=["tokens", "log2", "rare"])
    return score


def with_perplexity(documents: DataFrame, labels: DataFrame, vocabulary: str, text: str = "text",
                    doc_id: str = "doc_id", lang: str = "lang", quantile: float = 0.99,
                    head_pairs: int = 1_000_000) -> DataFrame:
    """Add ``perplexity`` (for each token), ``limit`` and ``trusted_like`` and drop the text.

    Documents that ``labels`` marks with quality 1 are trusted.  The model learns from nine
    tenths of them.  ``limit`` is the ``quantile`` of the perplexities of the others in the same
    language (null is a language too), as texts that the model has learnt look more likely than
    equally good new ones.  A language without any has the limit of all languages together.
    ``trusted_like`` tells whether a text's perplexity is within the limit; it is null where
    there is no limit at all.  Texts without tokens, null ones included, have perplexity 1 and
    are never trusted-like.  Repeated rows are scored each.  Columns of the new names are
    replaced; names that begin with an underscore are for the operator's own use.

    ``vocabulary`` is a tokenizer file for :func:`rollbucket.llm.packing.word_ids`.  Tasks hold
    the counts of up to ``head_pairs`` of the commonest pairs of tokens; a text's other pairs
    are looked up by a join.
    """
    spark = documents.sparkSession
    size = len(word_ids(vocabulary).word_end) + 1
    good = saved(labels.filter("quality = 1").select(F.col("doc_id").alias("_good")).dropna().distinct(), "trusted")
    if good.count() <= _BROADCAST_IDS:
        good = F.broadcast(good)
    kept_back = F.pmod(F.xxhash64("_good"), F.lit(10)) == 0
    learnt = (documents.join(good.filter(~kept_back), F.col(doc_id) == F.col("_good"), "left_semi")
              .select(F.col(text).alias("text")))
    pairs = saved(learnt.mapInArrow(_counted(vocabulary), "pair bigint, n bigint")
                  .groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    model = trained(pairs, size)
    least = least_common(pairs, head_pairs)
    head = pairs.filter(F.col("n") >= least).toArrow().sort_by("pair")
    common, n = head["pair"].to_numpy(), head["n"].to_numpy()
    gains = model.gain(common, n)
    others = pairs.filter(F.col("n") < least).mapInArrow(
        _gains(spark.sparkContext.broadcast(model)), "pair bigint, gain double")

    score = _scored(spark.sparkContext.broadcast((model, common, gains)), vocabulary)
    scored = saved(documents.drop("perplexity", "limit", "trusted_like").withColumn("_s", score(F.col(text)))
                   .drop(text).withColumn("_row", F.monotonically_increasing_id()), "scored")
    more = (scored.select("_row", F.inline("_s.rare")).join(others, "pair")
            .groupBy("_row").agg(F.sum(F.col("times") * F.col("gain")).alias("_more")))
    bits = -(F.col("_s.log2") + F.coalesce("_more", F.lit(0.0))) / F.col("_s.tokens")
    scored = saved(scored.join(more, "_row", "left").withColumn("perplexity", F.when(
        F.col("_s.tokens") > 1, F.pow(F.lit(2.0), F.greatest(bits, F.lit(0.0)))).otherwise(1.0))
        .drop("_s", "_row", "_more"), "perplexity")
    judges = scored.join(good.filter(kept_back), F.col(doc_id) == F.col("_good"), "left_semi").filter("perplexity > 1")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    limits = judges.groupBy(F.col(lang).alias("_lang")).agg(limit.alias("limit"))
    overall = judges.agg(limit.alias("_overall"))
    return (scored.join(limits, F.col(lang).eqNullSafe(F.col("_lang")), "left").crossJoin(F.broadcast(overall))
            .withColumn("limit", F.coalesce("limit", "_overall")).drop("_lang", "_overall")
            .withColumn("trusted_like", (F.col("perplexity") > 1) & (F.col("perplexity") <= F.col("limit"))))
