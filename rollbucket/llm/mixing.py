"""Mixing sources to target weights, in shards that are each a fair sample of the mix.

A source's documents stand in an order drawn by a hash of their ids.  The mix takes as many
whole passes over them as fit into the source's target, and the first part of one more.  In
that order a source is cut into blocks of about equal size.  How many blocks of each source go
to each shard is drawn by a splitting tree: the shards are halved again and again, and each
half gets its share by a multivariate hypergeometric draw, as if all blocks had been shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbucket.llm.tables import saved
from rollbucket.plans.spec import quoted

_WORD = r"[^ \t-\r]+"
_WORD_END = r"(?<=[^ \t-\r])(?=[ \t-\r])"
# The order of documents is a number of 63 bits; its 12 highest make the first cut.
_BITS, _CUT_BITS = 63, 12
# Blocks for each shard, and groups of sources that are dealt together.
_BLOCKS, _STRANDS = 64, 1024


def word_count(text):
    """The number of words, runs without ASCII white space, of a column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def _place(doc_id: str, seed: int):
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 64 - _BITS)


def document_sizes(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   source: str = "source") -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every document, written once."""
    return saved(documents.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                  word_count(F.col(text)).alias("size")), "document-sizes")


def source_targets(sizes: DataFrame, weights: Sequence[int], most: float) -> DataFrame:
    """The words that the mix wants of each source: ``source``, ``number``, ``source_size``, ``target``.

    Sources in the order of their names, NULL last, have ``weights`` in turn and share the size
    of all documents.  None gives more than ``most`` times its size; what it can't give is
    shared by the others in the same way.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    # One row a source from here on, so the windows over all rows are small.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy(F.col("_cap") / F.col("_weight"), "number")
    before, everything = full_first.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    sharing = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    # Words for a weight of one if all sources before this one are exhausted.  It rises up to
    # the first source that isn't, and falls from there, so the highest is the true one.
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(by_name) - 1)
            .withColumns({"_weight": weight, "_cap": F.col("source_size") * F.lit(most)})
            .withColumn("_each", left / sharing)
            .withColumn("_each", F.max("_each").over(everything))
            .select("source", "number", "source_size",
                    F.least(F.col("_weight") * F.col("_each"), "_cap").cast("double").alias("target")))


def _cuts(sizes: DataFrame, wanted: DataFrame, seed: int) -> DataFrame:
    """Where the last, partial pass over each source ends.

    ``_end`` is the place of the last document in it, of which ``_part`` of ``_of`` words are
    taken.  Sums over stretches of places come first, so that only one stretch of each source
    is looked at document by document.
    """
    rows = sizes.select("source", "size", _place("doc_id", seed).alias("_end")).withColumn(
        "_stretch", F.shiftright("_end", _BITS - _CUT_BITS))

    def holding(sums: DataFrame, by: str) -> DataFrame:
        """The one of the ascending ``by`` in which the words wanted run out."""
        before = Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return (sums.withColumn("_before", F.coalesce(F.sum("size").over(before), F.lit(0)))
                .withColumn("_part", F.col("_rest") - F.col("_before"))
                .filter("_part > 0 AND _part <= size"))

    rest = wanted.filter("_rest > 0").select(F.col("source").alias("_source"), "_rest")
    same = F.col("source").eqNullSafe(F.col("_source"))
    stretches = holding(rows.groupBy("source", "_stretch").agg(F.sum("size").alias("size")).join(rest, same),
                        "_stretch")
    found = stretches.select("_source", F.col("_stretch").alias("_last"), F.col("_part").alias("_rest"))
    near = rows.join(found, same & (F.col("_stretch") == F.col("_last")))
    return (holding(near.groupBy("source", "_end", "_rest").agg(F.sum("size").alias("size")), "_end")
            .select(F.col("source").alias("_source"), "_end", "_part", F.col("size").alias("_of")))


def _halved(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each group's ``blocks`` every shard gets, one row a shard."""
    if shards == 1:
        return blocks[None]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards)
    return np.vstack([_halved(drawn, left, rng), _halved(blocks - drawn, shards - left, rng)])


def mix_plan(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), most: float = 3, shards: int = 40,
             seed: int = 0) -> DataFrame:
    """What the mix takes of each source and where its blocks go: one row a source.

    ``sizes`` is what :func:`document_sizes` returns.  ``source``, ``source_size`` and
    ``target`` are for users, the rest is for :func:`mixed`.  The driver sees one number for
    each of at most 1,024 groups of sources; beyond that many sources, some share a group, whose
    blocks are dealt together.
    """
    spark = sizes.sparkSession
    wanted = (source_targets(sizes, weights, most)
              .withColumn("_taken", F.least(F.round("target").cast("bigint"),
                                            F.floor(F.col("source_size") * F.lit(most)).cast("bigint")))
              .withColumn("_passes", F.when(F.col("source_size") > 0, F.expr("_taken DIV source_size")).otherwise(0))
              .withColumn("_rest", F.expr("_taken - _passes * source_size"))
              .withColumn("_all", F.sum("source_size").over(Window.partitionBy())))
    wanted = saved(wanted.withColumn("_blocks", F.greatest(F.lit(1), F.ceil(
        F.col("source_size") * (_BLOCKS * shards) / F.greatest("_all", F.lit(1)))).cast("bigint")), "mix-targets")
    cuts = _cuts(sizes, wanted, seed)
    plan = (wanted.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_all")
            .fillna(-1, ["_end"]).withColumn("_group", F.col("number") % _STRANDS))
    plan = saved(plan, "mix-cuts")
    # The blocks of all passes in a row; the last pass may stop at any of them.
    count = F.col("_passes") * F.col("_blocks") + F.when(F.col("_end") >= 0, _block("_end") + 1).otherwise(0)
    groups = plan.groupBy("_group").agg(F.max(count).alias("n")).orderBy("_group").collect()
    rng = np.random.default_rng(seed)
    dealt = _halved(np.array([g["n"] for g in groups], np.int64), shards, rng) if groups else np.zeros((shards, 0))
    homes = [(g["_group"], rng.permutation(np.repeat(np.arange(shards), dealt[:, i])).tolist())
             for i, g in enumerate(groups)]
    homes = spark.createDataFrame(homes, "_group int, _homes array<int>").withColumn("_shards", F.lit(shards))
    return saved(plan.join(homes, "_group"), "mix-plan")


def _block(place: str):
    """The block of its source in which a place lies; blocks divide the places evenly."""
    return F.shiftright(F.shiftright(place, _BITS - 31) * F.col("_blocks"), 31)


def mixed(documents: DataFrame, plan: DataFrame, text: str = "text", doc_id: str = "doc_id",
          source: str = "source", seed: int = 0) -> DataFrame:
    """The documents of the mix, with ``shard`` and ``copy`` (from 0, where one is taken again).

    ``seed`` is that of :func:`mix_plan`.  Documents stay whole, but for one of each source,
    which may be cut after a word to meet the target.  Whole texts are exchanged once; a shard
    is spread over several tasks, in each of which its rows stand in random order.  The choice
    depends on ids, sources and sizes alone, so a rerun gives the same mix.

    A null text has no words.  Rows that share an id are taken together.  Columns already
    named ``shard`` or ``copy`` are replaced; other names can't clash.
    """
    spark = documents.sparkSession
    names = [c for c in documents.columns if c not in ("shard", "copy")]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.struct(*quoted(names)).alias("d"), _place(doc_id, seed).alias("_at"))
    rows = rows.join(plan, F.col("d")[source].eqNullSafe(F.col("source")))
    copies = F.col("_passes") + (F.col("_at") <= F.col("_end")).cast("bigint")
    rows = rows.withColumn("_copy", F.explode(F.when(copies > 0, F.sequence(F.lit(0).cast("bigint"), copies - 1))))
    body = F.col("d")[text]
    part = F.expr("_part * _words DIV greatest(_of, 1)").cast("int")
    cut = (F.col("_copy") == F.col("_passes")) & (F.col("_at") == F.col("_end"))
    rows = (rows.withColumn("_words", F.when(cut, word_count(body)))
            .withColumn("_text", F.when(cut & (F.col("_part") < F.col("_of")), F.array_join(
                F.slice(F.split(body, _WORD_END), F.lit(1), part), "")).otherwise(body)))
    home = F.get("_homes", (F.col("_copy") * F.col("_blocks") + _block("_at")).cast("int"))
    order = F.xxhash64(F.lit(seed + 1), "_at", "_copy")
    return (rows.select("d", "_text", home.alias("shard"), F.col("_copy").cast("int").alias("copy"),
                        order.alias("_order"), "_shards")
            .repartition(partitions, "shard", F.pmod("_order", F.expr(f"1 + {4 * partitions} DIV _shards")))
            .sortWithinPartitions("shard", "_order")
            .select(*[(F.col("_text") if c == text else F.col("d")[c]).alias(c) for c in names], "shard", "copy"))
