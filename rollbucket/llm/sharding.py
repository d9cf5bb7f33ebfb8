"""A uniform shuffle of all rows into shards of exact size."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbucket.llm.tables import saved

# monotonically_increasing_id() holds the partition above this bit and the row's place below it.
_PLACE_BITS = 33


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls, taken from ``good`` and ``bad`` ones, are good.

    Inverts the distribution over 14 standard deviations around the mean, outside
    which nothing is left in double precision, so it works for any population.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    total = good + bad
    if low == high:
        return low
    mean = drawn * good / total
    reach = 14 * (mean * (bad / total) * max(total - drawn, 1) / total) ** 0.5 + 30
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(weight, rng.random() * weight[-1], "right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each partition, how many of its rows go to each shard.

    The counts follow the law of a uniform random permutation of all rows cut into
    ``shards`` pieces whose sizes differ by at most one.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for count in rows:
        line, left, rest = [], count, sum(room)
        for shard in range(shards):
            rest -= room[shard]
            taken = hypergeometric(rng, room[shard], rest, left) if left else 0
            line.append(taken)
            left -= taken
            room[shard] -= taken
        matrix.append(line)
    return matrix


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0, strata: int | None = None,
                    shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Deal all rows to ``shards`` shards in uniformly random order.

    Adds ``shard`` (0 to ``shards`` - 1; sizes differ by at most one) and ``slot`` (the
    row's place in its shard, gapless from 0).  Each partition is permuted where it lies
    and written once; the driver draws the exact number of rows that go from each
    partition to each shard; then rows are permuted again inside their shard.  A shard is
    ordered in ``strata`` random pieces (default: as many as keep all shuffle partitions
    busy), so that none is ever sorted by one task.

    Nulls, repeated rows and empty tables need no care, as no value of a row is read.
    Columns already named like the two new ones are replaced.
    """
    spark = rows.sparkSession
    strata = strata or 1 + 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // shards
    place = F.monotonically_increasing_id()
    held = saved(rows.drop(shard, slot).withColumn("_key", F.rand(seed))
                 .sortWithinPartitions("_key").drop("_key").withColumn("_place", place), "permuted")
    part, rank = F.shiftright("_place", _PLACE_BITS), F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    held = held.withColumns({"_part": part, "_rank": rank})

    counts = held.groupBy("_part").count().orderBy("_part").collect()
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    limits = [{"p": r["_part"], "c": np.cumsum(line).tolist()} for r, line in zip(counts, matrix)]
    plan = (spark.range(1).select(F.explode(F.from_json(
        F.lit(json.dumps(limits)), "array<struct<p:bigint,c:array<bigint>>>")).alias("_to"))
        .select(F.col("_to.p").alias("_part"), F.col("_to.c").alias("_limits")))
    dealt = (held.join(plan, "_part")
             .withColumn(shard, F.size(F.filter("_limits", lambda c: c <= F.col("_rank"))))
             .drop("_limits", "_part", "_rank"))
    return _numbered(dealt, F.xxhash64(F.lit(seed), "_place"), strata, shard, slot).drop("_place")


def _numbered(rows: DataFrame, key: Column, strata: int, shard: str, slot: str) -> DataFrame:
    """Number the rows of each shard from 0 in the order of ``key``, stratum by stratum."""
    rows = rows.withColumn("_key", key).withColumn("_stratum", F.pmod("_key", F.lit(strata)))
    before = Window.partitionBy(shard).orderBy("_stratum").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard, "_stratum").count()
              .select(shard, "_stratum", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(shard, "_stratum").orderBy("_key", "_place")
    return (rows.withColumn("_row", F.row_number().over(inside) - 1)
            .join(starts, [shard, "_stratum"])
            .withColumn(slot, F.col("_start") + F.col("_row"))
            .drop("_start", "_row", "_stratum", "_key"))
