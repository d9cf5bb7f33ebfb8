"""Operators over stored totals and queued diffs kept one table per level.

Stored totals are ``(level, keys..., bucket, measure)`` and queued diffs
``(level, keys..., bucket, measure_diff)``; several rows may make up one group
and a NULL key equals NULL.  Every operator is a union of tagged rows followed
by one aggregation, so NULL keys match, hot keys are combined map-side before
the shuffle, and no join or pair enumeration is needed.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rebucket = Callable[[Column], Column]


def union_pending(totals: DataFrame, queue: DataFrame, group: Sequence[str],
                  measure: str, diff: str) -> DataFrame:
    """Totals and diffs stacked, the diff renamed to the measure, with their origin."""
    t = totals.select(F.lit("totals").alias("origin"), *group, F.col(measure))
    q = queue.select(F.lit("queue").alias("origin"), *group, F.col(diff).alias(measure))
    return t.unionByName(q)


def null_sum(c: str | Column) -> Column:
    """SQL SUM: NULLs skipped, NULL when nothing non-null is summed."""
    return F.sum(c)


def queue_compact(queue: DataFrame, group: Sequence[str], diff: str) -> DataFrame:
    """One row per group: net diff (NULL if no non-null diff) and the rows compacted."""
    return queue.groupBy(*group).agg(null_sum(diff).alias(diff),
                                     F.count(F.lit(1)).alias("queued_rows"))


def _tagged(totals: DataFrame, queue: DataFrame, group: Sequence[str],
            measure: str, diff: str) -> DataFrame:
    t = totals.select(*group, F.col(measure).alias("_v"),
                      F.lit(1).alias("_in_totals"), F.lit(0).alias("_in_queue"))
    q = queue.select(*group, F.col(diff).alias("_v"),
                     F.lit(0).alias("_in_totals"), F.lit(1).alias("_in_queue"))
    return (t.unionByName(q).groupBy(*group)
            .agg(null_sum("_v").alias("_v"), F.max("_in_totals").alias("_in_totals"),
                 F.max("_in_queue").alias("_in_queue"),
                 F.sum("_in_queue").alias("_queued_rows")))


def exists_flag(totals: DataFrame, queue: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each distinct queued group, with whether the same group has a stored row."""
    t = totals.select(*group, F.lit(1).alias("_t"), F.lit(0).alias("_q"))
    q = queue.select(*group, F.lit(0).alias("_t"), F.lit(1).alias("_q"))
    g = t.unionByName(q).groupBy(*group).agg(F.max("_t").alias("_t"), F.max("_q").alias("_q"))
    return g.where(F.col("_q") == 1).select(*group, (F.col("_t") == 1).alias("does_exist"))


def merge_matched(totals: DataFrame, queue: DataFrame, group: Sequence[str],
                  measure: str, diff: str) -> DataFrame:
    """Groups both stored and queued: stored values plus queued diffs, summed together."""
    g = _tagged(totals, queue, group, measure, diff)
    return (g.where((F.col("_in_totals") == 1) & (F.col("_in_queue") == 1))
            .select(*group, F.col("_v").alias(measure)))


def merge_unmatched(totals: DataFrame, queue: DataFrame, group: Sequence[str],
                    measure: str, diff: str) -> DataFrame:
    """Queued groups not yet stored: a new total starting at the net diff."""
    g = _tagged(totals, queue, group, measure, diff)
    return (g.where((F.col("_in_totals") == 0) & (F.col("_in_queue") == 1))
            .select(*group, F.col("_v").alias(measure)))


def flush_counts(totals: DataFrame, queue: DataFrame, group: Sequence[str],
                 measure: str, diff: str, by: Sequence[str] = ()) -> DataFrame:
    """What a flush would do, per ``by`` (for example the level): groups inserted,
    groups updated and queue rows removed."""
    g = _tagged(totals, queue, group, measure, diff)
    return (g.where(F.col("_in_queue") == 1).groupBy(*by)
            .agg(F.count_if(F.col("_in_totals") == 0).alias("inserted"),
                 F.count_if(F.col("_in_totals") == 1).alias("updated"),
                 F.sum("_queued_rows").alias("pruned")))


def reaggregate(rows: DataFrame, keys: Sequence[str], bucket: str, measure: str,
                coarser: Rebucket) -> DataFrame:
    """Re-bucket finer rows to a coarser level and sum the measure (counts sum too)."""
    return (rows.select(*keys, coarser(F.col(bucket)).alias(bucket), measure)
            .groupBy(*keys, bucket).agg(null_sum(measure).alias(measure)))


def realtime_view(totals: DataFrame, queue: DataFrame, keys: Sequence[str], bucket: str,
                  measure: str, diff: str,
                  levels: Sequence[tuple[str, Rebucket]], level_col: str = "level") -> DataFrame:
    """Every level read exactly without a flush.

    Level L sums its stored rows, its own queue and the queue of every finer level, all
    re-bucketed to L.  Finer stored totals are never read: what they hold has already been
    passed on.  ``levels`` is the chain, finest first.  Each table is read once; a queued
    row is repeated for its own level and every coarser one.
    """
    depth = F.nullif(F.array_position(F.array(*[F.lit(name) for name, _ in levels]), F.col(level_col)), F.lit(0))
    views = F.array(*[F.struct(F.lit(i).alias("depth"), F.lit(name).alias("level"),
                               to_level(F.col(bucket)).alias("bucket"))
                      for i, (name, to_level) in enumerate(levels, 1)])

    def at(rows: DataFrame, value: str, wanted: Callable[[Column], Column]) -> DataFrame:
        return (rows.select(*keys, F.col(value).alias("_v"), F.explode(F.filter(views, wanted)).alias("_at"))
                .select(F.col("_at.level").alias(level_col), *keys, F.col("_at.bucket").alias(bucket), "_v"))

    return (at(totals, measure, lambda view: view["depth"] == depth)
            .unionByName(at(queue, diff, lambda view: view["depth"] >= depth))
            .groupBy(level_col, *keys, bucket).agg(null_sum("_v").alias(measure)))


def corrections(truth: DataFrame, totals: DataFrame, queue: DataFrame, keys: Sequence[str], bucket: str,
                measure: str, diff: str, levels: Sequence[tuple[str, Rebucket]], level_col: str = "level") -> DataFrame:
    """The diffs to queue so that every level answers ``truth``, rows of keys, bucket column and measure.

    A correction also reaches all coarser levels.  So the finest level needs the truth less
    its answer, and any other what the next finer level answers less its own answer.  A queued row
    is part of every coarser answer alike, and counts at its own level only.  NULL is 0; groups
    that need nothing are left out.
    """
    at = {name: to_level for name, to_level in levels}
    names = list(at)

    def moved(rows: DataFrame, level: str, value: Column) -> DataFrame:
        return rows.select(F.lit(level).alias(level_col), *keys, at[level](F.col(bucket)).alias(bucket), value.alias(diff))

    parts = [moved(truth, names[0], F.col(measure))]
    for i, name in enumerate(names):
        own = totals.where(F.col(level_col) == name)
        parts.append(moved(own, name, -F.col(measure)))
        parts.append(moved(queue.where(F.col(level_col) == name), name, -F.col(diff)))
        if i + 1 < len(names):
            parts.append(moved(own, names[i + 1], F.col(measure)))
    return (reduce(DataFrame.unionByName, parts).groupBy(level_col, *keys, bucket)
            .agg(null_sum(diff).alias(diff)).where(F.col(diff) != 0))


def backlog(queue: DataFrame, group: Sequence[str], threshold: int,
            level_col: str = "level") -> DataFrame:
    """Per level: queued rows, distinct queued groups (NULL equal to NULL), flush due."""
    per_group = queue.groupBy(level_col, *group).agg(F.count(F.lit(1)).alias("_n"))
    return (per_group.groupBy(level_col)
            .agg(F.sum("_n").alias("pending_rows"), F.count(F.lit(1)).alias("pending_groups"))
            .select(level_col, "pending_rows", "pending_groups",
                    (F.col("pending_rows") >= threshold).alias("due")))
