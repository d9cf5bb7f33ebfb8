"""Jobs over stored totals and queued diffs kept one table per level.

``repo_totals``/``repo_deltas`` hold the commit rollup by type and repository
at levels hourly, daily and monthly; ``day_totals``/``day_deltas`` the daily
event counter.  A group is (level, type, reponame, created_at) with NULL equal
to NULL, and all of a group's rows count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbucket.functions.time import day_start, hour_start, month_start
from rollbucket.jobs.tables import table
from rollbucket.operators import merge
from rollbucket.plans import presets
from rollbucket.plans.rollup import DEFAULT_FLUSH_THRESHOLD, Rollup
from rollbucket.plans.store import Store

KEYS = ["type", "reponame"]
GROUP = ["level", "type", "reponame", "created_at"]
LEVELS = [("hourly", hour_start), ("daily", day_start), ("monthly", month_start)]


def _repo(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables, "repo_totals"), table(spark, tables, "repo_deltas")


def _by_level(df: DataFrame) -> dict[str, DataFrame]:
    return {name: df.where(F.col("level") == name) for name, _ in LEVELS}


def _adopted_repo(spark: SparkSession, tables: str) -> Rollup:
    """The commit rollup rebuilt from the given per-level totals and queues."""
    totals, deltas = _repo(spark, tables)
    store = Store.fresh(spark, "repo")
    source = table(spark, tables, "event_rows")
    return Rollup.adopt(spark, presets.by_type_repo(), source, _by_level(totals),
                        _by_level(deltas), store, measure="num_commits", diff="num_commits_diff")


def union_pending(spark: SparkSession, tables: str) -> DataFrame:
    """Stored totals and queued diffs as one row set, the diff renamed to the measure."""
    totals, deltas = _repo(spark, tables)
    return merge.union_pending(totals, deltas, GROUP, "num_commits", "num_commits_diff")


UNION_PENDING_SQL = """
SELECT 'totals' AS origin, level, type, reponame, created_at, num_commits FROM repo_totals
UNION ALL
SELECT 'queue', level, type, reponame, created_at, num_commits_diff FROM repo_deltas
"""


def queue_compact(spark: SparkSession, tables: str) -> DataFrame:
    """Each level's queued diffs netted to one diff per group."""
    _, deltas = _repo(spark, tables)
    return merge.queue_compact(deltas, GROUP, "num_commits_diff")


QUEUE_COMPACT_SQL = """
SELECT level, type, reponame, created_at, CAST(sum(num_commits_diff) AS BIGINT) AS num_commits_diff,
       count(*) AS queued_rows
FROM repo_deltas GROUP BY ALL
"""


def delta_exists_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Each queued group, marked by whether it is already stored at its level."""
    totals, deltas = _repo(spark, tables)
    return merge.exists_flag(totals, deltas, GROUP)


DELTA_EXISTS_FLAG_SQL = """
SELECT DISTINCT level, type, reponame, created_at,
       EXISTS (SELECT 1 FROM repo_totals t WHERE t.level = d.level AND t.type = d.type
               AND t.reponame IS NOT DISTINCT FROM d.reponame AND t.created_at = d.created_at) AS does_exist
FROM repo_deltas d
"""


def merge_update_matched(spark: SparkSession, tables: str) -> DataFrame:
    """Groups stored and queued: the stored total plus the net queued diff."""
    totals, deltas = _repo(spark, tables)
    return merge.merge_matched(totals, deltas, GROUP, "num_commits", "num_commits_diff")


_TAGGED_SQL = """
WITH t AS (SELECT level, type, reponame, created_at, num_commits AS v, 1 AS in_t, 0 AS in_q FROM repo_totals
           UNION ALL
           SELECT level, type, reponame, created_at, num_commits_diff, 0, 1 FROM repo_deltas),
g AS (SELECT level, type, reponame, created_at, CAST(sum(v) AS BIGINT) AS num_commits,
             max(in_t) AS in_t, max(in_q) AS in_q, sum(in_q) AS queued
      FROM t GROUP BY ALL)
"""

MERGE_UPDATE_MATCHED_SQL = _TAGGED_SQL + """
SELECT level, type, reponame, created_at, num_commits FROM g WHERE in_t = 1 AND in_q = 1
"""


def merge_insert_unmatched(spark: SparkSession, tables: str) -> DataFrame:
    """Queued groups not yet stored: a new total at the net queued diff."""
    totals, deltas = _repo(spark, tables)
    return merge.merge_unmatched(totals, deltas, GROUP, "num_commits", "num_commits_diff")


MERGE_INSERT_UNMATCHED_SQL = _TAGGED_SQL + """
SELECT level, type, reponame, created_at, num_commits FROM g WHERE in_t = 0 AND in_q = 1
"""


def cascade_reaggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Stored hourly totals re-bucketed to days and summed."""
    totals, _ = _repo(spark, tables)
    hourly = totals.where(F.col("level") == "hourly")
    return merge.reaggregate(hourly, KEYS, "created_at", "num_commits", day_start)


CASCADE_REAGGREGATE_SQL = """
SELECT type, reponame, CAST(date_trunc('day', created_at) AS TIMESTAMP) AS created_at,
       CAST(sum(num_commits) AS BIGINT) AS num_commits
FROM repo_totals WHERE level = 'hourly' GROUP BY ALL
"""


def realtime_rollup_view(spark: SparkSession, tables: str) -> DataFrame:
    """Every level read exactly with no flush: its totals plus its own and finer queues."""
    totals, deltas = _repo(spark, tables)
    return merge.realtime_view(totals, deltas, KEYS, "created_at", "num_commits",
                               "num_commits_diff", LEVELS)


REALTIME_ROLLUP_VIEW_SQL = """
WITH lv(level, unit, depth) AS (VALUES ('hourly', 'hour', 0), ('daily', 'day', 1), ('monthly', 'month', 2)),
parts AS (
  SELECT lv.level, unit, type, reponame, created_at, num_commits AS v FROM repo_totals JOIN lv USING (level)
  UNION ALL
  SELECT lv.level, lv.unit, type, reponame, created_at, num_commits_diff
  FROM repo_deltas q JOIN lv AS own ON own.level = q.level JOIN lv ON lv.depth >= own.depth)
SELECT level, type, reponame, CAST(date_trunc(unit, created_at) AS TIMESTAMP) AS created_at,
       CAST(sum(v) AS BIGINT) AS num_commits
FROM parts GROUP BY ALL
"""


def queue_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Per level: queued rows, distinct queued groups, and whether a flush is due."""
    _, deltas = _repo(spark, tables)
    return merge.backlog(deltas, ["type", "reponame", "created_at"], DEFAULT_FLUSH_THRESHOLD)


QUEUE_BACKLOG_SQL = """
WITH g AS (SELECT level, type, reponame, created_at, count(*) AS n FROM repo_deltas GROUP BY ALL)
SELECT level, CAST(sum(n) AS BIGINT) AS pending_rows, count(*) AS pending_groups, sum(n) >= 10000 AS due
FROM g GROUP BY level
"""


def flush_level(spark: SparkSession, tables: str) -> DataFrame:
    """Flush the hourly level: its new stored totals, one row per group."""
    rollup = _adopted_repo(spark, tables)
    rollup.flush("hourly")
    stored = rollup.stored("hourly")
    return stored.select(F.lit("hourly").alias("level"), *stored.columns)


FLUSH_LEVEL_SQL = _TAGGED_SQL + """
SELECT level, type, reponame, created_at, num_commits FROM g WHERE level = 'hourly'
"""


def cascade_flush(spark: SparkSession, tables: str) -> DataFrame:
    """Flush hourly, daily, monthly in order: every level's new stored totals."""
    rollup = _adopted_repo(spark, tables)
    rollup.flush_all()
    out = None
    for name, _ in LEVELS:
        s = rollup.stored(name)
        s = s.select(F.lit(name).alias("level"), *s.columns)
        out = s if out is None else out.unionByName(s)
    return out


CASCADE_FLUSH_SQL = """
WITH parts AS (
  SELECT level, type, reponame, created_at, num_commits AS v FROM repo_totals
  UNION ALL SELECT level, type, reponame, created_at, num_commits_diff FROM repo_deltas
  UNION ALL SELECT 'daily', type, reponame, CAST(date_trunc('day', created_at) AS TIMESTAMP), num_commits_diff
            FROM repo_deltas WHERE level = 'hourly'
  UNION ALL SELECT 'monthly', type, reponame, CAST(date_trunc('month', created_at) AS TIMESTAMP), num_commits_diff
            FROM repo_deltas WHERE level IN ('hourly', 'daily'))
SELECT level, type, reponame, created_at, CAST(sum(v) AS BIGINT) AS num_commits FROM parts GROUP BY ALL
"""


def flush_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per level flushed on its own: groups inserted, groups updated, queue rows removed."""
    totals, deltas = _repo(spark, tables)
    return merge.flush_counts(totals, deltas, GROUP, "num_commits", "num_commits_diff", by=["level"])


FLUSH_STATS_SQL = _TAGGED_SQL + """
SELECT level, count(*) FILTER (WHERE in_t = 0) AS inserted, count(*) FILTER (WHERE in_t = 1) AS updated,
       CAST(sum(queued) AS BIGINT) AS pruned
FROM g WHERE in_q = 1 GROUP BY level
"""


# ----------------------------------------------------------------- daily counter
def _adopted_days(spark: SparkSession, tables: str) -> Rollup:
    totals = table(spark, tables, "day_totals")
    deltas = table(spark, tables, "day_deltas")
    source = table(spark, tables, "event_rows")
    return Rollup.adopt(spark, presets.daily_counts(), source, {"daily": totals},
                        {"daily": deltas}, Store.fresh(spark, "days"), measure="value", diff="diff")


def daily_counts_view(spark: SparkSession, tables: str) -> DataFrame:
    """Daily counts read exactly: stored counts plus queued diffs; dates at 0 left out."""
    both = merge.union_pending(table(spark, tables, "day_totals"), table(spark, tables, "day_deltas"),
                               ["created_date"], "value", "diff")
    return both.groupBy("created_date").agg(F.sum("value").alias("value")).where("value <> 0")


DAILY_COUNTS_VIEW_SQL = """
SELECT created_date, CAST(sum(v) AS BIGINT) AS value FROM (
  SELECT created_date, value AS v FROM day_totals UNION ALL SELECT created_date, diff FROM day_deltas)
GROUP BY created_date HAVING sum(v) <> 0
"""


def daily_counts_flush(spark: SparkSession, tables: str) -> DataFrame:
    """Queued daily diffs folded into the stored counts: the new stored counts."""
    rollup = _adopted_days(spark, tables)
    rollup.flush("daily")
    return rollup.stored("daily")


DAILY_COUNTS_FLUSH_SQL = """
SELECT created_date, CAST(sum(v) AS BIGINT) AS value FROM (
  SELECT created_date, value AS v FROM day_totals UNION ALL SELECT created_date, diff FROM day_deltas)
GROUP BY created_date
"""
