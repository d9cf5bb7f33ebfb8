"""Jobs that create, backfill and maintain rollups over the event table.

The final source is ``event_rows`` with every accepted change of
``change_feed`` applied in ``lsn`` order.  Maintained jobs create the rollup
over ``event_rows`` (backfill), apply the feed batch by batch through the queue
with the automatic flush threshold, flush the finest level, and read the views,
so coarser levels are served as stored totals plus queued deltas.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbucket.functions.json import json_bigint, json_text
from rollbucket.functions.time import hour_start, month_start, week_start
from rollbucket.jobs.feed import FINAL_SOURCE_SQL
from rollbucket.jobs.tables import table, table_stream
from rollbucket.operators.deltas import compact, finest_deltas, finish, nesting_report
from rollbucket.plans import presets
from rollbucket.plans.direct import DirectDailyCounts
from rollbucket.plans.rollup import DEFAULT_FLUSH_THRESHOLD, Rollup, apply_in_batches, reset
from rollbucket.plans.spec import Level, Measure, RollupSpec, cascaded_rollup_spec
from rollbucket.plans.store import Store
from rollbucket.sources.changes import accepted_changes, signed_images
from rollbucket.streaming.maintain import CHANGE_FEED_SCHEMA, count_inserts


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "event_rows")


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "change_feed")


def maintained(spark: SparkSession, tables: str, spec: RollupSpec,
               threshold: int = DEFAULT_FLUSH_THRESHOLD) -> Rollup:
    """Create ``spec`` over the event table, apply the change feed, flush the finest level.

    Each part of the feed is reconciled against the event table as the earlier
    parts left it, so the rollup equals the final table even where a before
    image disagrees with the row it names.
    """
    events = _events(spark, tables)
    rollup = Rollup.create(spark, spec, events, Store.fresh(spark, spec.name))
    apply_in_batches(rollup, _feed(spark, tables), threshold=threshold, current=events)
    rollup.flush(spec.levels[0].name)
    return rollup


def _by_levels_sql(keys: list[str], key_exprs: list[str], aggs: str, source: str = "final") -> str:
    """SQL grouping ``source`` by keys and each of the hourly, daily and monthly buckets."""
    sel = ", ".join(f"{e} AS {k}" for k, e in zip(keys, key_exprs))
    parts = [f"SELECT '{lv}' AS level, {sel}, CAST(date_trunc('{u}', created_at) AS TIMESTAMP) AS bucket, "
             f"payload, repo FROM {source}"
             for lv, u in (("hourly", "hour"), ("daily", "day"), ("monthly", "month"))]
    klist = ", ".join(keys)
    return (f"SELECT level, {klist}, bucket AS created_at, {aggs} FROM ("
            + " UNION ALL ".join(parts) + f") GROUP BY level, {klist}, bucket")


_COMMITS = "CAST(json_extract_string(payload, '$.distinct_size') AS BIGINT)"
_REPONAME = "json_extract_string(repo, '$.name')"


# ----------------------------------------------------------------- single-pass rollups
def count_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per event type and hour over the event table."""
    spec = presets.by_type()
    d = finest_deltas(spec, _events(spark, tables), sign=F.lit(1).cast("bigint"), check_nesting=False)
    return finish(spec, compact(spec, d))


COUNT_ROLLUP_SQL = """
SELECT type, CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS created_at, count(*) AS countstar
FROM event_rows GROUP BY ALL
"""


def sum_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct commits per event type, repository and hour over the event table."""
    spec = presets.by_type_repo()
    d = finest_deltas(spec, _events(spark, tables), sign=F.lit(1).cast("bigint"), check_nesting=False)
    return finish(spec, compact(spec, d))


SUM_ROLLUP_SQL = f"""
SELECT type, {_REPONAME} AS reponame, CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS created_at,
       CAST(sum({_COMMITS}) AS BIGINT) AS num_commits
FROM event_rows GROUP BY ALL
"""


def rollup_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The commit rollup created over the existing rows, read at every level right away."""
    spec = presets.by_type_repo()
    rollup = Rollup.create(spark, spec, _events(spark, tables), Store.fresh(spark, spec.name))
    return rollup.views()


ROLLUP_BACKFILL_SQL = _by_levels_sql(
    ["type", "reponame"], ["type", _REPONAME], f"CAST(sum({_COMMITS}) AS BIGINT) AS num_commits",
    source="event_rows")


def rollup_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Stored columns and types of each level of the commit rollup."""
    spec = presets.by_type_repo()
    rollup = Rollup.create(spark, spec, _events(spark, tables), Store.fresh(spark, spec.name),
                           backfill=False)
    return rollup.table_columns()


def level_nesting_check(spark: SparkSession, tables: str) -> DataFrame:
    """Whether hourly nests in weekly and weekly in monthly, counted over the event rows."""
    spec = RollupSpec(
        name="by_type_weekly",
        keys=(("type", F.col("type")),),
        levels=(Level("hourly", fn=hour_start), Level("weekly", fn=week_start),
                Level("monthly", fn=month_start)),
        measures=(Measure.count("countstar"),),
    )
    return nesting_report(spec, _events(spark, tables))


LEVEL_NESTING_CHECK_SQL = """
WITH b AS (SELECT date_trunc('hour', created_at) AS h, date_trunc('week', created_at) AS w,
                  date_trunc('month', created_at) AS m FROM event_rows)
SELECT 'hourly' AS finer, 'weekly' AS coarser,
       count(*) FILTER (WHERE date_trunc('week', h) <> w) AS violations,
       count(*) FILTER (WHERE date_trunc('week', h) <> w) = 0 AS nests FROM b
UNION ALL
SELECT 'weekly', 'monthly', count(*) FILTER (WHERE date_trunc('month', w) <> m),
       count(*) FILTER (WHERE date_trunc('month', w) <> m) = 0 FROM b
"""


# ----------------------------------------------------------------- maintained rollups
def rollup_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Event counts per type, hourly, daily and monthly, kept through the change feed."""
    return maintained(spark, tables, presets.by_type()).views()


ROLLUP_BY_TYPE_SQL = "WITH " + FINAL_SOURCE_SQL + _by_levels_sql(["type"], ["type"], "count(*) AS countstar")


def rollup_by_type_repo(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct commits per type and repository, hourly, daily and monthly, kept through changes."""
    return maintained(spark, tables, presets.by_type_repo()).views()


ROLLUP_BY_TYPE_REPO_SQL = "WITH " + FINAL_SOURCE_SQL + _by_levels_sql(
    ["type", "reponame"], ["type", _REPONAME], f"CAST(sum({_COMMITS}) AS BIGINT) AS num_commits")


def multi_measure_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and distinct-commit sum together, per type and repository."""
    return maintained(spark, tables, presets.by_type_repo_multi()).views()


MULTI_MEASURE_ROLLUP_SQL = "WITH " + FINAL_SOURCE_SQL + _by_levels_sql(
    ["type", "reponame"], ["type", _REPONAME],
    f"count(*) AS countstar, CAST(sum({_COMMITS}) AS BIGINT) AS num_commits")


def count_column_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Per type and level: all rows, and rows whose distinct-commit value is present."""
    return maintained(spark, tables, presets.by_type_measured()).views()


COUNT_COLUMN_ROLLUP_SQL = "WITH " + FINAL_SOURCE_SQL + _by_levels_sql(
    ["type"], ["type"], f"count(*) AS countstar, count({_COMMITS}) AS measured")


def login_size_spec() -> RollupSpec:
    """Sum of payload ``size`` per actor login, daily then monthly, built from the generator arguments."""
    return cascaded_rollup_spec(
        rollupname="data_by_login",
        group_by=[json_text("actor", "login")],
        group_by_names=["login"],
        cascade=["day", "month"],
        cascade_names=["daily", "monthly"],
        cascade_name="created_at",
        agg_sum=[json_bigint("payload", "size")],
        agg_sum_names=["total_size"],
    )


def cascaded_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """A rollup defined from key expressions, a level chain and one sum, then maintained."""
    return maintained(spark, tables, login_size_spec()).views()


_DAILY_MONTHLY = (("daily", "day"), ("monthly", "month"))


def _dm_sql(key: str, key_expr: str, agg: str) -> str:
    parts = [f"SELECT '{lv}' AS level, {key_expr} AS {key}, "
             f"CAST(date_trunc('{u}', created_at) AS TIMESTAMP) AS b, payload FROM final"
             for lv, u in _DAILY_MONTHLY]
    return (f"SELECT level, {key}, b AS created_at, {agg} FROM (" + " UNION ALL ".join(parts)
            + f") GROUP BY level, {key}, b")


CASCADED_ROLLUP_SQL = "WITH " + FINAL_SOURCE_SQL + _dm_sql(
    "login", "json_extract_string(actor, '$.login')",
    "CAST(sum(CAST(json_extract_string(payload, '$.size') AS BIGINT)) AS BIGINT) AS total_size")


@F.pandas_udf(T.StringType())
def repo_owner(names: pd.Series) -> pd.Series:
    """Owner part of ``owner/name``, lower-cased; the whole name without a slash."""
    return names.str.split("/", n=1).str[0].str.lower()


def owner_spec() -> RollupSpec:
    return RollupSpec(
        name="data_by_owner",
        keys=(("owner", "repo_owner(get_json_object(repo, '$.name'))"),),
        levels=(Level("daily", unit="day"), Level("monthly", unit="month")),
        measures=(Measure.count("countstar"),),
    )


def custom_expression_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Event counts per repository owner, a key computed by a registered user function."""
    spark.udf.register("repo_owner", repo_owner)
    return maintained(spark, tables, owner_spec()).views()


CUSTOM_EXPRESSION_ROLLUP_SQL = "WITH " + FINAL_SOURCE_SQL + _dm_sql(
    "owner", f"lower(split_part({_REPONAME}, '/', 1))", "count(*) AS countstar").replace(
    "payload FROM final", "repo, payload FROM final")


def active_actors(spark: SparkSession, tables: str) -> DataFrame:
    """How many different accounts were active in each repository, hourly, daily and monthly.

    Distinct counts can't be added up, so the rows of each account are counted; an account is
    active while it has any.
    """
    spec = RollupSpec(
        name="data_by_repo_actor", keys=(("reponame", presets.reponame()), ("actor", json_bigint("actor", "id"))),
        levels=presets.HOURLY_DAILY_MONTHLY, measures=(Measure.count("events"),))
    return (maintained(spark, tables, spec).views().groupBy("level", "reponame", "created_at")
            .agg(F.count("actor").alias("actors")))


ACTIVE_ACTORS_SQL = "WITH " + FINAL_SOURCE_SQL + _by_levels_sql(
    ["reponame"], [_REPONAME], "count(DISTINCT CAST(json_extract_string(actor, '$.id') AS BIGINT)) AS actors").replace(
    "payload, repo FROM", "actor, repo FROM")


def trending_repositories(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's ten repositories that rose most above their daily average of the week before.

    The first seven days have no full week before them and are left out.
    """
    spec = RollupSpec(name="data_by_repo_daily", keys=(("reponame", presets.reponame()),),
                      levels=(Level("daily", unit="date"),), measures=(Measure.count("events"),),
                      bucket_name="created_date")
    days = maintained(spark, tables, spec).view("daily")
    start = days.agg((F.min("created_date") + F.expr("INTERVAL 7 DAYS")).cast("date").alias("start"))
    number = F.datediff("created_date", F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("reponame").orderBy(number).rangeBetween(-7, -1)
    rise = F.col("events") * 7 - F.col("week_before")
    best = Window.partitionBy("created_date").orderBy(rise.desc())
    return (days.where("reponame IS NOT NULL")
            .withColumn("week_before", F.coalesce(F.sum("events").over(week), F.lit(0)))
            .where(F.col("created_date") >= start.scalar())
            .withColumn("rank", F.rank().over(best).cast("bigint")).where("rank <= 10")
            .select("created_date", "reponame", "events", "week_before", "rank"))


TRENDING_REPOSITORIES_SQL = "WITH " + FINAL_SOURCE_SQL + f""",
n AS (SELECT CAST(created_at AS DATE) AS d, {_REPONAME} AS reponame, count(*) AS events FROM final GROUP BY ALL),
w AS (SELECT d, reponame, events, CAST(coalesce((SELECT sum(events) FROM n AS b WHERE b.reponame = n.reponame
             AND b.d BETWEEN n.d - 7 AND n.d - 1), 0) AS BIGINT) AS week_before
      FROM n WHERE reponame IS NOT NULL AND d >= (SELECT min(d) + 7 FROM n))
SELECT d AS created_date, reponame, events, week_before,
       rank() OVER (PARTITION BY d ORDER BY events * 7 - week_before DESC) AS rank
FROM w QUALIFY rank <= 10
"""


def rollup_view_keep_empty(spark: SparkSession, tables: str) -> DataFrame:
    """The count rollup by type with groups whose rows all went away shown at zero."""
    return maintained(spark, tables, presets.by_type()).views(keep_empty=True)


ROLLUP_VIEW_KEEP_EMPTY_SQL = "WITH " + FINAL_SOURCE_SQL + """,
img AS (SELECT unnest([before, after]) AS r FROM ch WHERE op IN ('INSERT', 'UPDATE', 'DELETE')),
touched AS (SELECT type, created_at FROM event_rows UNION ALL SELECT r.type, r.created_at FROM img WHERE r IS NOT NULL),
lv AS (SELECT * FROM (VALUES ('hourly', 'hour'), ('daily', 'day'), ('monthly', 'month')) t(level, unit)),
keys AS (SELECT DISTINCT level, type, CAST(date_trunc(unit, created_at) AS TIMESTAMP) AS created_at
         FROM touched, lv),
counts AS (SELECT level, type, CAST(date_trunc(unit, created_at) AS TIMESTAMP) AS created_at, count(*) AS n
           FROM final, lv GROUP BY ALL)
SELECT k.level, k.type, k.created_at, coalesce(c.n, 0) AS countstar
FROM keys k LEFT JOIN counts c USING (level, type, created_at)
"""


def rollup_view_range(spark: SparkSession, tables: str) -> DataFrame:
    """Daily commits of one repository for a range of days, bounds pushed to the scans."""
    rollup = maintained(spark, tables, presets.by_type_repo())
    view = rollup.view("daily", start="2016-04-15", end="2016-04-30")
    return view.where(F.col("reponame") == "mirrorbot/everything")


ROLLUP_VIEW_RANGE_SQL = "WITH " + FINAL_SOURCE_SQL + f"""
SELECT type, {_REPONAME} AS reponame, CAST(date_trunc('day', created_at) AS TIMESTAMP) AS created_at,
       CAST(sum({_COMMITS}) AS BIGINT) AS num_commits
FROM final
WHERE {_REPONAME} = 'mirrorbot/everything'
  AND CAST(created_at AS DATE) BETWEEN DATE '2016-04-15' AND DATE '2016-04-30'
GROUP BY ALL
"""


def queue_prune(spark: SparkSession, tables: str) -> DataFrame:
    """What stays queued at the hourly level after one flush that followed batch 23."""
    spec = presets.by_type_repo_multi()
    feed = _feed(spark, tables)
    rollup = Rollup.create(spark, spec, _events(spark, tables), Store.fresh(spark, spec.name))
    rollup.apply(feed.where(F.col("batch_id") <= 23), key="batches-to-23")
    rollup.flush("hourly")
    rollup.apply(feed.where(F.col("batch_id") > 23), key="batches-after-23")
    q = rollup.queue("hourly")
    return q.select("type", "reponame", "created_at",
                    F.col("countstar").alias("countstar_diff"),
                    F.col("num_commits").alias("num_commits_diff"))


QUEUE_PRUNE_SQL = """
WITH ch AS (SELECT DISTINCT ON (lsn) * FROM change_feed ORDER BY lsn),
img AS (
  SELECT batch_id, -1 AS sign, before AS r FROM ch
  WHERE (op = 'UPDATE' AND before IS NOT NULL AND after IS NOT NULL) OR (op = 'DELETE' AND before IS NOT NULL)
  UNION ALL
  SELECT batch_id, 1, after FROM ch
  WHERE (op = 'INSERT' AND after IS NOT NULL) OR (op = 'UPDATE' AND before IS NOT NULL AND after IS NOT NULL))
SELECT r.type AS type, json_extract_string(r.repo, '$.name') AS reponame,
       CAST(date_trunc('hour', r.created_at) AS TIMESTAMP) AS created_at,
       CAST(sum(sign) AS BIGINT) AS countstar_diff,
       CAST(sum(sign * CAST(json_extract_string(r.payload, '$.distinct_size') AS BIGINT)) AS BIGINT)
         AS num_commits_diff
FROM img WHERE batch_id > 23 GROUP BY ALL
"""


def auto_flush(spark: SparkSession, tables: str) -> DataFrame:
    """Each automatic flush of the finest level: the batch after which it ran and what it folded."""
    spec = presets.by_type_repo()
    rollup = Rollup.create(spark, spec, _events(spark, tables), Store.fresh(spark, spec.name))
    flushes = apply_in_batches(rollup, _feed(spark, tables), threshold=DEFAULT_FLUSH_THRESHOLD)
    return spark.createDataFrame(flushes, "batch_id bigint, pending bigint")


# Changes whose event time is this far before their commit count as late.
LATE_AFTER = "INTERVAL 1 DAY"


def late_data(spark: SparkSession, tables: str) -> DataFrame:
    """Buckets touched by late changes, with their exact counts: nothing is dropped as late.

    A change is late when its image's event time is more than a day before the
    change was committed.  Each such bucket is listed per level with the number
    of late images it received and its count in the maintained view.
    """
    spec = presets.by_type()
    rollup = maintained(spark, tables, spec)
    late_rows = (signed_images(accepted_changes(_feed(spark, tables)), "committed_at")
                 .where(F.col("created_at") < F.col("committed_at") - F.expr(LATE_AFTER)))
    out = None
    for lv in spec.levels:
        touched = (late_rows.select("type", spec.bucket(lv, F.col("created_at")).alias("created_at"))
                   .groupBy("type", "created_at").agg(F.count(F.lit(1)).alias("late_changes")))
        view = rollup.view(lv.name, keep_empty=True)
        part = (touched.join(view, ["type", "created_at"], "left")
                .select(F.lit(lv.name).alias("level"), "type", "created_at",
                        F.coalesce("countstar", F.lit(0)).alias("countstar"), "late_changes"))
        out = part if out is None else out.unionByName(part)
    return out


def rollup_reset(spark: SparkSession, tables: str) -> DataFrame:
    """Drop every rollup of a store, then create the definitions afresh over the event table."""
    store = Store.fresh(spark, "reset")
    events = _events(spark, tables)
    specs = [presets.by_type(), presets.by_type_repo()]
    for spec in specs:
        Rollup.create(spark, spec, events, store)
    dropped = set(reset(spark, store))
    out = None
    for spec in specs:
        again = Rollup.create(spark, spec, events, store)
        for lv in spec.level_names:
            part = (again.view(lv).agg(F.count(F.lit(1)).alias("groups"))
                    .select(F.lit(spec.name).alias("rollup"), F.lit(lv).alias("level"),
                            F.lit(spec.name in dropped).alias("dropped"), "groups"))
            out = part if out is None else out.unionByName(part)
    return out


# ----------------------------------------------------------------- daily counters
def daily_counts_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The daily counter created over the existing rows: its stored counts, queue empty."""
    spec = presets.daily_counts()
    rollup = Rollup.create(spark, spec, _events(spark, tables), Store.fresh(spark, spec.name))
    return rollup.stored("daily")


DAILY_COUNTS_BACKFILL_SQL = """
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS value FROM event_rows GROUP BY 1
"""


def direct_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily counts with no queue: each batch of inserts is merged as it arrives; updates and deletes ignored."""
    store = Store.fresh(spark, "direct")
    counts = DirectDailyCounts(store)
    counts.create(_events(spark, tables))
    feed = table_stream(spark, tables, "change_feed", CHANGE_FEED_SCHEMA)
    count_inserts(feed, counts, store.path("checkpoint"), "inserts").awaitTermination()
    return counts.read()


DIRECT_DAILY_COUNTS_SQL = """
WITH ins AS (SELECT DISTINCT ON (lsn) * FROM change_feed WHERE op = 'INSERT' AND after IS NOT NULL ORDER BY lsn),
d AS (SELECT CAST(created_at AS DATE) AS created_date FROM event_rows
      UNION ALL SELECT CAST(after.created_at AS DATE) FROM ins)
SELECT created_date, count(*) AS value FROM d GROUP BY 1
"""


def queued_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact events per day kept through a queue of signed changes and flushes."""
    return maintained(spark, tables, presets.daily_counts()).view("daily")


QUEUED_DAILY_COUNTS_SQL = "WITH " + FINAL_SOURCE_SQL + """
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS value FROM final GROUP BY 1
"""
