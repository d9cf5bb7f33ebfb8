"""Jobs applying the scalar functions to every event row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbucket.functions.json import json_bigint as _json_bigint
from rollbucket.functions.json import json_text as _json_text
from rollbucket.functions.time import cast_date as _cast_date
from rollbucket.functions.time import day_start, hour_start, month_start
from rollbucket.jobs.tables import table
from rollbucket.plans import presets


def json_text(spark: SparkSession, tables: str) -> DataFrame:
    """Repository name of each event, from its repo JSON."""
    ev = table(spark, tables, "event_rows")
    return ev.select("id", _json_text("repo", "name").alias("reponame"))


JSON_TEXT_SQL = "SELECT id, json_extract_string(repo, '$.name') AS reponame FROM event_rows"


def json_bigint(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct commit count of each event as a 64-bit integer; non-integers fail."""
    ev = table(spark, tables, "event_rows")
    return ev.select("id", _json_bigint("payload", "distinct_size").alias("distinct_size"))


JSON_BIGINT_SQL = """
SELECT id, CAST(json_extract_string(payload, '$.distinct_size') AS BIGINT) AS distinct_size FROM event_rows
"""


def time_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Start of each event's hour, day and month, the same in every session time zone."""
    ev = table(spark, tables, "event_rows")
    return ev.select("id", hour_start("created_at").alias("hour_start"),
                     day_start("created_at").alias("day_start"),
                     month_start("created_at").alias("month_start"))


TIME_BUCKET_SQL = """
SELECT id, CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS hour_start,
       CAST(date_trunc('day', created_at) AS TIMESTAMP) AS day_start,
       CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month_start
FROM event_rows
"""


def cast_date(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar day of each event."""
    ev = table(spark, tables, "event_rows")
    return ev.select("id", _cast_date("created_at").alias("created_date"))


CAST_DATE_SQL = "SELECT id, CAST(created_at AS DATE) AS created_date FROM event_rows"


def computed_group_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Named keys and hourly bucket of the commit rollup, evaluated on every event."""
    ev = table(spark, tables, "event_rows")
    spec = presets.by_type_repo()
    return ev.select("id", *spec.key_columns(),
                     spec.bucket(spec.levels[0], F.col(spec.bucket_source)).alias(spec.bucket_name))


COMPUTED_GROUP_KEYS_SQL = """
SELECT id, type, json_extract_string(repo, '$.name') AS reponame,
       CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS created_at
FROM event_rows
"""
