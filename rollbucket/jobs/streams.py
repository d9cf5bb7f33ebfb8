"""Jobs that maintain rollups from the change feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from rollbucket.jobs.rollups import QUEUED_DAILY_COUNTS_SQL, ROLLUP_BY_TYPE_REPO_SQL
from rollbucket.jobs.tables import table, table_stream
from rollbucket.plans import presets
from rollbucket.plans.rollup import Rollup
from rollbucket.plans.spec import RollupSpec
from rollbucket.plans.store import Store
from rollbucket.streaming.maintain import CHANGE_FEED_SCHEMA, maintain


def stream_into(spark: SparkSession, tables: str, spec: RollupSpec) -> Rollup:
    """Create ``spec`` over the event table, then apply the change feed read as a stream.

    What a change retracts is what the rollup counted for its row, so the rollup equals
    the final table.
    """
    store = Store.fresh(spark, spec.name)
    events = table(spark, tables, "event_rows")
    rollup = Rollup.create(spark, spec, events, store)
    stream = table_stream(spark, tables, "change_feed", CHANGE_FEED_SCHEMA)
    query = maintain(stream, [rollup], store.path("checkpoints", spec.name), name="changes",
                     base=events)
    query.awaitTermination()
    return rollup


def stream_maintenance(spark: SparkSession, tables: str) -> DataFrame:
    """The commit rollup by type and repository maintained from the streamed change feed."""
    return stream_into(spark, tables, presets.by_type_repo()).views()


STREAM_MAINTENANCE_SQL = ROLLUP_BY_TYPE_REPO_SQL


def daily_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Events per day maintained from the streamed change feed."""
    return stream_into(spark, tables, presets.daily_counts()).view("daily")


DAILY_COUNTS_STREAM_SQL = QUEUED_DAILY_COUNTS_SQL
