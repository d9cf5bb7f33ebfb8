"""Stream maintenance: stop, restart on the same checkpoint, and replays change nothing.

The change feed is made up for the test (see test_rollup.random_case) and
written as several Parquet files, one micro-batch each.
"""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rollbucket.plans import presets
from rollbucket.plans.rollup import Rollup
from rollbucket.plans.store import Store
from rollbucket.sources.changes import final_rows
from rollbucket.sources.events import EVENT_SCHEMA
from rollbucket.streaming.maintain import CHANGE_FEED_SCHEMA, change_stream, maintain
from test_rollup import brute_force, random_case, rows_of


def _write_batches(spark, feed, folder, batches):
    # One Parquet file per batch at the top of the folder, as a feed writer would add them.
    for b in batches:
        pq.write_table(feed.where(F.col("batch_id") == b).toArrow(), f"{folder}/batch-{b:04d}.parquet")


def test_stream_resumes_without_losing_or_repeating_changes(spark):
    base, changes = random_case(11, n_rows=40, n_changes=60)
    events = spark.createDataFrame(base, EVENT_SCHEMA)
    feed = spark.createDataFrame(changes, CHANGE_FEED_SCHEMA)
    batches = sorted(r[0] for r in feed.select("batch_id").distinct().collect())
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    store = Store.fresh(spark, "test-stream")
    spec = presets.by_type_repo("t_stream")
    rollup = Rollup.create(spark, spec, events, store)
    checkpoint = store.path("checkpoints", "t_stream")

    def run():
        stream = change_stream(spark, folder, files_per_batch=1)
        q = maintain(stream, [rollup], checkpoint, name="feed", base=events)
        q.awaitTermination()

    half = len(batches) // 2
    _write_batches(spark, feed, folder, batches[:half])
    run()
    # Stopped after the first half; the rest of the feed arrives later.
    _write_batches(spark, feed, folder, batches[half:])
    run()
    expected = rows_of(brute_force(spark, spec, final_rows(events, feed)))
    assert rows_of(rollup.views()) == expected
    # A restart with nothing new changes nothing.
    run()
    assert rows_of(rollup.views()) == expected
