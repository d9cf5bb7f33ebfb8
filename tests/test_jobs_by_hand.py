"""Jobs on a few made-up rows, with the expected results written out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rollbucket.jobs import archive, rollups, stored
from rollbucket.operators import merge
from rollbucket.sources.events import EVENT_SCHEMA
from rollbucket.streaming.maintain import CHANGE_FEED_SCHEMA


def at(day: int, hour: int = 5, month: int = 2) -> dt.datetime:
    return dt.datetime(2016, month, day, hour, 20)


def event(i: int, when: dt.datetime, kind: str = "PushEvent", commits: int | None = 1):
    payload = None if commits is None else json.dumps({"distinct_size": commits})
    return (i, 1000 + i, kind, True, when, None, json.dumps({"name": "a/x"}), None, payload)


def line(i: int, when: str, **more) -> str:
    return json.dumps({"id": str(i), "type": "PushEvent", "public": True, "created_at": when} | more)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two events, one change of each kind, and three archive files, one of them bad."""
    root = str(tmp_path_factory.mktemp("tables"))
    first, second = event(1, at(23)), event(2, at(24), "ForkEvent", None)
    feed = [(1, 0, at(1, month=3), "INSERT", None, event(9, at(1, month=1), commits=4)),
            (2, 0, at(1, month=3), "UPDATE", first, event(1, at(1, month=3))),
            (3, 1, at(1, month=3), "DELETE", second, None), (4, 1, at(1, month=3), "TRUNCATE", None, None)]
    lines = [("2016-02-22-5.json.gz", 1, line(5, "2016-02-22T05:10:00Z")),
             ("2016-02-22-5.json.gz", 3, '{"id": "\\u0000"'),
             ("2016-02-22-6.json.gz", 1, line(6, "2016-02-22T06:10:00Z")),
             ("2016-02-22-6.json.gz", 2, line(7, "2016-02-22T06:10:00Z", type=None)),
             ("2016-03-06-23.json.gz", 1, line(8, "2016-03-06T22:59:00-08:00", org=None))]
    stamp = dt.datetime(2016, 3, 7)
    for name, rows, schema in (
            ("event_rows", [first, second], EVENT_SCHEMA), ("change_feed", feed, CHANGE_FEED_SCHEMA),
            ("archive_lines", lines, "file_name string, line_no bigint, line string"),
            ("archive_listing", [("archive/2016-02-22-7.json.gz", "2016-02-22-7.json.gz", 20, stamp)],
             "path string, file_name string, size_bytes bigint, modified_at timestamp_ntz")):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_archive_ingest_and_event_append(spark, tables):
    loaded = archive.archive_ingest(spark, tables).collect()
    assert sorted((r.github_id, r.created_at, r.org) for r in loaded) == [
        (5, dt.datetime(2016, 2, 22, 5, 10), None), (8, dt.datetime(2016, 3, 6, 22, 59), "null")]
    assert len({r.id for r in loaded}) == 2 and min(r.id for r in loaded) > 2
    assert sorted(r.github_id for r in archive.event_append(spark, tables).collect()) == [5, 8, 1001, 1002]


def test_load_report_and_totals(spark, tables):
    report = archive.archive_load_report(spark, tables).collect()
    assert len(report) == 14 * 24
    assert sorted(tuple(r)[:6] for r in report if r.status != "missing") == [
        ("2016-02-22-5.json.gz", dt.datetime(2016, 2, 22, 5), "loaded", 2, 1, 1),
        ("2016-02-22-6.json.gz", dt.datetime(2016, 2, 22, 6), "rejected", 2, 0, 0),
        ("2016-02-22-7.json.gz", dt.datetime(2016, 2, 22, 7), "loaded", 0, 0, 0),
        ("2016-03-06-23.json.gz", dt.datetime(2016, 3, 6, 23), "loaded", 1, 0, 1)]
    assert tuple(archive.load_totals(spark, tables).first())[:7] == (336, 3, 1, 332, 2, 1, 2)


def test_archive_to_rollup(spark, tables):
    months = archive.archive_to_rollup(spark, tables).where("level = 'monthly'").collect()
    assert sorted((r.created_at.month, r.countstar) for r in months) == [(2, 1), (3, 1)]


def test_rollup_tables_and_reset(spark, tables):
    columns = rollups.rollup_tables(spark, tables).where("level = 'daily'").orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in columns] == [
        ("type", "string"), ("reponame", "string"), ("created_at", "timestamp_ntz"), ("num_commits", "bigint")]
    again = rollups.rollup_reset(spark, tables).collect()
    assert {(r.rollup, r.level): (r.dropped, r.groups) for r in again} == {
        (name, level): (True, groups) for name in ("data_by_type", "data_by_type_repo")
        for level, groups in (("hourly", 2), ("daily", 2), ("monthly", 2))}


def test_late_changes_and_direct_counts(spark, tables):
    late = {(r.level, r.type, r.created_at): (r.countstar, r.late_changes) for r in rollups.late_data(spark, tables).collect()}
    assert late["monthly", "PushEvent", dt.datetime(2016, 1, 1)] == (1, 1)
    # The images before the update and the deletion are late too; nothing is left in their buckets.
    assert late["daily", "PushEvent", dt.datetime(2016, 2, 23)] == (0, 1)
    assert late["daily", "ForkEvent", dt.datetime(2016, 2, 24)] == (0, 1)
    days = {str(r.created_date): r.value for r in rollups.direct_daily_counts(spark, tables).collect()}
    assert days == {"2016-01-01": 1, "2016-02-23": 1, "2016-02-24": 1}


def test_realtime_view_and_repair(spark):
    # A daily row that is not at midnight counts in its day, in the view and in its correction.
    day, row = dt.datetime(2016, 2, 3), "level string, k string, created_at timestamp_ntz, "
    totals = spark.createDataFrame([("hourly", "a", day, 100), ("daily", "a", at(3), 5), ("monthly", None, at(3), None)],
                                   row + "n bigint")
    queue = spark.createDataFrame([("hourly", "a", at(3), 2), ("daily", "a", at(3, 9), -1), ("weekly", "a", day, 50)],
                                  row + "n_diff bigint")
    names = ("k",), "created_at", "n", "n_diff", stored.LEVELS
    view = {tuple(r)[:3]: r.n for r in merge.realtime_view(totals, queue, *names).collect()}
    assert view == {("hourly", "a", day): 100, ("hourly", "a", day.replace(hour=5)): 2, ("daily", "a", day): 6,
                    ("monthly", "a", day.replace(day=1)): 1, ("monthly", None, day.replace(day=1)): None}
    truth = spark.createDataFrame([("a", at(3), 7), ("b", at(4), 1)], "k string, created_at timestamp_ntz, n bigint")
    needed = merge.corrections(truth, totals, queue, *names)
    repaired = queue.unionByName(needed)
    assert merge.corrections(truth, totals, repaired, *names).count() == 0
    after = {tuple(r)[:3]: r.n for r in merge.realtime_view(totals, repaired, *names).where("n <> 0").collect()}
    assert after == {(level, k, to): n for k, when, n in (("a", at(3), 7), ("b", at(4), 1)) for level, to in (
        ("hourly", when.replace(minute=0)), ("daily", dt.datetime(2016, 2, when.day)), ("monthly", dt.datetime(2016, 2, 1)))}
