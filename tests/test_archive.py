"""Archive line checks and the file-atomic load, on made-up archive lines.

Every line here is invented for the test, including the deliberately broken
ones (bad JSON, missing or mistyped fields, the NUL escape).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollbucket.plans.store import Store
from rollbucket.sources import archive
from rollbucket.sources.events import EventTable

GOOD = '{"id": "%d", "type": "PushEvent", "public": true, "created_at": "2016-02-22T05:10:00Z", ' \
       '"repo": {"name": "a/x"}, "payload": {"distinct_size": 2}, "org": %s, "extra": 1}'
NUL = '{"id": 9, "type": "PushEvent", "public": true, "created_at": "2016-02-22T05:10:00Z", ' \
      '"payload": {"body": "a\\u0000b"}}'


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def sample(spark):
    f1, f2, f3 = "2016-02-22-5.json.gz", "2016-02-22-6.json.gz", "2016-02-23-0.json.gz"
    return lines_df(spark, [
        (f1, 1, GOOD % (1, '{"login": "o"}')),
        (f1, 2, GOOD % (2, "null")),
        (f1, 3, NUL),
        (f2, 1, GOOD % (3, '"x"')),
        (f2, 2, '{"id": 4, "type": "PushEvent", "public": "yes", "created_at": "2016-02-22T06:00:00Z"}'),
        (f2, 3, "not json at all"),
        (f3, 1, '{"id": 5, "type": "WatchEvent", "public": false, "created_at": "2016-02-23T00:01:02Z"}'),
    ])


def test_nul_lines_are_dropped_before_parsing(spark):
    kept = archive.nul_line_filter(sample(spark))
    assert kept.count() == 6
    assert kept.where(F.col("line").contains("\\u0000")).count() == 0


def test_first_failed_check_is_reported(spark):
    got = {(r["file_name"], r["line_no"]): r["reason"]
           for r in archive.required_field_check(sample(spark)).collect()}
    assert got[("2016-02-22-6.json.gz", 2)] == "public"
    assert got[("2016-02-22-6.json.gz", 3)] == "not_json"
    assert got[("2016-02-22-5.json.gz", 1)] is None and got[("2016-02-23-0.json.gz", 1)] is None
    assert ("2016-02-22-5.json.gz", 3) not in got


def test_a_bad_line_rejects_its_whole_file(spark):
    verdicts = {r["file_name"]: r["accepted"] for r in archive.file_verdicts(sample(spark)).collect()}
    assert verdicts == {"2016-02-22-5.json.gz": True, "2016-02-22-6.json.gz": False,
                        "2016-02-23-0.json.gz": True}


def test_a_load_reports_each_hour_and_loads_each_file_once(spark):
    events = EventTable.create_if_absent(spark, Store.fresh(spark, "test-load"))
    present = spark.createDataFrame([("2016-02-22-7.json.gz",), ("2016-02-22-8.json.gz.tmp",)], "file_name string")
    load = lambda lines: archive.load_archive(events, lines, dt.date(2016, 2, 22), dt.date(2016, 2, 22), present=present)
    told = lambda report: {r.hour.hour: tuple(r)[2:] for r in report.where("status <> 'missing'").collect()}
    part, report = load(sample(spark))
    assert report.count() == 24
    assert told(report) == {5: ("loaded", None, 3, 1, 2), 6: ("rejected", "public", 3, 0, 0), 7: ("loaded", None, 0, 0, 0)}
    totals = archive.load_totals(report, 2.0).first()
    assert tuple(totals) == (24, 2, 1, 21, 2, 1, 3, 2.0, 1.0)
    first = events.appended(part).collect()
    assert sorted((r.file_name, r.line_no) for r in first) == [("2016-02-22-5.json.gz", 1), ("2016-02-22-5.json.gz", 2)]
    # The rejected file comes again without its bad lines; the others were loaded before.
    part, report = load(sample(spark).where("line_no = 1 OR file_name NOT LIKE '%-6.json.gz'"))
    assert told(report) == {5: ("known", None, 0, 0, 0), 6: ("loaded", None, 1, 0, 1), 7: ("known", None, 0, 0, 0)}
    second = events.appended(part).collect()
    assert [(r.file_name, r.github_id) for r in second] == [("2016-02-22-6.json.gz", 3)]
    assert second[0].id > max(r.id for r in first)
    part, _ = load(sample(spark))
    assert events.appended(part).count() == 0 and events.read().count() == 3


def test_projection_types_and_optional_members(spark):
    rows = {r["github_id"]: r for r in archive.event_projection(sample(spark)).collect()}
    assert set(rows) == {1, 2, 3, 5}
    assert rows[1]["created_at"] == dt.datetime(2016, 2, 22, 5, 10)
    assert rows[1]["public"] is True and rows[5]["public"] is False
    assert rows[5]["repo"] is None and rows[5]["payload"] is None
    orgs = {r["line_no"]: r["org_json"] for r in archive.org_json(sample(spark)).collect()
            if r["file_name"] == "2016-02-22-5.json.gz"}
    # An explicit JSON null is kept as the text null; an absent key is NULL.
    assert orgs[2] == "null"
    absent = archive.org_json(sample(spark)).where(F.col("file_name") == "2016-02-23-0.json.gz").first()
    assert absent["org_json"] is None


def test_surrogate_ids_are_unique_and_above_the_table(spark):
    rows = archive.event_projection(sample(spark)).repartition(3)
    ids = [r["id"] for r in archive.with_surrogate_ids(rows, after=100).collect()]
    assert len(ids) == len(set(ids)) == 4 and min(ids) > 100


def test_archive_file_names_of_a_range(spark):
    hours = archive.hour_range(spark, dt.date(2016, 2, 22), dt.date(2016, 2, 23))
    names = [r[0] for r in hours.select(archive.archive_file_name(F.col(hours.columns[0]))).collect()]
    assert len(names) == 48
    assert "2016-02-22-0.json.gz" in names and "2016-02-23-23.json.gz" in names


def test_text_after_the_object_rejects_a_line(spark):
    good = GOOD % (1, "null")
    tails = ["", "  ", " x", '{"b":2}', "}", ',{"b":2}', "] x", ',"~end~"']
    rows = [("f", i, good + tail) for i, tail in enumerate(tails)] + [("f", 99, "[1]"), ("f", 100, "")]
    found = {r["line_no"]: r["reason"] for r in archive.required_field_check(lines_df(spark, rows)).collect()}
    assert {n for n, reason in found.items() if reason is None} == {0, 1}
    for odd in ('{"a":1},"~end~"]', '{"a":1}]', '{"a":1},"x"'):
        assert [r["parses"] for r in archive.scan_lines(lines_df(spark, [("f", 1, odd)])).collect()] == [False]
    parses = {r["line_no"]: r["parses"] for r in archive.scan_lines(lines_df(spark, rows)).collect()}
    assert all(parses[n] == (found[n] is None) for n in parses)
