"""Loading whole gzipped archive files, and files that a stream delivers in pieces.

All files and lines here are made up for the tests, broken ones included.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbucket.jobs.archive import archive_gzip_reject
from rollbucket.plans.store import Store
from rollbucket.sources.archive import _unpacked, archive_folder, file_results, folder_listing, load_archive, parsed_lines, unpack_archive
from rollbucket.sources.events import EVENT_SCHEMA, EventTable
from rollbucket.streaming.maintain import ARCHIVE_LINES_SCHEMA, CHANGE_FEED_SCHEMA, ingest_archive_stream


def line(number: int, **more) -> str:
    return json.dumps({"id": str(number), "type": "PushEvent", "public": True,
                       "created_at": "2016-02-22T10:00:00Z", **more})


GOOD = "\n".join([line(1), line(2, org=None), '{"id": "\\u0000"', line(4, payload={"size": 1})]).encode()
WHOLE = gzip.compress(GOOD)
FILES = {
    "good": WHOLE,
    "two members": gzip.compress(GOOD[:50]) + gzip.compress(GOOD[50:] + b"\n") + bytes(9),
    "no bytes": b"",
    "no lines": gzip.compress(b""),
    "cut off": WHOLE[:-3],
    "only a header": WHOLE[:6],
    "wrong checksum": WHOLE[:-8] + bytes(4) + WHOLE[-4:],
    "not gzip": b"<html>moved</html>",
    "text after": WHOLE + b"x",
    "blank line": gzip.compress(GOOD + b"\n\n" + line(5).encode()),
    "no type": gzip.compress(GOOD + b"\n" + line(5, type=None).encode()),
    "not UTF-8": gzip.compress(GOOD + b"\n\xff"),
}
REASONS = {"cut off": "gzip", "only a header": "gzip", "wrong checksum": "gzip", "not gzip": "gzip",
           "text after": "gzip", "blank line": "not_json", "no type": "type", "not UTF-8": "not_json"}


def test_only_whole_good_files_load(spark, tmp_path):
    pq.write_table(pa.table({"file_name": list(FILES), "content": pa.array(FILES.values(), pa.binary())}),
                   tmp_path / "archive_files.parquet")
    files = spark.read.parquet(str(tmp_path / "archive_files.parquet"))
    results = file_results(parsed_lines(unpack_archive(files))).where("reason IS NOT NULL")
    assert {r.file_name: r.reason for r in results.collect()} == REASONS
    rows = archive_gzip_reject(spark, str(tmp_path)).collect()
    assert sorted((r.file_name, r.line_no, r.github_id, r.org, r.payload) for r in rows) == [
        (name, number, number, org, payload) for name in ("good", "two members")
        for number, org, payload in ((1, None, None), (2, "null", None), (4, None, '{"size":1}'))]


@pytest.mark.parametrize("data", [b"", b"a" * 5_000_000, bytes(range(256)) * 20_000])
def test_long_data_comes_in_bounded_stretches(data):
    parts = list(_unpacked(gzip.compress(data)))
    assert b"".join(parts) == data and max(map(len, parts)) <= 1 << 20
    with pytest.raises(zlib.error):
        list(_unpacked(gzip.compress(data)[:-1]))


def test_files_split_over_batches_load_whole_or_not_at_all(spark, tmp_path):
    store = Store.fresh(spark, "test-split")
    table = EventTable.create_if_absent(spark, store)
    arrivals = [[("2016-02-22-1.json.gz", 1, line(1)), ("2016-02-22-2.json.gz", 1, line(2))],
                [("2016-02-22-1.json.gz", 1, line(1)), ("2016-02-22-1.json.gz", 2, line(3)),
                 ("2016-02-22-2.json.gz", 2, "broken")]]
    loaded = []
    for number, rows in enumerate(arrivals):
        pq.write_table(pa.table(dict(zip(("file_name", "line_no", "line"), map(list, zip(*rows))))),
                       tmp_path / f"{number}.parquet")
        stream = spark.readStream.schema(ARCHIVE_LINES_SCHEMA).parquet(str(tmp_path))
        ingest_archive_stream(stream, table, store.path("checkpoint"), "split", "2016-02-22",
                              "2016-02-22").awaitTermination()
        loaded.append(sorted(r.github_id for r in table.read().collect()))
    assert loaded == [[1, 2], [1, 3]]


def test_a_folder_of_files_loads_like_a_table_of_them(spark, tmp_path):
    names = {name: f"2016-02-22-{hour}.json.gz" for hour, name in enumerate(FILES)}
    for name, file_name in names.items():
        (tmp_path / file_name).write_bytes(FILES[name])
    (tmp_path / "2016-02-22-20.json.gz.tmp").write_bytes(WHOLE)
    events = EventTable.create_if_absent(spark, Store.fresh(spark, "test-folder"))
    _, report = load_archive(events, unpack_archive(archive_folder(spark, str(tmp_path))), "2016-02-22", "2016-02-22",
                             present=folder_listing(spark, str(tmp_path)))
    found = {r.file_name: (r.status, r.reason, r.rows_loaded) for r in report.collect()}
    assert {n for n, (status, _, _) in found.items() if status == "missing"} == {
        f"2016-02-22-{hour}.json.gz" for hour in range(len(FILES), 24)}
    assert {name: found[names[name]] for name in FILES} == {
        name: ("rejected", REASONS[name], 0) if name in REASONS else ("loaded", None, 3 * (name in ("good", "two members")))
        for name in FILES}
    assert events.appended().count() == 6


def test_days_that_a_merge_does_not_touch_keep_their_files(spark):
    # Made up for the test: three events on three days.
    at = lambda day: dt.datetime(2016, 2, day, 5)
    row = lambda i, day: (i, i, "PushEvent", True, at(day), None, None, None, None)
    table = EventTable.create_if_absent(spark, Store.fresh(spark, "test-days"))
    table.append(spark.createDataFrame([row(i, i) for i in (1, 2, 3)], EVENT_SCHEMA))
    days = lambda frame: {f.rsplit("/", 2)[1][-2:]: f for f in frame.inputFiles()}
    before = days(table.read())
    one_day = table.read("2016-02-02", "2016-02-02")
    assert [r.id for r in one_day.collect()] == [2]
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "_day" in re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)[1]
    feed = [(1, 1, at(9), "UPDATE", row(1, 1), row(1, 2)), (2, 1, at(9), "TRUNCATE", None, None)]
    table.merge(spark.createDataFrame(feed, CHANGE_FEED_SCHEMA), key="a")
    assert table.merge(spark.createDataFrame(feed, CHANGE_FEED_SCHEMA), key="a") is None
    assert sorted((r.id, r.created_at.day) for r in table.read().collect()) == [(1, 2), (2, 2), (3, 3)]
    after = days(table._rows(table._log()))
    assert after["03"] == before["03"] and after["02"] != before["02"]
    assert table.max_id() == 3
    table.remove(spark.createDataFrame([(3,)], "id bigint"))
    assert sorted(r.id for r in table.read().collect()) == [1, 2]
