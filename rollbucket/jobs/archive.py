"""Jobs over the hourly event archive: checks, the load into the event table, reports.

``archive_lines`` holds the lines of the archive files and ``archive_listing``
the archive folder's listing.  Loads cover the days ``ARCHIVE_START`` to
``ARCHIVE_END``, both included.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbucket.jobs.tables import table, table_path, table_stream
from rollbucket.plans import presets
from rollbucket.plans.rollup import Rollup
from rollbucket.plans.store import Store
from rollbucket.sources import archive
from rollbucket.sources.events import EventTable
from rollbucket.streaming.maintain import ARCHIVE_LINES_SCHEMA, ingest_archive_stream

# Days of the archive load, both included.
ARCHIVE_START = "2016-02-22"
ARCHIVE_END = "2016-03-06"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "archive_lines")


def _listing(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "archive_listing")


def hour_range(spark: SparkSession, tables: str) -> DataFrame:
    """All 24 hours of every day from the first to the last event day of the event table."""
    bounds = (table(spark, tables, "event_rows")
              .agg(F.min("created_at").cast("date").alias("lo"),
                   F.max("created_at").cast("date").alias("hi")).first())
    if bounds["lo"] is None:
        return archive.hour_range(spark, "2000-01-02", "2000-01-01")
    return archive.hour_range(spark, bounds["lo"], bounds["hi"])


HOUR_RANGE_SQL = """
SELECT unnest(generate_series(CAST(CAST(min(created_at) AS DATE) AS TIMESTAMP),
                              CAST(CAST(max(created_at) AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR,
                              INTERVAL 1 HOUR)) AS hour
FROM event_rows
"""


def archive_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Each hour's file name for the load range and whether the folder has it."""
    return archive.archive_manifest(spark, _listing(spark, tables), ARCHIVE_START, ARCHIVE_END)


ARCHIVE_MANIFEST_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMP '2016-02-22 00:00:00', TIMESTAMP '2016-03-06 23:00:00',
                                         INTERVAL 1 HOUR)) AS hour),
n AS (SELECT hour, strftime(hour, '%Y-%m-%d') || '-' || CAST(hour(hour) AS VARCHAR) || '.json.gz' AS fname FROM h)
SELECT hour, fname AS file_name, fname IN (SELECT file_name FROM archive_listing) AS present FROM n
"""


def archive_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every archive line with its length, NUL-escape flag and whether it is one JSON object."""
    return archive.scan_lines(_lines(spark, tables))


def nul_line_filter(spark: SparkSession, tables: str) -> DataFrame:
    """The archive lines left after dropping those holding the NUL escape."""
    return archive.nul_line_filter(_lines(spark, tables)).select("file_name", "line_no")


NUL_LINE_FILTER_SQL = r"SELECT file_name, line_no FROM archive_lines WHERE NOT contains(line, '\u0000')"


def required_field_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per archive line: whether it has the four required fields, and the first reason if not."""
    return archive.required_field_check(_lines(spark, tables))


# The line checks in DuckDB, for the SQL of the jobs below.
_CHECKS_SQL = r"""
l AS (SELECT file_name, line_no, line, contains(line, '\u0000') AS nul,
             CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM archive_lines),
c AS (SELECT *, CASE
  WHEN nul THEN NULL
  WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
  WHEN NOT coalesce((json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'id' AS BIGINT) IS NOT NULL)
       OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(j->>'id', '\s*[+-]?[0-9]+\s*')
           AND TRY_CAST(trim(j->>'id') AS BIGINT) IS NOT NULL), false) THEN 'id'
  WHEN coalesce(json_type(j, '$.type'), '') <> 'VARCHAR' THEN 'type'
  WHEN coalesce(json_type(j, '$.public'), '') <> 'BOOLEAN' THEN 'public'
  WHEN NOT coalesce(json_type(j, '$.created_at') = 'VARCHAR' AND regexp_full_match(j->>'created_at',
       '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?'), false) THEN 'created_at'
  END AS reason FROM l)
"""

REQUIRED_FIELD_CHECK_SQL = "WITH " + _CHECKS_SQL + """
SELECT file_name, line_no, reason IS NULL AS ok, reason FROM c WHERE NOT nul
"""


def event_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Every good archive record in the typed row shape."""
    return archive.event_projection(_lines(spark, tables))


def json_encode(spark: SparkSession, tables: str) -> DataFrame:
    """The org member of every good archive record as JSON text (absent: NULL; null: ``null``)."""
    return archive.org_json(_lines(spark, tables))


def file_atomic_load(spark: SparkSession, tables: str) -> DataFrame:
    """Per archive file: lines, skipped lines, bad lines, and whether it loads."""
    return archive.file_verdicts(_lines(spark, tables))


FILE_ATOMIC_LOAD_SQL = "WITH " + _CHECKS_SQL + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE nul) AS skipped,
       count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) = 0 AS accepted
FROM c GROUP BY file_name
"""


def _ingest(spark: SparkSession, tables: str, base: str | None) -> tuple[EventTable, DataFrame, float]:
    """Load the range into an event table over ``base``: the table, the report and the seconds it took."""
    events = EventTable.create_if_absent(spark, Store.fresh(spark, "archive"), base=base)
    started = time.time()
    _, report = archive.load_archive(events, _lines(spark, tables), ARCHIVE_START, ARCHIVE_END,
                                     key=f"archive-{ARCHIVE_START}-{ARCHIVE_END}", present=_listing(spark, tables))
    return events, report, time.time() - started


def archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The range loaded file by file into the event table: the rows added, with lineage."""
    events, _, _ = _ingest(spark, tables, table_path(tables, "event_rows"))
    return events.appended()


def surrogate_id(spark: SparkSession, tables: str) -> DataFrame:
    """The id given to each newly loaded archive row, unique and new to the table."""
    events, _, _ = _ingest(spark, tables, table_path(tables, "event_rows"))
    return events.appended().select("file_name", "line_no", "id")


def event_append(spark: SparkSession, tables: str) -> DataFrame:
    """The event table after appending the accepted archive rows; existing rows untouched."""
    events, _, _ = _ingest(spark, tables, table_path(tables, "event_rows"))
    return events.read()


def event_table(spark: SparkSession, tables: str) -> DataFrame:
    """The event table created only if absent: here the existing table, kept as it is."""
    store = Store.fresh(spark, "events")
    return EventTable.create_if_absent(spark, store, base=table_path(tables, "event_rows")).read()


EVENT_TABLE_SQL = "SELECT * FROM event_rows"


def archive_load_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per hourly file of the range: loaded, rejected or missing, with line and row counts."""
    _, report, seconds = _ingest(spark, tables, table_path(tables, "event_rows"))
    return report.select("file_name", "hour", "status", "lines", "skipped", "rows_loaded",
                         F.lit(seconds).alias("seconds"))


def load_totals(spark: SparkSession, tables: str) -> DataFrame:
    """One summary row of the archive load."""
    _, report, seconds = _ingest(spark, tables, table_path(tables, "event_rows"))
    return archive.load_totals(report, seconds)


def archive_to_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Event counts per type at three levels, maintained from the rows the archive load appends."""
    store = Store.fresh(spark, "archive-rollup")
    events = EventTable.create_if_absent(spark, store)
    rollup = Rollup.create(spark, presets.by_type(), events.read(), store)
    part, _ = archive.load_archive(events, _lines(spark, tables), ARCHIVE_START, ARCHIVE_END, key="archive")
    rollup.append_rows(events.appended(part), key=f"events-part-{part}")
    rollup.flush("hourly")
    return rollup.views()


def archive_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The archive loaded as a restartable stream: the rows added once every file arrived."""
    store = Store.fresh(spark, "archive-stream")
    events = EventTable.create_if_absent(spark, store, base=table_path(tables, "event_rows"))
    lines = table_stream(spark, tables, "archive_lines", ARCHIVE_LINES_SCHEMA)
    query = ingest_archive_stream(lines, events, store.path("checkpoints", "archive"),
                                  "archive", ARCHIVE_START, ARCHIVE_END)
    query.awaitTermination()
    return events.appended()


def archive_gzip_reject(spark: SparkSession, tables: str) -> DataFrame:
    """Load whole gzipped files into the event table; a broken stream or a bad line rejects its file."""
    events = EventTable.create_if_absent(spark, Store.fresh(spark, "gzip"))
    files = table(spark, tables, "archive_files")
    archive.load_archive(events, archive.unpack_archive(files), present=files, key="files")
    return events.appended().drop("id")
