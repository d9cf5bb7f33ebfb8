"""The hourly event archive: one gzipped JSON-lines file per hour.

Files are named ``YYYY-MM-DD-H.json.gz`` (month and day zero padded, hour not).
Lines are handled as ``(file_name, line_no, line)`` rows, whether they come from
the files themselves (:func:`unpack_archive`) or from a table of lines.

A line containing the six characters ``\\u0000`` is dropped before parsing and
never affects its file.  Every other line must be one JSON object with ``id``
(an integer, or text holding one), ``type`` (text), ``public`` (boolean) and
``created_at`` (ISO date-time text, optional ``Z`` or offset) present and not
null.  One bad line rejects its whole file; other files still load.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbucket.functions.time import ntz_literal
from rollbucket.plans.store import Store
from rollbucket.sources.events import EventTable

# The JSON escape for the NUL character, as the six characters backslash, u, 0, 0, 0, 0.
NUL_ESCAPE = "\\u0000"

REQUIRED_FIELDS = ("id", "type", "public", "created_at")
OPTIONAL_MEMBERS = ("actor", "repo", "org", "payload")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# ISO date and time: date, T or space, hh:mm[:ss[.fraction]], optional Z or offset.
_ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
# Archive file name: date, dash, unpadded hour, suffix.
_FILE_NAME = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"


def _to_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


# ----------------------------------------------------------------- hours and names
def hour_range(spark: SparkSession, start, end) -> DataFrame:
    """All 24 hours of each day from ``start`` to ``end``, both included; empty if start > end."""
    s, e = _to_date(start), _to_date(end)
    n = max((e - s).days + 1, 0) * 24
    return spark.range(n).select(
        (ntz_literal(s.isoformat()) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour"))


def archive_file_name(hour: Column) -> Column:
    """``YYYY-MM-DD-H.json.gz`` for a wall-clock hour (hour not zero padded)."""
    return F.concat(hour.cast("date").cast("string"), F.lit("-"),
                    F.hour(hour).cast("string"), F.lit(".json.gz"))


def file_in_range(file_name: Column, start, end) -> Column:
    """True for the canonical name of an hour between ``start`` and ``end`` (days, both included).

    Checked on the name itself, so it needs no list of names and pushes down as a filter.
    """
    day = F.regexp_extract(file_name, _FILE_NAME, 1)
    hour = F.regexp_extract(file_name, _FILE_NAME, 2)
    d = day.try_cast("date")
    h = hour.try_cast("int")
    canonical = F.concat(d.cast("string"), F.lit("-"), h.cast("string"), F.lit(".json.gz"))
    return F.coalesce(
        (canonical == file_name) & (h >= 0) & (h <= 23)
        & (d >= F.lit(_to_date(start).isoformat()).cast("date"))
        & (d <= F.lit(_to_date(end).isoformat()).cast("date")),
        F.lit(False))


def archive_manifest(spark: SparkSession, listing: DataFrame, start, end) -> DataFrame:
    """One row per hour of the range: its file name and whether the folder has exactly that file."""
    hours = hour_range(spark, start, end).withColumn("file_name", archive_file_name(F.col("hour")))
    present = listing.select("file_name").distinct().withColumn("_present", F.lit(True))
    return (hours.join(present, "file_name", "left")
            .select("hour", "file_name", F.coalesce("_present", F.lit(False)).alias("present")))


def archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly files of a folder as ``file_name`` and ``content``; other and empty files are passed over."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.json.gz").load(folder)
            .select("_metadata.file_name", "content"))


def folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` of everything in a folder, empty files included."""
    return spark.createDataFrame([(n,) for n in Store(spark, folder).list_names(folder)], "file_name string")


# ----------------------------------------------------------------- reading files
def _unpacked(content: bytes) -> Iterator[bytes]:
    """The data of a gzip file, a stretch at a time; raises ``zlib.error`` where it is broken.

    A sound file is empty, or whole gzip members followed at most by zero bytes.
    """
    rest, step = memoryview(content), 1 << 20
    while len(rest):
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            data = member.decompress(rest[:step], step)
            if not len(rest) and not data and not member.eof:
                raise zlib.error("cut off")
            yield data
            rest = rest[min(step, len(rest)) - len(member.unconsumed_tail) - len(member.unused_data):]
        if rest[:1] == b"\0":
            if any(map(any, (rest[at:at + step] for at in range(0, len(rest), step)))):
                raise zlib.error("data after the last member")
            return


def _line_text(line: bytes) -> str:
    """A line as text.  One that is not UTF-8 is no JSON either, and reads as an empty line."""
    try:
        return line.decode()
    except UnicodeDecodeError:
        return NUL_ESCAPE if NUL_ESCAPE.encode() in line else ""


def unpack_archive(files: DataFrame) -> DataFrame:
    """All lines of gzipped files: ``file_name``, ``line_no`` from 1, ``line``, and ``fault``.

    ``files`` has ``file_name`` and ``content``.  A file whose gzip stream is broken has one
    more row, without a line, whose ``fault`` is ``gzip``; lines before the break are
    returned too.  A task unpacks one file at a time and passes its lines on in small batches.
    """
    names = ["file_name", "line_no", "line", "fault"]

    def lines_of(content: bytes) -> Iterator[tuple[int | None, str | None, str | None]]:
        number, begun = 0, []
        try:
            for data in _unpacked(content):
                first, *others = data.split(b"\n")
                begun.append(first)
                for line in others:
                    number += 1
                    yield number, _line_text(b"".join(begun)), None
                    begun = [line]
            if any(begun):
                yield number + 1, _line_text(b"".join(begun)), None
        except zlib.error:
            yield None, None, "gzip"

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                rows, size = [], 0
                for row in lines_of(content.as_py() or b""):
                    rows.append((name.as_py(), *row))
                    size += len(row[1] or "")
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names=names)

    return (files.select("file_name", "content")
            .mapInArrow(unpack, "file_name string, line_no bigint, line string, fault string"))


# ----------------------------------------------------------------- line checks
def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the JSON parser accept a key given twice, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def has_nul(line: Column) -> Column:
    """The line contains the six characters ``\\u0000`` (lower-case u only)."""
    return F.instr(line, NUL_ESCAPE) > 0


def nul_line_filter(lines: DataFrame) -> DataFrame:
    """Drop lines containing the NUL escape, before any parsing."""
    return lines.where(~has_nul(F.col("line")))


def _parsed_line(line: Column) -> Column:
    """The parsed line; NULL unless the whole line is exactly one JSON object.

    The parser stops after the first value it finds.  So the line is parsed as the first
    element of an array whose second is a marker: text after the object moves the marker.
    The marker is a hash of the line, so no line can hold its own.
    """
    end = F.md5(line)

    def object_only(both: Column) -> Column:
        first = F.try_variant_get(both, "$[0]", "variant")
        whole = ((F.try_variant_get(both, "$[1]", "string") == end)
                 & F.schema_of_variant(F.try_variant_get(both, "$[2]", "variant")).isNull())
        return F.when(whole & F.startswith(F.schema_of_variant(first), F.lit("OBJECT")), first)

    text = F.concat(F.lit("["), line, F.lit(',"'), end, F.lit('"]'))
    return F.transform(F.array(F.try_parse_json(text)), object_only)[0]


def scan_lines(lines: DataFrame) -> DataFrame:
    """Per line: its length in code points, whether it holds the NUL escape, whether it is one JSON object."""
    allow_repeated_keys(lines.sparkSession)
    line = F.col("line")
    return lines.select(
        "file_name", "line_no",
        F.char_length(line).cast("bigint").alias("chars"),
        has_nul(line).alias("has_nul"),
        _parsed_line(line).isNotNull().alias("parses"),
    )


def _member(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _kind(v: Column, key: str) -> Column:
    """Variant type name of a member: NULL if absent, ``VOID`` if JSON null."""
    return F.schema_of_variant(_member(v, key))


def _reason(v: Column) -> Column:
    """The first failed check of a line without the NUL escape, given its parsed value ``v``."""
    id_kind = _kind(v, "id")
    id_text = F.try_variant_get(v, "$.id", "string")
    id_ok = (id_kind.isin(*_INTEGER_TYPES)
             | ((id_kind == "STRING") & F.regexp_like(id_text, F.lit(_INTEGER_TEXT))
                & F.trim(id_text).try_cast("bigint").isNotNull()))
    created_text = F.try_variant_get(v, "$.created_at", "string")
    created_ok = ((_kind(v, "created_at") == "STRING")
                  & F.regexp_like(created_text, F.lit(_ISO_DATETIME))
                  & F.regexp_extract(created_text, _ISO_DATETIME, 1).try_cast("timestamp_ntz").isNotNull())
    return (F.when(v.isNull(), F.lit("not_json"))
            .when(~F.coalesce(id_ok, F.lit(False)), F.lit("id"))
            .when(~F.coalesce(_kind(v, "type") == "STRING", F.lit(False)), F.lit("type"))
            .when(~F.coalesce(_kind(v, "public") == "BOOLEAN", F.lit(False)), F.lit("public"))
            .when(~F.coalesce(created_ok, F.lit(False)), F.lit("created_at")))


def with_checks(lines: DataFrame) -> DataFrame:
    """Add ``_nul``, ``_v`` (the parsed line) and ``reason``: the first failed check or NULL.

    Checks in order: ``not_json``, ``id``, ``type``, ``public``, ``created_at``.
    A line holding the NUL escape gets no reason; it is skipped, not judged.

    The line is parsed once and bound to a lambda variable that every check
    reads.  Were the parsed value an ordinary column, a filter on ``reason``
    pushed below it would inline one parse per check.
    """
    allow_repeated_keys(lines.sparkSession)
    line = F.col("line")
    checked = F.transform(F.array(_parsed_line(line)),
                          lambda v: F.struct(v.alias("v"), _reason(v).alias("reason")))[0]
    d = lines.withColumn("_nul", has_nul(line)).withColumn("_c", checked)
    return (d.withColumn("_v", F.col("_c.v"))
            .withColumn("reason", F.when(~F.col("_nul"), F.col("_c.reason")))
            .drop("_c"))


def required_field_check(lines: DataFrame) -> DataFrame:
    """Per line without the NUL escape: ``ok`` and the first ``reason`` it fails."""
    checked = with_checks(nul_line_filter(lines))
    return checked.select("file_name", "line_no",
                          F.col("reason").isNull().alias("ok"), "reason")


def typed_columns(v: Column) -> list[Column]:
    """The typed row shape of a good record: four scalars and four optional JSON members."""
    id_kind = _kind(v, "id")
    github_id = F.when(id_kind == "STRING",
                       F.trim(F.try_variant_get(v, "$.id", "string")).try_cast("bigint")
                       ).otherwise(F.try_variant_get(v, "$.id", "bigint"))
    created_text = F.try_variant_get(v, "$.created_at", "string")
    created_at = F.regexp_extract(created_text, _ISO_DATETIME, 1).try_cast("timestamp_ntz")
    return [
        github_id.alias("github_id"),
        F.try_variant_get(v, "$.type", "string").alias("type"),
        F.try_variant_get(v, "$.public", "boolean").alias("public"),
        created_at.alias("created_at"),
        *[F.to_json(_member(v, k)).alias(k) for k in OPTIONAL_MEMBERS],
    ]


def event_projection(lines: DataFrame) -> DataFrame:
    """Every good line (whatever the rest of its file holds) in the typed row shape."""
    checked = with_checks(nul_line_filter(lines))
    return (checked.where(F.col("reason").isNull())
            .select("file_name", "line_no", *typed_columns(F.col("_v"))))


def org_json(lines: DataFrame) -> DataFrame:
    """The ``org`` member of each good line as JSON text: NULL if absent, ``null`` if JSON null."""
    checked = with_checks(nul_line_filter(lines))
    return (checked.where(F.col("reason").isNull())
            .select("file_name", "line_no", F.to_json(_member(F.col("_v"), "org")).alias("org_json")))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Per file: lines, lines skipped for the NUL escape, bad lines, and whether it loads.

    A partial aggregate per task, then one small shuffle of one row per file.
    """
    checked = with_checks(lines)
    return (checked.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("_nul")).alias("skipped"),
                 F.count_if(F.col("reason").isNotNull()).alias("bad_lines"))
            .withColumn("accepted", F.col("bad_lines") == 0))


def with_surrogate_ids(rows: DataFrame, after: int) -> DataFrame:
    """Give every row a unique id above ``after``: neither dense nor in event order.

    ``monotonically_increasing_id`` is unique across partitions; ids are fixed
    once the rows are written.
    """
    return rows.withColumn("id", F.lit(after + 1) + F.monotonically_increasing_id())


# ----------------------------------------------------------------- loading
def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line parsed once: ``skipped`` (holds the NUL escape), the ``reason`` it is bad, and its typed columns.

    ``lines`` may come from :func:`unpack_archive`; a broken file's ``fault`` is the reason then.
    Write the result before using it more than once.
    """
    checked = with_checks(lines)
    fault = F.col("fault") if "fault" in lines.columns else F.lit(None)
    return checked.select("file_name", "line_no", F.coalesce("_nul", F.lit(False)).alias("skipped"),
                          F.coalesce(fault, "reason").alias("reason"), *typed_columns(F.col("_v")))


def file_results(parsed: DataFrame) -> DataFrame:
    """Per file of :func:`parsed_lines`: ``lines``, ``skipped`` and ``bad_lines``, and the first ``reason`` to reject it.

    A broken gzip stream comes before a bad line, and bad lines count from the top.
    """
    bad = F.col("reason").isNotNull()
    return parsed.groupBy("file_name").agg(
        F.count("line_no").alias("lines"), F.count_if("skipped").alias("skipped"),
        F.count_if(bad & F.col("line_no").isNotNull()).alias("bad_lines"),
        F.min_by("reason", F.when(bad, F.coalesce("line_no", F.lit(-1)))).alias("reason"))


def load_archive(events: EventTable, lines: DataFrame, start=None, end=None, key: str | None = None,
                 present: DataFrame | None = None) -> tuple[int | None, DataFrame]:
    """Load archive lines into the event table, each file whole or not at all, and report on every file.

    Returns the number of the append and the report: ``file_name``, ``status`` (``loaded``,
    ``rejected``, or ``missing`` for an hour of the range without a file), ``reason``, and the
    counts ``lines``, ``skipped`` and ``rows_loaded``.  Files that an earlier load took are left
    alone and reported as ``known``.  With ``start`` and ``end`` (days, both included) other
    files are ignored.  ``present`` names files that exist, as those without any line are known
    by their name only; an empty file loads.  Each line is parsed once.
    """
    store, spark = events.store, events.spark
    if start is not None:
        lines = lines.where(file_in_range(F.col("file_name"), start, end))
    known = events.loaded_files()
    parsed = store.saved(parsed_lines(lines.join(known, "file_name", "left_anti")), f"parsed/{uuid.uuid4().hex}")
    files = store.saved(file_results(parsed), f"file-results/{uuid.uuid4().hex}")
    names = files.select("file_name") if present is None else files.select("file_name").unionByName(
        present.select("file_name"))
    names = names.unionByName(known).distinct()
    found = names.join(files, "file_name", "left").join(known.withColumn("_known", F.lit(True)), "file_name", "left")
    if start is not None:
        hours = hour_range(spark, start, end).select(archive_file_name(F.col("hour")).alias("file_name"), "hour")
        found = hours.join(found.withColumn("_there", F.lit(True)), "file_name", "left")
    else:
        found = found.withColumn("_there", F.lit(True))
    status = (F.when(F.col("_there").isNull(), "missing").when(F.col("_known"), "known")
              .when(F.col("reason").isNotNull(), "rejected").otherwise("loaded"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    report = found.select(
        "file_name", *(["hour"] if start is not None else []), status.alias("status"), "reason",
        count("lines").alias("lines"), count("skipped").alias("skipped"),
        F.when(status == "loaded", count("lines") - count("skipped")).otherwise(F.lit(0)).alias("rows_loaded"))
    report = store.saved(report, f"load-report/{uuid.uuid4().hex}")
    good = (parsed.where("NOT skipped").join(files.where("reason IS NOT NULL"), "file_name", "left_anti")
            .drop("skipped", "reason"))
    part = events.append(with_surrogate_ids(good, events.max_id()), key=key,
                         files=report.where("status = 'loaded'"))
    return part, report


def load_totals(report: DataFrame, seconds: float) -> DataFrame:
    """One summary row of a load report that took ``seconds``."""
    status = lambda name: F.col("status") == name
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    agg = report.agg(
        F.count("*").alias("hours"), F.count_if(status("loaded")).alias("files_loaded"),
        F.count_if(status("rejected")).alias("files_rejected"), F.count_if(status("missing")).alias("files_missing"),
        total("rows_loaded").alias("rows_loaded"), total("skipped").alias("lines_skipped"),
        total(F.when(status("rejected"), F.col("lines") - F.col("skipped"))).alias("lines_rejected"))
    rate = F.col("rows_loaded") / seconds if seconds else F.lit(None).cast("double")
    return agg.select("*", F.lit(float(seconds)).alias("seconds"), rate.alias("rows_per_second"))
