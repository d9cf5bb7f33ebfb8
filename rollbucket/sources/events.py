"""The typed event table: Parquet partitioned by the day of each event.

An existing table (for example a Parquet folder loaded earlier) is used as the read-only
base.  Appends add files to the days that they have events of.  The first merge or removal
takes the base in; from then on each rewrites only the days that it touches.  Appended
rows keep the archive lineage columns ``file_name`` and ``line_no`` next to the nine event
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbucket.plans.store import Store, observed, replace_partitions
from rollbucket.sources.changes import accepted_changes, last_changes

EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("github_id", T.LongType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("public", T.BooleanType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
    T.StructField("actor", T.StringType(), True),
    T.StructField("repo", T.StringType(), True),
    T.StructField("org", T.StringType(), True),
    T.StructField("payload", T.StringType(), True),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
LINEAGE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    *EVENT_SCHEMA.fields,
])

def nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def repeated_events(events: DataFrame) -> DataFrame:
    """Rows of events that have another row with the same ``github_id`` and a smaller ``id``."""
    first = (events.groupBy("github_id").agg(F.min("id").alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").drop("_n"))
    return events.join(first, "github_id").where("id > _first").select(*events.columns)


_DAY = "_day"
_STORED = T.StructType([*nullable(LINEAGE_SCHEMA).fields, T.StructField("_part", T.LongType()),
                        T.StructField(_DAY, T.StringType())])


class EventTable:
    """The event table: one writer, any number of readers.

    A small record is kept of every write, by which a repeated one is known.  ``_part`` is the
    number of the append that a row came with, 0 for others.
    """

    def __init__(self, spark: SparkSession, store: Store, name: str = "events"):
        self.spark = spark
        self.store = store
        self.root = store.path("tables", name)
        self._highest: int | None = None

    @classmethod
    def create_if_absent(cls, spark: SparkSession, store: Store, base: str | None = None,
                         name: str = "events") -> "EventTable":
        """Use the table at ``base`` if it exists; otherwise start an empty table.

        An existing table is kept with its rows; it is never dropped or rewritten.
        """
        table = cls(spark, store, name)
        if not store.exists(f"{table.root}/table.json"):
            for folder in ("rows", "files", "log"):
                store.mkdirs(f"{table.root}/{folder}")
            keep = base if base and store.exists(base) else None
            store.write_json(f"{table.root}/table.json", {"base": keep})
        return table

    # ------------------------------------------------------------------ records
    def _log(self) -> dict[int, dict | None]:
        """The record of each write by its number; None if it was begun but lost."""
        names = self.store.list_names(f"{self.root}/log")
        done = {int(n[:9]): self.store.read_json(f"{self.root}/log/{n}") for n in names if n.endswith(".json")}
        return {int(n[:9]): done.get(int(n[:9])) for n in names}

    def _begin(self, log: dict) -> int:
        number = max(log, default=0) + 1
        self.store.write_text(f"{self.root}/log/{number:09d}.begun", "")
        return number

    def _done(self, number: int, **record) -> None:
        self.store.write_json(f"{self.root}/log/{number:09d}.json", record)

    @staticmethod
    def _has(log: dict, key: str | None) -> bool:
        return key is not None and any(record and record["key"] == key for record in log.values())

    def _base(self, log: dict) -> str | None:
        """The base table, as long as it has not been taken in."""
        taken = any(record and record.get("taken") for record in log.values())
        return None if taken else self.store.read_json(f"{self.root}/table.json")["base"]

    # ------------------------------------------------------------------ reads
    def _rows(self, log: dict) -> DataFrame:
        rows = self.spark.read.schema(_STORED).parquet(f"{self.root}/rows").where("id IS NOT NULL")
        lost = [number for number, record in log.items() if record is None]
        return rows.where(~F.col("_part").isin(lost)) if lost else rows

    def _everything(self, log: dict) -> DataFrame:
        rows, base = self._rows(log), self._base(log)
        if not base:
            return rows
        old = self.spark.read.parquet(base).select(*EVENT_COLUMNS).withColumns({
            "_part": F.lit(0).cast("bigint"), _DAY: _day_of("created_at")})
        return old.unionByName(rows, allowMissingColumns=True)

    def read(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """The table's rows with the nine event columns, all or those of the days from ``start`` to ``end``.

        Only the files of those days are opened.
        """
        rows = self._everything(self._log())
        for bound, keep in ((start, F.col(_DAY) >= start), (end, F.col(_DAY) <= end)):
            rows = rows if bound is None else rows.where(keep)
        return rows.select(*EVENT_COLUMNS)

    def appended(self, part: int | None = None) -> DataFrame:
        """Rows added by appends, or by the one numbered ``part``, with their archive lineage."""
        rows = self._rows(self._log()).where("_part > 0" if part is None else f"_part = {part}")
        return rows.select(*LINEAGE_SCHEMA.fieldNames())

    def loaded_files(self) -> DataFrame:
        """Names of the archive files that appends have loaded, those without any event included."""
        parts = [f"{self.root}/files/{n}" for n, record in self._log().items() if record and record.get("files")]
        if not parts:
            return self.spark.createDataFrame([], "file_name string")
        return self.spark.read.schema("file_name string").parquet(*parts)

    def max_id(self) -> int:
        """Highest id ever used.  Each append records it; only before the first is the table asked."""
        known = [record["max_id"] for record in self._log().values() if record and record.get("max_id")]
        if not known and self._highest is None:
            self._highest = self.read().agg(F.max("id")).first()[0] or 0
        return max(known, default=self._highest)

    # ------------------------------------------------------------------ writes
    def append(self, rows: DataFrame, key: str | None = None, files: DataFrame | None = None) -> int | None:
        """Append rows (event columns, optionally with lineage); returns the number of the append.

        Duplicates are not removed.  An append whose ``key`` is known is not written again, so
        replaying it is harmless, and rows of one that was lost half-way are never read.
        ``files`` names the archive files loaded by it.
        """
        log = self._log()
        if self._has(log, key):
            return None
        highest, number = self.max_id(), self._begin(log)
        seen = Observation(f"append_{number}")
        rows = rows.observe(seen, F.max("id").alias("max_id"))
        missing = [f for f in LINEAGE_SCHEMA.fields if f.name not in rows.columns]
        rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}) if missing else rows
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in LINEAGE_SCHEMA.fields],
                     F.lit(number).cast("bigint").alias("_part"), _day_of("created_at").alias(_DAY))
         .hint("rebalance", _DAY).write.mode("append").partitionBy(_DAY).parquet(f"{self.root}/rows"))
        if files is not None:
            files.select("file_name").distinct().write.parquet(f"{self.root}/files/{number}")
        self._done(number, key=key, files=files is not None, max_id=max(highest, observed(seen).get("max_id") or 0))
        return number

    def merge(self, feed: DataFrame, key: str | None = None, only: Column | None = None) -> int | None:
        """Apply the change feed: insert, replace and remove rows, each change once.

        Refused changes (``TRUNCATE``, unknown ops, missing images) are not applied.  Given
        ``only``, rows for which it does not hold have expired and are left out; all days are
        then written again, otherwise those that hold a changed row before or after.
        """
        last = last_changes(accepted_changes(feed))
        changed = last.where(~F.col("_last._gone")).select("_last._row.*").withColumns({
            "_part": F.lit(0).cast("bigint"), _DAY: _day_of("created_at")})
        return self._rewrite(last.select(F.col("_id").alias("id")), key, changed, only)

    def remove(self, rows: DataFrame, key: str | None = None) -> int | None:
        """Remove the rows that match ``rows`` in all its columns, such as ``id`` or ``file_name``."""
        return self._rewrite(rows, key)

    def _rewrite(self, out: DataFrame, key: str | None, new: DataFrame | None = None,
                 only: Column | None = None) -> int | None:
        log = self._log()
        if self._has(log, key):
            return None
        rows, taken = self._everything(log), self._base(log) is None
        days = self.store.list_names(f"{self.root}/rows")
        days = [d.partition("=")[2] for d in days if d.startswith(_DAY)]
        if taken and only is None:
            touched = rows.join(out, out.columns, "left_semi").select(_DAY)
            touched = touched if new is None else touched.unionByName(new.select(_DAY))
            days = [r[0] for r in touched.distinct().collect()]  # at most one row a calendar day
            rows = rows.where(F.col(_DAY).isin(days))
        highest, number = self.max_id(), self._begin(log)
        seen = Observation(f"rewrite_{number}")
        kept = rows.join(out, out.columns, "left_anti").select(*rows.columns)
        kept = kept if new is None else kept.unionByName(new, allowMissingColumns=True)
        kept = kept.observe(seen, F.max("id").alias("max_id"))
        kept = kept if only is None else kept.where(only)
        # A day is replaced by what is written to it, so one that loses all its rows gets an empty one.
        blank = self.spark.createDataFrame([(d,) for d in days], f"{_DAY} string")
        replace_partitions(kept.unionByName(blank, allowMissingColumns=True).select(*_STORED.fieldNames()),
                           f"{self.root}/rows", _DAY)
        self._done(number, key=key, taken=True, max_id=max(highest, observed(seen).get("max_id") or 0))
        return number


def _day_of(created_at: str) -> Column:
    return F.col(created_at).cast("date").cast("string")
