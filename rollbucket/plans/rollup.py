"""A stored rollup: a queue of signed deltas and a table of totals for each level.

Layout under the rollup's folder::

    spec.json, schema.json
    queue/_segment=<n>/    signed deltas of one apply call, compacted at the finest level
    mat/<level>/_month=<m>/  the level's totals, a Parquet table
    added/<level>/_month=<m>/_through=<n>/  what flushes added to a month's totals since they were written
    log/                   what each segment holds, and which flushes were begun and done
    applied/, refused/     the numbers of applied changes, and the changes that were refused

The totals of a month say in ``_through`` up to which segment the queue is folded into
them.  A flush changes the months that have queued deltas and leaves the files of all others
alone.  It writes what it folds beside the month's totals, and writes the month again, by
Spark's own overwriting of partitions, once such additions come to half of it.  So the cost of
flushes follows the changes, not the number of flushes times all totals.  Should a flush stop
half-way, some months are ahead of others; every read goes by ``_through`` then, so no delta
counts twice, and the next flush does the rest.

A level is read as its totals plus every segment above its mark, re-bucketed and summed.  A
flush of level i folds the segments up to the mark of level i-1 (for the finest level, up to
the newest), so the segments between two marks play the part of a per-level queue and
no step changes two tables at once.  A segment appears whole or not at all.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbucket.functions.numbers import has_number, number_bits, number_range
from rollbucket.functions.time import bucket_sql
from rollbucket.operators.deltas import (compact, compact_steps, finest_deltas, finish, rebucket,
                                         state_aggregates, traced_deltas)
from rollbucket.plans.counted import CountedRows
from rollbucket.plans.spec import Level, RollupDefinitionError, RollupSpec, quoted
from rollbucket.plans.store import Store, observed, replace_partitions
from rollbucket.sources.changes import refusal_reason, refused_changes, signed_images

DEFAULT_FLUSH_THRESHOLD = 10_000

_SEGMENT = re.compile(r"^_segment=(\d+)$")
_GEN = re.compile(r"^g(\d{6})$")
_MONTH = "_month"
# The partition of a file without rows.
_NO_MONTH = f"{_MONTH}=m"
# Totals whose buckets are no times are dealt to this many partitions.
_PARTS = 64
# Up to so many queued rows are sent to every task to be looked up among the totals.
_LOOKED_UP = 1_000_000
_REFUSED = "lsn bigint, batch_id bigint, op string, reason string, before string, after string"
_APPLIED = "bucket bigint, bits binary"


@dataclass(frozen=True)
class FlushResult:
    """Outcome of one flush: whether anything was folded, and how much."""

    level: str
    flushed: bool
    through: int
    inserted: int = 0
    updated: int = 0
    pruned: int = 0

    def __bool__(self) -> bool:
        return self.flushed


@dataclass(frozen=True)
class ApplyResult:
    """Outcome of one apply: the segment written, the changes it holds, those refused."""

    segment: int | None
    changes: int
    refused: int
    skipped: bool = False


def _measure_check(spec: RollupSpec, schema: T.StructType) -> None:
    for m in spec.measures:
        if m.kind != "sum":
            continue
        t = schema[m.name].dataType
        if isinstance(t, (T.FloatType, T.DoubleType)):
            raise RollupDefinitionError(
                f"measure {m.name!r} is floating point; cast it to an integer or decimal")
        if not isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
            raise RollupDefinitionError(f"measure {m.name!r} must be numeric, not {t.simpleString()}")


class Rollup:
    """One rollup's stored state and the operations on it.  One writer per rollup."""

    def __init__(self, spark: SparkSession, store: Store, spec: RollupSpec, root: str):
        self.spark = spark
        self.store = store
        self.spec = spec
        self.root = root
        self._schema = T.StructType.fromJson(store.read_json(f"{root}/schema.json"))
        self._meta_cache: dict[int, dict] = {}

    # ------------------------------------------------------------------ catalog
    @staticmethod
    def _home(store: Store, name: str) -> str:
        return store.path("rollups", name)

    @staticmethod
    def _live_generation(store: Store, name: str) -> str | None:
        home = Rollup._home(store, name)
        gens = sorted(n for n in store.list_names(home) if _GEN.match(n))
        for g in reversed(gens):
            path = f"{home}/{g}"
            if store.exists(f"{path}/schema.json") and not store.exists(f"{path}/_DROPPED"):
                return path
        return None

    @classmethod
    def create(cls, spark: SparkSession, spec: RollupSpec, source: DataFrame,
               store: Store, backfill: bool = True) -> "Rollup":
        """Validate, create the level tables and queue, and backfill from ``source``.

        Types of keys, buckets and measures come from the analyzer (no job runs
        for them).  Creating a rollup whose name is in use is an error.
        """
        spec.validate()
        if cls._live_generation(store, spec.name) is not None:
            raise RollupDefinitionError(f"a rollup named {spec.name!r} already exists")
        probe = source.select(*spec.key_columns(),
                              *[m.column().alias(m.name) for m in spec.measures if m.kind == "sum"])
        _measure_check(spec, probe.schema)
        state = finest_deltas(spec, source, sign=F.lit(1).cast("bigint"), check_nesting=False)
        schema = state.withColumn("_changes", F.lit(0).cast("bigint")).schema
        home = cls._home(store, spec.name)
        gens = [int(_GEN.match(n).group(1)) for n in store.list_names(home) if _GEN.match(n)]
        root = f"{home}/g{(max(gens) + 1 if gens else 1):06d}"
        for folder in ("queue", "incoming", "log", "applied", "refused", "mat", "added"):
            store.mkdirs(f"{root}/{folder}")
        for lv in spec.levels:
            store.mkdirs(f"{root}/mat/{lv.name}")
        store.write_json(f"{root}/spec.json", {"spec": spec.describe(),
                                               "fingerprint": spec.fingerprint()})
        store.write_text(f"{root}/schema.json", schema.json())
        rollup = cls(spark, store, spec, root)
        if backfill:
            try:
                rollup.append_rows(source, key="backfill")
            except Exception:
                # A chain that does not nest fails the backfill job; nothing stays usable.
                rollup.drop()
                raise
            rollup.flush(spec.levels[0].name)
        return rollup

    @classmethod
    def open(cls, spark: SparkSession, spec: RollupSpec, store: Store) -> "Rollup":
        """Open the live rollup of this name; its stored definition must match ``spec``."""
        root = cls._live_generation(store, spec.name)
        if root is None:
            raise KeyError(f"no rollup named {spec.name!r}")
        stored = store.read_json(f"{root}/spec.json")
        if stored["fingerprint"] != spec.fingerprint():
            raise RollupDefinitionError(f"rollup {spec.name!r} was created with another definition")
        return cls(spark, store, spec, root)

    @classmethod
    def adopt(cls, spark: SparkSession, spec: RollupSpec, source_schema: DataFrame,
              totals: dict[str, DataFrame], queues: dict[str, DataFrame], store: Store,
              measure: str, diff: str) -> "Rollup":
        """Create a rollup from totals and queued diffs kept one table per level.

        Each level's queue becomes a segment placed between the marks so that it
        is read by that level and every coarser one, exactly as a per-level queue
        is: coarsest queue first, finest last.  ``measure``/``diff`` name the value
        columns of the given tables.  Stored rows carry no row counts unless every
        measure is a row count.
        """
        rollup = cls.create(spark, spec, source_schema.limit(0), store, backfill=False)
        names = spec.level_names
        counts_only = all(m.kind == "count" and m.expr is None for m in spec.measures)
        for depth, name in enumerate(reversed(names)):
            seg = depth + 1
            level = spec.level(name)
            q = queues.get(name)
            if q is None:
                q = cls._empty_like(spark, rollup._schema)
            else:
                q = rollup._import(q, diff, counts_only)
            rollup._write_segment(q.withColumn("_changes", F.lit(1).cast("bigint")),
                                  key=f"adopt-{name}", grain=spec.level_index(name))
            t = totals.get(name)
            if t is not None:
                rollup._replace_totals(level, depth, compact(spec, rollup._import(t, measure, counts_only)))
            # The mark is what places this level's queue.
            rollup._note_flush(level, depth, "done")
        return rollup

    def _import(self, df: DataFrame, value: str, counts_only: bool) -> DataFrame:
        spec = self.spec
        v = F.col(value)
        cols = [*[F.col(k) for k in quoted(spec.key_names)], F.col(spec.bucket_name)]
        cols.append((v if counts_only else F.lit(None)).cast("bigint").alias("_rows"))
        for m in spec.measures:
            cols.append(v.cast(self._schema[m.name].dataType).alias(m.name))
            if m.kind == "sum":
                # How many values a total sums is unknown, unless it has none.
                cols.append(F.when(v.isNull(), F.lit(0)).cast("bigint").alias(m.name + "__n"))
        return df.select(*cols)

    @staticmethod
    def _empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
        return spark.createDataFrame([], schema)

    # ------------------------------------------------------------------ layout
    def _seg_path(self, n: int) -> str:
        return f"{self.root}/queue/_segment={n}"

    def _meta(self, n: int) -> dict:
        if n not in self._meta_cache:
            self._meta_cache[n] = self.store.read_json(f"{self.root}/log/s{n:09d}.json")
        return self._meta_cache[n]

    def _pruned(self) -> dict:
        """The record of all segments that every level had folded when last pruned."""
        names = [n for n in self.store.list_names(f"{self.root}/log") if n.startswith("upto")]
        return self.store.read_json(f"{self.root}/log/{names[-1]}") if names else {"upto": 0, "keys": [], "spans": []}

    def segments(self) -> list[int]:
        """Numbers of the segments still queued for some level, ascending."""
        found = map(_SEGMENT.match, self.store.list_names(f"{self.root}/queue"))
        upto = self._pruned()["upto"]
        return sorted(n for n in (int(m.group(1)) for m in found if m) if n > upto)

    def _month(self) -> Column:
        """The partition of a bucket's totals: its calendar month, or a hash if it is no time."""
        bucket, kind = F.col(self.spec.bucket_name), self._schema[self.spec.bucket_name].dataType
        name = (F.substring(bucket.cast("string"), 1, 7)
                if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType))
                else F.pmod(F.xxhash64(bucket), F.lit(_PARTS)).cast("string"))
        return F.concat(F.lit("m"), F.coalesce(name, F.lit("none"))).alias(_MONTH)

    def _flushes(self, level: Level, state: str) -> int:
        """The highest segment up to which a flush of the level was ``begun`` or ``done``."""
        start = f"{level.name}.{state}."
        return max((int(n[len(start):]) for n in self.store.list_names(f"{self.root}/log") if n.startswith(start)),
                   default=0)

    def _note_flush(self, level: Level, through: int, state: str) -> None:
        self.store.write_text(f"{self.root}/log/{level.name}.{state}.{through:09d}", "", overwrite=True)

    def mark(self, level: str | Level) -> int:
        """The newest segment folded into all of the level's stored totals (0 if none)."""
        return self._flushes(self.spec.level(level) if isinstance(level, str) else level, "done")

    def marks(self) -> dict[str, int]:
        return {lv.name: self.mark(lv) for lv in self.spec.levels}

    def _totals(self, level: Level) -> DataFrame:
        """The level's table of totals, with ``_through`` and ``_month``.

        A group has a further row for each addition to its month (:meth:`_has_additions`).
        """
        whole = self._stored_rows(f"mat/{level.name}")
        return whole.unionByName(self._additions(level, whole)) if self._has_additions(level) else whole

    def _stored_rows(self, name: str) -> DataFrame:
        kept = [f for f in self._schema.fields if f.name != "_changes"]
        schema = T.StructType([*kept, T.StructField("_through", T.LongType()), T.StructField(_MONTH, T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def _has_additions(self, level: Level) -> bool:
        root = f"{self.root}/added/{level.name}"
        return any(n.startswith(f"{_MONTH}=") and n != _NO_MONTH and self.store.list_names(f"{root}/{n}")
                   for n in self.store.list_names(root))

    def _additions(self, level: Level, whole: DataFrame) -> DataFrame:
        """What was added to months of the totals ``whole`` after they were written."""
        written = whole.groupBy(_MONTH).agg(F.max("_through").alias("_written"))
        return (self._stored_rows(f"added/{level.name}").join(F.broadcast(written), _MONTH, "left")
                .where("_through > coalesce(_written, 0)").drop("_written"))

    def _pending(self, above: int, upto: int | None = None) -> list[int]:
        return [n for n in self.segments() if n > above and (upto is None or n <= upto)]

    def _queued(self, segments: list[int], lv: Level,
                where: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Rows of ``segments`` at ``lv``'s buckets that its totals lack, ``where`` applied first.

        ``_grain`` is the level whose buckets a row has: applied changes have the finest, an
        adopted queue its own, whose groups stay as given.
        """
        schema = T.StructType([*self._schema.fields, T.StructField("_grain", T.IntegerType()),
                               T.StructField("_segment", T.LongType())])
        if not segments:
            return self._empty_like(self.spark, self._schema)
        rows = (self.spark.read.schema(schema).option("basePath", f"{self.root}/queue")
                .parquet(*map(self._seg_path, segments)))
        if where is not None:
            rows = where(rows)
        i = self.spec.level_index(lv.name)
        if i:
            own = F.col(self.spec.bucket_name)
            moved = F.when(F.col("_grain") < i, self.spec.bucket(lv, own)).otherwise(own)
            rows = rows.withColumn(self.spec.bucket_name, moved)
        if self._flushes(lv, "begun") > self.mark(lv):
            folded = self._totals(lv).groupBy(_MONTH).agg(F.max("_through").alias("_through"))
            rows = (rows.withColumn(_MONTH, self._month()).join(folded, _MONTH, "left")
                    .where("_segment > coalesce(_through, 0)"))
        return rows.select(*quoted(self._schema.fieldNames()))

    # ------------------------------------------------------------------ writes
    def _write_segment(self, state: DataFrame, key: str | None,
                       counted: Callable[[], tuple[int, int]] | None = None, grain: int = 0,
                       span: tuple[int | None, int | None] = (None, None),
                       feed: DataFrame | None = None) -> int:
        """Write ``state`` as the next segment; it counts once it is moved into the queue.

        ``counted`` gives the numbers of changes and of refusals once the rows are
        written; without it all rows' ``_changes`` count.  The change numbers of
        ``feed`` and what was refused of it are recorded, and outlive the segment.
        """
        n = max([self._pruned()["upto"], *self.segments()]) + 1
        incoming = f"{self.root}/incoming/{n}-{uuid.uuid4().hex[:12]}"
        state = state.select(*quoted(self._schema.fieldNames()), F.lit(grain).alias("_grain"))
        if counted is None:
            obs = Observation(f"segment_{n}")
            state = state.observe(obs, F.coalesce(F.sum("_changes"), F.lit(0)).alias("c"))
            counted = lambda: (int(observed(obs).get("c", 0)), 0)
        self.store.created(incoming)
        state.write.parquet(incoming)
        changes, refused = counted()
        # What a lost job left under this number is replaced.
        if feed is not None and span[0] is not None:
            (feed.groupBy(number_range("lsn").alias("bucket")).agg(number_bits("lsn").alias("bits"))
             .write.mode("overwrite").parquet(f"{self.root}/applied/{n}"))
        if refused:
            (refused_changes(feed).select("lsn", "batch_id", "op", "reason", F.to_json("before").alias("before"),
                                          F.to_json("after").alias("after"))
             .write.mode("overwrite").parquet(f"{self.root}/refused/{n}"))
        meta = {"key": key, "changes": changes, "refused": refused, "span": span}
        self.store.write_text(f"{self.root}/log/s{n:09d}.json", json.dumps(meta), overwrite=True)
        self.store.move(incoming, self._seg_path(n))
        self._meta_cache[n] = meta
        return n

    def _replace_totals(self, level: Level, through: int, state: DataFrame) -> None:
        """Put ``state`` in place of the months that it has groups in."""
        replace_partitions(self._folded(state, through), f"{self.root}/mat/{level.name}", _MONTH)

    def _folded(self, state: DataFrame, through: int) -> DataFrame:
        cols = quoted([f.name for f in self._schema.fields if f.name != "_changes"])
        return state.select(*cols, F.lit(through).cast("bigint").alias("_through"), self._month())

    def _add_to_totals(self, level: Level, through: int, queued: DataFrame, totals: DataFrame,
                       lookup: bool) -> tuple[int, int, int]:
        """Write ``queued`` beside the totals of its months; returns the groups that were new and known, and the changes.

        ``totals`` are those of the months so far.  Only the groups of ``queued`` are shuffled: with
        ``lookup`` every task that reads totals gets them.
        """
        group = quoted([*self.spec.key_names, self.spec.bucket_name])
        obs = Observation(f"add_{level.name}")
        state = compact(self.spec, queued, extra=["_changes"]).observe(
            obs, F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum("_changes"), F.lit(0)).alias("pruned"))
        new = queued.select(*[F.col(c).alias(f"_q{i}") for i, c in enumerate(group)]).distinct()
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_q{i}")) for i, c in enumerate(group)])
        known = (totals.select(*group).join(F.broadcast(new) if lookup else new, same, "left_semi")
                 .distinct().count())
        replace_partitions(self._folded(state, through), f"{self.root}/added/{level.name}", _MONTH, "_through")
        got = observed(obs)
        return int(got.get("groups", 0)) - known, known, int(got.get("pruned", 0))

    def append_rows(self, rows: DataFrame, key: str | None = None, sign: int = 1) -> ApplyResult:
        """Queue source rows as inserts (a backfill or an insert-only batch), or as removed at sign -1."""
        if key is not None and self._has_key(key):
            return ApplyResult(None, 0, 0, skipped=True)
        deltas = finest_deltas(self.spec, rows, sign=F.lit(sign).cast("bigint"))
        state = compact(self.spec, deltas.withColumn("_changes", F.lit(1).cast("bigint")),
                        extra=["_changes"])
        n = self._write_segment(state, key)
        return ApplyResult(n, self._meta(n)["changes"], 0)

    def _has_key(self, key: str) -> bool:
        return key in self._pruned()["keys"] or any(self._meta(n)["key"] == key for n in self.segments())

    def _unapplied(self, feed: DataFrame) -> tuple[DataFrame, int | None, int | None]:
        """The changes whose ``lsn`` was never applied, and the feed's lowest and highest one.

        Applied numbers are kept as bits, a row for each 32,768 of them.  Only those of
        segments whose range of ``lsn`` overlaps the feed's are looked at.
        """
        low, high = feed.agg(F.min("lsn"), F.max("lsn")).first()
        if low is None:
            return feed, None, None
        spans = [(n, self._meta(n)["span"]) for n in self.segments()] + [(0, s) for s in self._pruned()["spans"]]
        paths = {f"{self.root}/applied/{n}" for n, (first, last) in spans
                 if first is not None and last >= low and first <= high}
        if paths:
            applied = (self.spark.read.schema(_APPLIED).parquet(*sorted(paths))
                       .where(F.col("bucket").between(number_range(F.lit(low)), number_range(F.lit(high))))
                       .groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("_bits")))
            feed = (feed.join(applied, number_range("lsn") == F.col("bucket"), "left")
                    .where(~has_number("_bits", "lsn")).select(*feed.columns))
        return feed, low, high

    def apply(self, feed: DataFrame, key: str | None = None, counted: CountedRows | None = None) -> ApplyResult:
        """Queue a batch of the change feed as one segment of signed deltas.

        By default the feed's before images say what each change retracts.  Given
        ``counted``, what the rollup counted for the row is retracted instead, which keeps it
        exact even when before images disagree with the source.  The source itself is read
        in neither case.

        Redeliveries collapse to one change per ``lsn``, and every ``lsn`` applied is
        remembered, also after pruning.  So replaying a batch changes nothing, while a
        change that arrives after later ones still counts.  A batch whose ``key``
        was already committed is skipped whole.  Changes without usable images
        (``TRUNCATE``, unknown ops, missing images) are not applied but kept for
        :meth:`refused`; the rest of the batch is applied.  Stored totals are not touched.
        """
        whole = feed
        if key is not None and self._has_key(key):
            if counted:
                counted.keep(whole)  # in case this was cut short
            return ApplyResult(None, 0, 0, skipped=True)
        feed, low, high = self._unapplied(feed)
        distinct = feed.dropDuplicates(["lsn"])
        reason = refusal_reason(F.col("op"), F.col("before"), F.col("after"))
        stats = [F.count_if(reason.isNull()).alias("changes"),
                 F.count_if(reason.isNotNull()).alias("refused")]
        unobserved = distinct
        obs = Observation("apply")
        distinct = distinct.observe(obs, *stats)
        accepted = distinct.where(reason.isNull())
        deltas = counted.deltas(accepted) if counted else finest_deltas(self.spec, signed_images(accepted))
        state = compact(self.spec, deltas.withColumn("_changes", F.abs("_rows")), extra=["_changes"])

        def numbers() -> tuple[int, int]:
            try:
                got = obs.get
            except Exception:
                # The metrics are lost when the optimizer folds the input away (for
                # example an empty local batch); count the same changes directly.
                got = unobserved.agg(*stats).first().asDict()
            return int(got.get("changes") or 0), int(got.get("refused") or 0)

        n = self._write_segment(state, key, numbers, span=(low, high), feed=feed)
        if counted:
            counted.keep(whole)
        meta = self._meta(n)
        return ApplyResult(n, meta["changes"], meta["refused"])

    def refused(self) -> DataFrame:
        """Every refused change with the reason, ``op`` or ``image``, and its images as JSON."""
        known = {*self.segments(), *range(1, self._pruned()["upto"] + 1)}
        paths = [f"{self.root}/refused/{n}" for n in self.store.list_names(f"{self.root}/refused") if int(n) in known]
        if not paths:
            return self.spark.createDataFrame([], _REFUSED)
        return self.spark.read.schema(_REFUSED).parquet(*paths)

    # ------------------------------------------------------------------ flush
    def pending_changes(self, level: str) -> int:
        """Deltas queued for ``level`` that its stored totals do not hold yet."""
        return sum(self._meta(n)["changes"] or 0 for n in self._pending(self.mark(level)))

    def flush(self, level: str) -> FlushResult:
        """Fold the level's queue into its stored totals.

        The finest level folds every segment; a coarser level folds up to the mark of the
        next finer level, which is how flushing a level passes its folded deltas on to the
        next.  Returns a false result, and writes nothing, when there is nothing to fold.
        Only months with queued deltas are touched.  A month is written again once what was
        added to it comes to half of its rows; until then the deltas are added beside them.  A
        flush that was lost half-way is taken up by the next one.
        """
        spec = self.spec
        lv = spec.level(level)
        i = spec.level_index(level)
        m = self.mark(lv)
        target = (self.segments() or [0])[-1] if i == 0 else self.mark(spec.levels[i - 1])
        pending = self._pending(m, target)
        if not pending or all((self._meta(n)["changes"] or 0) == 0 for n in pending):
            return FlushResult(level, False, m)
        totals, queued = self._totals(lv), self._queued(pending, lv)
        again, beside, few = None, [], True
        if m or self._flushes(lv, "begun") or self.store.list_names(f"{self.root}/mat/{level}"):
            again, beside, few = self._months_to_write(lv, queued)
        self._note_flush(lv, target, "begun")
        counts = [0, 0, 0]
        if beside:
            for month in beside:
                self.store.created(f"{self.root}/added/{level}/{_MONTH}={month}/_through={target}")
            within = self._month().isin(beside)
            counts = self._add_to_totals(lv, target, queued.where(within), totals.where(F.col(_MONTH).isin(beside)), few)
        if again is None or again:
            if again:
                totals = totals.where(F.col(_MONTH).isin(again))
                queued = queued.where(self._month().isin(again)) if beside else queued
            counts = [a + b for a, b in zip(counts, self._write_months(lv, target, totals, queued))]
        self._note_flush(lv, target, "done")
        for month in again or []:
            # No read looks at what was added before, so what another process wrote can stay.
            old = f"{self.root}/added/{level}/{_MONTH}={month}"
            for name in self.store.list_names(old):
                self.store.remove(f"{old}/{name}")
        return FlushResult(level, True, target, *counts)

    def _months_to_write(self, level: Level, queued: DataFrame) -> tuple[list[str], list[str], bool]:
        """The months with ``queued`` rows: those to write again, and those to add to; and whether to look groups up.

        At most one row for each calendar month, or for each of a fixed number of hashes, is collected.
        """
        whole = self._stored_rows(f"mat/{level.name}")
        sizes = [queued.select(self._month(), F.lit("queued").alias("part")),
                 whole.select(_MONTH, F.lit("whole").alias("part"))]
        if self._has_additions(level):
            sizes.append(self._additions(level, whole).select(_MONTH, F.lit("added").alias("part")))
        months = (reduce(DataFrame.unionByName, sizes).groupBy(_MONTH)
                  .agg(*[F.count_if(F.col("part") == part).alias(part) for part in ("queued", "added", "whole")])
                  .where("queued > 0").collect())
        beside = [r for r in months if 2 * (r["queued"] + r["added"]) < r["whole"]]
        return ([r[_MONTH] for r in months if r not in beside], [r[_MONTH] for r in beside],
                sum(r["queued"] for r in beside) <= _LOOKED_UP)

    def _write_months(self, level: Level, through: int, totals: DataFrame, queued: DataFrame) -> tuple[int, int, int]:
        """Write months again with their queued rows; returns the groups inserted and updated, and the changes."""
        spec = self.spec
        cols = quoted([f.name for f in self._schema.fields if f.name != "_changes"])
        side = lambda rows, stored: rows.select(*cols, (F.lit(0).cast("bigint") if stored else F.col("_changes")).alias(
            "_changes"), F.lit(stored).alias("_stored"))
        merged = (side(totals, True).unionByName(side(queued, False))
                  .groupBy(*quoted([*spec.key_names, spec.bucket_name]))
                  .agg(*state_aggregates(spec.stored_fields()), F.max("_stored").alias("_stored"),
                       F.min("_stored").alias("_only_stored"), F.sum("_changes").alias("_changes")))
        obs = Observation(f"flush_{level.name}")
        merged = merged.observe(
            obs, F.count_if(~F.col("_stored")).alias("inserted"),
            F.count_if(F.col("_stored") & ~F.col("_only_stored")).alias("updated"),
            F.coalesce(F.sum("_changes"), F.lit(0)).alias("pruned"))
        self._replace_totals(level, through, merged)
        got = observed(obs)
        return tuple(int(got.get(n, 0)) for n in ("inserted", "updated", "pruned"))

    def flush_all(self) -> list[FlushResult]:
        """Flush every level, finest first; afterwards every queue is empty."""
        return [self.flush(lv.name) for lv in self.spec.levels]

    # ------------------------------------------------------------------ reads
    def _bounds(self, lv: Level, start, end) -> tuple[Column | None, Column | None]:
        b = F.col(self.spec.bucket_name)
        lo = None if start is None else b >= F.lit(start).cast(self._schema[self.spec.bucket_name].dataType)
        hi = None
        if end is not None:
            e = F.lit(end).cast(self._schema[self.spec.bucket_name].dataType)
            nxt = {
                "hour": lambda x: x + F.expr("INTERVAL 1 HOUR"),
                "day": lambda x: x + F.expr("INTERVAL 1 DAY"),
                "date": lambda x: F.date_add(x, 1),
                "week": lambda x: x + F.expr("INTERVAL 7 DAYS"),
                "month": lambda x: F.add_months(x.cast("date"), 1).cast("timestamp_ntz"),
                "year": lambda x: F.add_months(x.cast("date"), 12).cast("timestamp_ntz"),
            }.get(lv.unit)
            if nxt is not None:
                hi = b < nxt(e)
        return lo, hi

    def view(self, level: str, keep_empty: bool = False, start=None, end=None) -> DataFrame:
        """The level read exactly: stored totals plus every queued delta it lacks.

        ``start``/``end`` (bucket values of this level, both included) restrict the
        read; the bounds are applied to stored buckets before re-bucketing, so they
        reach the Parquet scans.  Groups with no rows left are hidden unless
        ``keep_empty``.
        """
        spec = self.spec
        lv = spec.level(level)
        m = self.mark(lv)
        snap = self._totals(lv).drop("_through", _MONTH)
        lo, hi = self._bounds(lv, start, end)
        exact = None
        where = None
        if start is not None or end is not None:
            b = F.col(spec.bucket_name)
            t = self._schema[spec.bucket_name].dataType
            exact = F.lit(True)
            if start is not None:
                exact = exact & (b >= F.lit(start).cast(t))
            if end is not None:
                exact = exact & (b <= F.lit(end).cast(t))
            snap = snap.where(exact)
            conds = [c for c in (lo, hi) if c is not None]

            def where(df: DataFrame) -> DataFrame:
                for cond in conds:
                    df = df.where(cond)
                return df
        queued = self._queued(self._pending(m), lv, where).drop("_changes")
        if exact is not None:
            queued = queued.where(exact)
        state = compact(spec, rebucket(spec, snap.unionByName(queued), lv))
        return finish(spec, state, keep_empty=keep_empty)

    def views(self, keep_empty: bool = False, level_col: str = "level",
              levels: Iterable[str] | None = None) -> DataFrame:
        """Every level's view stacked, with the level name as the first column."""
        out = None
        for name in (levels or self.spec.level_names):
            v = self.view(name, keep_empty=keep_empty)
            v = v.select(F.lit(name).alias(level_col), *quoted(v.columns))
            out = v if out is None else out.unionByName(v)
        return out

    def publish(self) -> list[str]:
        """Create a view ``<rollup>_<level>`` of each level in the catalog; a single level goes by the rollup's name.

        The views read the rollup's tables afresh each time, so every session that shares
        the catalog gets the exact answer of the moment, also after this one has ended.
        Levels must be given by unit or SQL text.
        """
        names = [_view_name(self.spec, level) for level in self.spec.level_names]
        statements = [self._view_sql(lv) for lv in self.spec.levels]
        self.store.write_json(f"{self.root}/views.json", names)
        empty = self._empty_like(self.spark, self._schema)
        for path, rows in [(self._seg_path(0), empty.withColumn("_grain", F.lit(0)))] + [
                (f"{self.root}/mat/{lv.name}/{_MONTH}=mnone",
                 empty.drop("_changes").withColumn("_through", F.lit(0).cast("bigint"))) for lv in self.spec.levels] + [
                (f"{self.root}/added/{lv.name}/{_NO_MONTH}/_through=0", empty.drop("_changes")) for lv in self.spec.levels]:
            # A table needs a file for SQL to know its columns.
            if not self.store.exists(path):
                rows.coalesce(1).write.parquet(path)
        for name, statement in zip(names, statements):
            self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {statement}")
        return names

    def _view_sql(self, lv: Level) -> str:
        """SQL text of :meth:`view`, by the paths of the tables."""
        spec, i = self.spec, self.spec.level_index(lv.name)
        if lv.fn is not None:
            raise RollupDefinitionError(f"level {lv.name!r} has no SQL text to publish")
        own, *keys = quoted([spec.bucket_name, *spec.key_names])
        at = lv.expr or bucket_sql(lv.unit, own)
        whole, added, queue = (f"parquet.`{self.root}/{part}`" for part in (f"mat/{lv.name}", f"added/{lv.name}", "queue"))
        fields, group = ", ".join(quoted(spec.stored_fields())), ", ".join([*keys, own])
        kind = self._schema[spec.bucket_name].dataType
        month = (f"substring(CAST({own} AS STRING), 1, 7)"
                 if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType))
                 else f"CAST(pmod(xxhash64({own}), {_PARTS}) AS STRING)")
        values = []
        for m in spec.measures:
            name, count = quoted([m.name, m.name + "__n"])
            # A count that some row lacks is unknown, and then the sum stands as it is.
            known = f"count({count}) = count(*) AND sum({count}) = 0"
            values.append(f"CASE WHEN {known} THEN NULL ELSE CAST(sum({name}) AS "
                          f"{self._schema[m.name].dataType.simpleString()}) END AS {name}"
                          if m.kind == "sum" else f"coalesce(sum({name}), 0) AS {name}")
        return f"""
            WITH whole AS (SELECT {group}, {fields}, _through, {_MONTH} FROM {whole}),
            written AS (SELECT {_MONTH}, max(_through) AS _written FROM whole GROUP BY {_MONTH}),
            totals AS (SELECT * FROM whole
                       UNION ALL
                       SELECT {group}, {fields}, _through, {_MONTH} FROM {added} LEFT JOIN written USING ({_MONTH})
                       WHERE _through > coalesce(_written, 0)),
            folded AS (SELECT {_MONTH}, max(_through) AS _through FROM totals GROUP BY {_MONTH}),
            moved AS (SELECT {", ".join([*keys, f"CASE WHEN _grain < {i} THEN {at} ELSE {own} END AS {own}"])},
                             {fields}, _segment FROM {queue}),
            parts AS (SELECT {group}, {fields} FROM totals
                      UNION ALL
                      SELECT {group}, {fields} FROM moved LEFT JOIN folded
                      ON {_MONTH} = concat('m', coalesce({month}, 'none')) WHERE _segment > coalesce(_through, 0)),
            placed AS (SELECT {", ".join([*keys, f"{at} AS {own}"])}, {fields} FROM parts)
            SELECT {", ".join([group, *values])} FROM placed GROUP BY {group}
            HAVING count(_rows) < count(*) OR sum(_rows) <> 0"""

    def stored(self, level: str) -> DataFrame:
        """The level's stored totals as they are, groups netting to zero included."""
        lv = self.spec.level(level)
        totals = self._totals(lv)
        return finish(self.spec, compact(self.spec, totals) if self._has_additions(lv) else totals, keep_empty=True)

    def queue(self, level: str) -> DataFrame:
        """Net deltas queued for ``level`` and not yet in its stored totals, at its buckets."""
        lv = self.spec.level(level)
        queued = self._queued(self._pending(self.mark(lv)), lv)
        return finish(self.spec, compact(self.spec, queued.drop("_changes")),
                      keep_empty=True, diffs=True)

    # ------------------------------------------------------------------ upkeep
    def prune(self) -> int:
        """Delete segments that every level has folded; their keys and change numbers stay known.

        The records of all pruned segments become one.  Only folders written by this process
        are deleted; no read looks at the others any more.  Returns the number deleted.
        """
        before, coarsest = self._pruned(), min(self.marks().values())
        gone = [n for n in self.segments() if n <= coarsest]
        if not gone:
            return 0
        metas = [self._meta(n) for n in gone]
        spans = [m["span"] for m in metas if m["span"][0] is not None]
        if spans:
            bits = [f"{self.root}/applied/{n}" for n, m in zip(gone, metas) if m["span"][0] is not None]
            if before["spans"]:
                bits.append(f"{self.root}/applied/0")
            merged = (self.spark.read.schema(_APPLIED).parquet(*bits)
                      .groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits")))
            merged = self.store.saved(merged, f"applied/{uuid.uuid4().hex}")
            merged.write.mode("overwrite").parquet(f"{self.root}/applied/0")
        spans += before["spans"]
        self.store.write_json(f"{self.root}/log/upto-{gone[-1]:09d}.json", {
            "upto": gone[-1], "keys": before["keys"] + [m["key"] for m in metas if m["key"]],
            "spans": [[min(s[0] for s in spans), max(s[1] for s in spans)]] if spans else []})
        return sum(self.store.remove(self._seg_path(n)) for n in gone)

    def drop(self) -> None:
        """Drop the rollup, its data and its views; its name is free again."""
        _drop_generation(self.store, self.root)

    def table_columns(self) -> DataFrame:
        """Each level's stored columns with their types, in order."""
        rows = []
        cols = self.spec.key_names + [self.spec.bucket_name] + [m.name for m in self.spec.measures]
        for lv in self.spec.levels:
            for pos, c in enumerate(cols, start=1):
                rows.append((lv.name, pos, c, self._schema[c].dataType.simpleString()))
        return self.spark.createDataFrame(
            rows, "level string, position int, column_name string, data_type string")


def _view_name(spec: RollupSpec, level: str) -> str:
    return f"{spec.name}_{level}" if len(spec.levels) > 1 else spec.name


def live_rollups(store: Store) -> list[str]:
    """Names of the rollups kept in ``store`` that were not dropped."""
    return [name for name in store.list_names(store.path("rollups"))
            if Rollup._live_generation(store, name) is not None]


def _drop_generation(store: Store, root: str) -> None:
    """Mark a rollup's folder as dropped; delete its views and the data that this process wrote."""
    store.write_text(f"{root}/_DROPPED", "")
    if store.exists(f"{root}/views.json"):
        for name in store.read_json(f"{root}/views.json"):
            store.spark.sql(f"DROP VIEW IF EXISTS `{name}`")
    for name in store.list_names(root):
        if name not in ("_DROPPED", "schema.json", "spec.json"):
            store.remove(f"{root}/{name}")


def reset(spark: SparkSession, store: Store) -> list[str]:
    """Drop every live rollup kept in ``store``; returns their names."""
    dropped = []
    for name in live_rollups(store):
        _drop_generation(store, Rollup._live_generation(store, name))
        dropped.append(name)
    return dropped


def apply_in_batches(rollup: Rollup, feed: DataFrame, threshold: int = DEFAULT_FLUSH_THRESHOLD,
                     by: str = "batch_id", key: str = "feed", cascade: bool = False,
                     current: DataFrame | None = None) -> list[tuple[int, int]]:
    """Apply the feed batch by batch in ``by`` order, flushing once enough is pending.

    At the end of a batch where the finest level's pending changes reach
    ``threshold``, that level is flushed (every level, with ``cascade``).  Batches
    between two flushes go into one queue segment, so the number of jobs grows
    with the number of flushes, not of batches; the answers do not depend on the
    split.  Returns ``(batch, pending)`` for each flush.  One small job counts the
    changes per batch.

    With ``current`` (the source table before the feed), the rows it really holds are
    retracted instead of the feed's before images.  It is read once, however many
    flushes there are: the deltas of all batches are written first and then queued
    part by part.
    """
    finest = rollup.spec.levels[0].name
    if current is not None:
        feed, _, _ = rollup._unapplied(feed)
    reason = refusal_reason(F.col("op"), F.col("before"), F.col("after"))
    counts = (feed.select("lsn", by, reason.isNull().alias("usable")).dropDuplicates(["lsn"])
              .groupBy(by).agg(F.count_if("usable").alias("changes"), F.count_if(~F.col("usable")).alias("refused"),
                               F.min("lsn").alias("low"), F.max("lsn").alias("high"))
              .orderBy(by).collect())
    pending = rollup.pending_changes(finest)
    parts, part = [], []  # batches that go into one segment
    flushes = []
    for row in counts:
        part.append(row)
        pending += row["changes"]
        if pending >= threshold:
            parts.append(part)
            flushes.append((row[by], pending))
            part, pending = [], 0
    deltas = None
    if current is not None and counts:
        deltas = compact_steps(rollup.spec, traced_deltas(rollup.spec, current, feed, by))
        if len(parts) + bool(part) > 1:
            deltas = rollup.store.saved(deltas, f"traced/{rollup.spec.name}-{uuid.uuid4().hex[:12]}")
    for number, rows in enumerate([*parts, part] if part else parts):
        first, last = rows[0][by], rows[-1][by]
        within = F.col(by).between(first, last)
        key_of_part = f"{key}-{first}-{last}"
        if deltas is None:
            rollup.apply(feed.where(within), key=key_of_part)
        elif not rollup._has_key(key_of_part):
            state = compact(rollup.spec, deltas.where(F.col("_step").between(first, last))
                            .withColumn("_changes", F.abs("_rows")), extra=["_changes"])
            numbers = sum(r["changes"] for r in rows), sum(r["refused"] for r in rows)
            rollup._write_segment(state, key_of_part, lambda: numbers, feed=feed.where(within),
                                  span=(min(r["low"] for r in rows), max(r["high"] for r in rows)))
        if number < len(parts):
            rollup.flush_all() if cascade else rollup.flush(finest)
    return flushes
