"""Keep rollups and the event table up to date from streams.

The streams stay stateless: each micro-batch is handed to ``foreachBatch`` and
applied as one queue segment (or one table part) keyed by the stream's name and
the batch id.  Progress lives in the stream's checkpoint and the committed
segments, so a replayed micro-batch is skipped and a restart loses nothing.
No watermark is used: a change lands in its own bucket however late it is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollbucket.plans.counted import CountedRows
from rollbucket.plans.direct import DirectDailyCounts
from rollbucket.plans.rollup import DEFAULT_FLUSH_THRESHOLD, Rollup
from rollbucket.sources import archive
from rollbucket.sources.arrivals import Arrivals
from rollbucket.sources.events import EVENT_SCHEMA, EventTable, nullable

CHANGE_FEED_SCHEMA = T.StructType([
    T.StructField("lsn", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("before", nullable(EVENT_SCHEMA)),
    T.StructField("after", nullable(EVENT_SCHEMA)),
])

ARCHIVE_LINES_SCHEMA = "file_name string, line_no bigint, line string"


@dataclass
class FlushPolicy:
    """Flush the finest level once ``threshold`` changes are pending, then cascade."""

    threshold: int = DEFAULT_FLUSH_THRESHOLD
    cascade: bool = True
    flushes: list = field(default_factory=list)

    def after_batch(self, rollup: Rollup, batch: str) -> None:
        finest = rollup.spec.levels[0].name
        pending = rollup.pending_changes(finest)
        if pending >= self.threshold:
            results = rollup.flush_all() if self.cascade else [rollup.flush(finest)]
            self.flushes.append((batch, pending, results))


def change_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a change feed folder of Parquet files as a stream with the feed's schema."""
    reader = spark.readStream.schema(CHANGE_FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def maintain(stream: DataFrame, rollups: list[Rollup], checkpoint: str, name: str,
             policy: FlushPolicy | None = None, available_now: bool = True,
             base: DataFrame | None = None) -> StreamingQuery:
    """Apply every micro-batch of a change stream to each rollup.

    ``name`` identifies the stream in the segment keys; use the same name and
    checkpoint to resume.  With ``available_now`` the query stops once every
    file present at start has been applied.

    By default the feed's before images say what a change retracts.  Given
    ``base``, the source when the rollups were created, what each rollup counted for a row is
    retracted instead.  ``base`` is read once, before the first micro-batch; from then on
    a narrow table of what was counted answers for it.
    """
    policy = policy or FlushPolicy()
    counted = {rollup.root: CountedRows(rollup) for rollup in rollups} if base is not None else {}
    for rows in counted.values():
        rows.fill(base)

    def apply_batch(batch: DataFrame, epoch: int) -> None:
        key = f"{name}-{epoch}"
        batch = batch.persist()
        try:
            for rollup in rollups:
                rollup.apply(batch, key=key, counted=counted.get(rollup.root))
                policy.after_batch(rollup, key)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def count_inserts(stream: DataFrame, counts: DirectDailyCounts, checkpoint: str, name: str) -> StreamingQuery:
    """Add each micro-batch's inserts to the stored daily counts at once, up to the files present at start."""
    return (stream.writeStream.foreachBatch(counts.add).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(availableNow=True).start())


def ingest_archive_stream(lines: DataFrame, table: EventTable, checkpoint: str, name: str,
                          start, end, available_now: bool = True) -> StreamingQuery:
    """Load archive lines as they arrive into the event table, file by file.

    ``lines`` is a stream of ``(file_name, line_no, line)``, in which a file may be
    spread over micro-batches.  Lines that came before are skipped, so a file seen again adds
    nothing, and a bad line removes its whole file, whenever it arrives.  A micro-batch looks up
    its own files only.
    """
    arrivals = Arrivals(table.store, f"{table.root}/arrivals")

    def load_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.where(archive.file_in_range(F.col("file_name"), start, end))
        parsed = archive.parsed_lines(batch).persist()
        try:
            bad = parsed.where("reason IS NOT NULL").select("file_name").distinct()
            out = bad.unionByName(arrivals.rejected(parsed))
            good = arrivals.new_lines(parsed.where("NOT skipped")).join(out, "file_name", "left_anti")
            table.append(archive.with_surrogate_ids(good.drop("skipped", "reason"), table.max_id()),
                         key=f"{name}-{epoch}")
            # Only after the append, so that a replay after a loss finds what it has to do.
            if not bad.isEmpty():
                table.remove(bad, key=f"{name}-{epoch}-rejected")
            arrivals.note(parsed, bad)
        finally:
            parsed.unpersist()

    writer = (lines.writeStream.foreachBatch(load_batch)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
