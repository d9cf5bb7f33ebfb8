"""Daily counts without a queue: each batch of inserted rows is added to the stored counts at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbucket.functions.numbers import has_number, number_bits, number_range
from rollbucket.plans.store import Store, replace_partitions

_COUNTS = "created_date date, value bigint, _batch bigint, _month string"
_SEEN = "range bigint, bits binary, _batch bigint"


class DirectDailyCounts:
    """A table ``(created_date, value)`` with one row a date, partitioned by month.

    Only inserts count; updates and deletes are ignored.  Every month says which batch it was last
    changed by, so a batch that was lost half-way is completed when it comes again.
    """

    def __init__(self, store: Store, name: str = "direct-daily-counts"):
        self.store, self.path, self.seen = store, store.path(name, "counts"), store.path(name, "seen")

    def create(self, events: DataFrame) -> None:
        """Count the rows that exist already."""
        self.store.mkdirs(self.path)
        self.store.mkdirs(self.seen)
        self._put(events.groupBy(F.col("created_at").cast("date").alias("created_date"))
                  .agg(F.count("*").alias("value")), -1)

    def _put(self, counts: DataFrame, batch: int) -> None:
        month = F.date_format(F.col("created_date"), "'m'yyyy-MM")
        replace_partitions(counts.select("created_date", "value", F.lit(batch).cast("bigint").alias("_batch"),
                                         month.alias("_month")), self.path, "_month")

    def _table(self) -> DataFrame:
        return self.store.spark.read.schema(_COUNTS).parquet(self.path)

    def read(self) -> DataFrame:
        """The counts as they are after the latest batch."""
        return self._table().select("created_date", "value")

    def add(self, feed: DataFrame, batch: int) -> None:
        """Add the inserts of batch number ``batch``; numbers grow from 0.  A change counts once, by its ``lsn``."""
        seen = (self.store.spark.read.schema(_SEEN).parquet(self.seen).where(F.col("_batch") < batch)
                .groupBy("range").agg(F.bitmap_or_agg("bits").alias("_bits")))
        new = (feed.where("op = 'INSERT' AND after IS NOT NULL")
               .select("lsn", F.col("after.created_at").cast("date").alias("created_date")).dropDuplicates(["lsn"])
               .join(seen, number_range("lsn") == F.col("range"), "left").where(~has_number("_bits", "lsn")))
        days = new.groupBy("created_date").agg(F.count("*").alias("value")).persist()
        months = [r[0] for r in days.select(F.date_format("created_date", "'m'yyyy-MM")).distinct().collect()]
        stored = self._table().where(F.col("_month").isin(months))
        done = [r[0] for r in stored.where(F.col("_batch") >= batch).select("_month").distinct().collect()]
        todo = [m for m in months if m not in done]
        if todo:
            both = (days.where(F.date_format("created_date", "'m'yyyy-MM").isin(todo))
                    .unionByName(stored.where(F.col("_month").isin(todo)).select("created_date", "value")))
            self._put(both.groupBy("created_date").agg(F.sum("value").alias("value")), batch)
        days.unpersist()
        (feed.groupBy(number_range("lsn").alias("range")).agg(number_bits("lsn").alias("bits"))
         .withColumn("_batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(self.seen))
