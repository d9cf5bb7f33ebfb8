"""Which lines of which archive files a stream has delivered.

A file may come in pieces, in any order and more than once.  Its line numbers are kept as
bits, one row for 32,768 lines, in a partition for each day of files, so a micro-batch
looks up the few files that it has lines of, not all lines ever loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbucket.functions.numbers import has_number, number_bits, number_range
from rollbucket.plans.store import Store

_SCHEMA = "file_name string, range bigint, bits binary, rejected boolean, _day string"


class Arrivals:
    """Lines seen and files rejected, for one event table."""

    def __init__(self, store: Store, path: str):
        self.store, self.path = store, path
        store.mkdirs(path)

    @staticmethod
    def _day():
        """The day in a file's name, by which its lines are looked up."""
        return F.coalesce(F.nullif(F.regexp_extract("file_name", r"^(\d{4}-\d{2}-\d{2})-", 1), F.lit("")), F.lit("none"))

    def _known(self, lines: DataFrame) -> DataFrame:
        days = [r[0] for r in lines.select(self._day()).distinct().collect()]
        return self.store.spark.read.schema(_SCHEMA).parquet(self.path).where(F.col("_day").isin(days))

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Names of the files rejected so far, among those of the same days as ``lines``."""
        return self._known(lines).where("rejected").select("file_name").distinct()

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """The lines not seen before; lines repeated within ``lines`` all stay."""
        seen = (self._known(lines).where("bits IS NOT NULL").groupBy("file_name", "range")
                .agg(F.bitmap_or_agg("bits").alias("_bits")))
        return (lines.withColumn("range", number_range("line_no")).join(seen, ["file_name", "range"], "left")
                .where(~has_number("_bits", "line_no")).select(*lines.columns))

    def note(self, lines: DataFrame, rejected: DataFrame) -> None:
        """Remember ``lines`` and the ``rejected`` files; doing so again changes nothing."""
        seen = (lines.groupBy("file_name", number_range("line_no").alias("range")).agg(number_bits("line_no").alias("bits"))
                .withColumn("rejected", F.lit(False)))
        bad = rejected.select("file_name").distinct().withColumn("rejected", F.lit(True))
        (seen.unionByName(bad, allowMissingColumns=True).withColumn("_day", self._day())
         .hint("rebalance", "_day").write.mode("append").partitionBy("_day").parquet(self.path))
