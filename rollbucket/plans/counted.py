"""What a rollup last counted of every source row.

With this narrow table a change can be told without reading the source again: what the
rollup counted for the row is taken back, and what the change leaves of it is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbucket.operators.deltas import finest_deltas
from rollbucket.plans.spec import quoted
from rollbucket.plans.store import replace_partitions
from rollbucket.sources.changes import accepted_changes, row_changes, signed_images

_SLOT = "_slot"


class CountedRows:
    """Keys, finest bucket and measures of each row by its id, in ``slots`` partitions by a hash of the id.

    A deleted row stays as one that counts nothing, so that a change which arrives after a
    later one to the same row is known to be out of date.  A batch rewrites the slots of the ids
    that it touches; choose ``slots`` so that one fits into a task.
    """

    def __init__(self, rollup, slots: int = 32):
        self.rollup, self.spec, self.slots = rollup, rollup.spec, slots
        self.path = f"{rollup.root}/rows"

    def fill(self, source: DataFrame) -> None:
        """Take in the rows that the rollup was created over, unless that was done before."""
        store = self.rollup.store
        if not store.exists(f"{self.path}.filled"):
            rows = source.withColumns({"_id": F.col("id"), "_lsn": F.lit(None).cast("bigint")})
            self._put(finest_deltas(self.spec, rows, sign=F.lit(1).cast("bigint"), check_nesting=False,
                                    carry=["_id", "_lsn"]))
            store.write_text(f"{self.path}.filled", "")

    def _put(self, rows: DataFrame) -> None:
        replace_partitions(rows.withColumn(_SLOT, self._slot()), self.path, _SLOT)

    def _slot(self):
        return F.pmod(F.xxhash64("_id"), F.lit(self.slots)).cast("int")

    def _left(self, changes: DataFrame) -> DataFrame:
        """What accepted changes leave of each row that they touch, narrowed before any shuffle."""
        rows = row_changes(changes, F.col("lsn").alias("_lsn")).withColumn(
            "_sign", F.when(F.col("_gone"), 0).otherwise(1).cast("bigint"))
        rows = finest_deltas(self.spec, rows.select("_id", "_lsn", "_sign", "_row.*"), carry=["_id", "_lsn"])
        return (rows.groupBy("_id").agg(F.max_by(F.struct(*quoted(rows.columns)), "_lsn").alias("_last"))
                .select("_last.*"))

    def _held(self, left: DataFrame) -> DataFrame:
        """The slots that ``left`` touches; the driver sees their numbers only."""
        slots = [r[0] for r in left.select(self._slot()).distinct().collect()]
        schema = T.StructType([*left.schema.fields, T.StructField(_SLOT, T.IntegerType())])
        return (self.rollup.spark.read.schema(schema).parquet(self.path)
                .where(F.col(_SLOT).isin(slots)).select(*quoted(left.columns)))

    @staticmethod
    def _newer(left: DataFrame, held: DataFrame) -> DataFrame:
        """Rows of ``left`` whose change comes after all that was counted for them."""
        known = held.groupBy("_id").agg(F.max("_lsn").alias("_known"))
        return left.join(known, "_id", "left").where("_known IS NULL OR _known < _lsn").select(*quoted(left.columns))

    def deltas(self, changes: DataFrame) -> DataFrame:
        """Signed deltas that bring the rollup from what it counted to what accepted ``changes`` leave.

        Every image of a change also counts as having been in its group, at sign 0.
        """
        left = self._left(changes)
        held = self._held(left)
        newer = self._newer(left, held)
        back = [(-F.col(q)).alias(f) for f, q in zip(self.spec.stored_fields(), quoted(self.spec.stored_fields()))]
        names = quoted([*self.spec.key_names, self.spec.bucket_name])
        old = held.join(newer.select("_id"), "_id", "left_semi").select(*names, *back)
        seen = finest_deltas(self.spec, signed_images(changes), sign=F.lit(0).cast("bigint"), check_nesting=False)
        # Rows of the changes come first: a union has the session of its first input, to
        # which a micro-batch reports its metrics.
        return newer.drop("_id", "_lsn").unionByName(old).unionByName(seen)

    def keep(self, feed: DataFrame) -> None:
        """Remember what the changes of ``feed`` left; doing so again changes nothing."""
        left = self._left(accepted_changes(feed))
        held = self._held(left)
        newer = self._newer(left, held)
        self._put(newer.unionByName(held.join(newer.select("_id"), "_id", "left_anti")))
