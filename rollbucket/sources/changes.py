"""The change feed: ``(lsn, batch_id, committed_at, op, before, after)``.

``before`` and ``after`` are images of a source row.  A change may be delivered
more than once (same ``lsn``, same row); it counts once.  Only ``INSERT`` with
``after``, ``UPDATE`` with both images and ``DELETE`` with ``before`` can be
applied.  Anything else, such as a ``TRUNCATE`` that carries no row images, is
refused and quarantined, and the other changes of its batch still apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_OPS = ("INSERT", "UPDATE", "DELETE")


def _image_ok(op: Column, before: Column, after: Column) -> Column:
    return (
        ((op == "INSERT") & after.isNotNull())
        | ((op == "UPDATE") & before.isNotNull() & after.isNotNull())
        | ((op == "DELETE") & before.isNotNull())
    )


def refusal_reason(op: Column, before: Column, after: Column) -> Column:
    """``op`` for an unknown operation, ``image`` for a missing image, else NULL."""
    return (F.when(~op.isin(*CHANGE_OPS) | op.isNull(), F.lit("op"))
            .when(~_image_ok(op, before, after), F.lit("image")))


def validate_changes(feed: DataFrame) -> DataFrame:
    """One row per distinct ``lsn``: its batch, op, number of copies, and verdict.

    Copies of one ``lsn`` are identical rows, so any copy stands for all of them;
    the aggregation combines copies map-side before the shuffle.
    """
    per_lsn = feed.groupBy("lsn").agg(
        F.any_value("batch_id").alias("batch_id"),
        F.any_value("op").alias("op"),
        F.count(F.lit(1)).alias("copies"),
        F.any_value(F.col("before").isNull()).alias("_no_before"),
        F.any_value(F.col("after").isNull()).alias("_no_after"),
    )
    reason = (F.when(~F.col("op").isin(*CHANGE_OPS) | F.col("op").isNull(), F.lit("op"))
              .when(((F.col("op") == "INSERT") & F.col("_no_after"))
                    | ((F.col("op") == "UPDATE") & (F.col("_no_before") | F.col("_no_after")))
                    | ((F.col("op") == "DELETE") & F.col("_no_before")), F.lit("image")))
    return per_lsn.select(
        "lsn", "batch_id", "op", "copies",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Collapse redeliveries: one row per ``lsn``."""
    return feed.dropDuplicates(["lsn"])


def accepted_changes(feed: DataFrame) -> DataFrame:
    """Distinct changes that may be applied."""
    return distinct_changes(feed).where(
        refusal_reason(F.col("op"), F.col("before"), F.col("after")).isNull())


def refused_changes(feed: DataFrame) -> DataFrame:
    """Distinct changes that must not be applied, with the reason."""
    return distinct_changes(
        feed.withColumn("reason", refusal_reason(F.col("op"), F.col("before"), F.col("after")))
        .where(F.col("reason").isNotNull()))


def truncations(feed: DataFrame) -> DataFrame:
    """Distinct changes whose op is none of INSERT, UPDATE, DELETE (such as TRUNCATE)."""
    return (feed.where(~F.col("op").isin(*CHANGE_OPS))
            .dropDuplicates(["lsn"])
            .select("lsn", "batch_id", "op"))


def signed_images(changes: DataFrame, *carry: str) -> DataFrame:
    """Each applicable change as its signed row images.

    INSERT gives ``after`` with sign +1, DELETE gives ``before`` with sign -1,
    UPDATE gives both, even when they fall in the same group, so an unchanged row
    nets to zero.  Output: ``lsn, batch_id``, columns named by ``carry``, ``side, _sign`` and
    the image's columns.
    One scan; the array is exploded per change, not joined.
    """
    op = F.col("op")
    sides = F.array(
        F.struct(F.lit("before").alias("side"), F.lit(-1).cast("bigint").alias("_sign"),
                 F.when(op.isin("UPDATE", "DELETE"), F.col("before")).alias("img")),
        F.struct(F.lit("after").alias("side"), F.lit(1).cast("bigint").alias("_sign"),
                 F.when(op.isin("INSERT", "UPDATE"), F.col("after")).alias("img")),
    )
    exploded = changes.select("lsn", "batch_id", *carry, F.explode(sides).alias("_d"))
    return exploded.where(F.col("_d.img").isNotNull()).select(
        "lsn", "batch_id", *carry, F.col("_d.side").alias("side"), F.col("_d._sign").alias("_sign"),
        "_d.img.*")


def row_changes(changes: DataFrame, *carry: Column | str) -> DataFrame:
    """What each accepted change makes of each row it names: ``_id``, ``_gone`` and ``_row``.

    An update may change a row's id; then the row of the old id is gone, as after a
    deletion, and ``_row`` is its last image.  Columns given by ``carry`` are kept.
    """
    op, old, new = F.col("op"), F.col("before"), F.col("after")
    gone = F.struct(old["id"].alias("_id"), F.lit(True).alias("_gone"), old.alias("_row"))
    there = F.struct(new["id"].alias("_id"), F.lit(False).alias("_gone"), new.alias("_row"))
    rows = (F.when(op == "DELETE", F.array(gone))
            .when((op == "UPDATE") & ~old["id"].eqNullSafe(new["id"]), F.array(gone, there))
            .otherwise(F.array(there)))
    return changes.select(*carry, F.inline(rows))


def last_changes(changes: DataFrame) -> DataFrame:
    """Per row id, what the accepted change with the highest ``lsn`` left: ``_id`` and ``_last``."""
    return (row_changes(changes, "lsn", "batch_id").groupBy("_id")
            .agg(F.max_by(F.struct("_gone", "_row", "lsn", "batch_id"), F.col("lsn")).alias("_last")))


def final_rows(table: DataFrame, feed: DataFrame) -> DataFrame:
    """The table with every accepted change applied in ``lsn`` order.

    Per row id only the change with the highest ``lsn`` matters: what it left of the row,
    if anything.  The last change per id is a partial aggregate; untouched rows are kept
    by an anti join on id.
    """
    last = last_changes(accepted_changes(feed))
    kept = table.join(last.select(F.col("_id").alias("id")), "id", "left_anti")
    changed = last.where(~F.col("_last._gone")).select("_last._row.*")
    return kept.unionByName(changed.select(*table.columns))
