"""Tables a job writes once and reads again, in the folder all executors share."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbucket.plans.store import shared_root


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The result has no lineage: work that led to it is never repeated, also when an
    executor is lost, and values drawn at random stay as they were drawn.
    """
    spark = frame.sparkSession
    path = f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def least_common(counts: DataFrame, most: int) -> int:
    """The least count ``n`` that at most ``most`` rows of ``counts`` reach."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n")).limit(most).collect()
    least, reached = (sizes[0]["n"] + 1 if sizes else 1), 0
    for size in sizes:
        reached += size["rows"]
        if reached > most:
            break
        least = size["n"]
    return least


def fold(column: str, folds: int):
    """The remainder that holds rows out: CRC-32 of the value as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, bound: int,
                   text: str = "text", doc_id: str = "doc_id",
                   learn_from: Column | None = None) -> pa.Table:
    """Texts and labels of at most ``bound`` labelled documents, to fit a classifier on.

    ``labels`` has ``doc_id`` and ``label``; documents are chosen evenly by a hash of their
    id, among those for which ``learn_from`` (over ``doc_id``) holds.  Repeated ids count
    once, with their largest label and text; null ids, labels and texts are left out.
    """
    known = labels.select(F.col("doc_id"), F.col(label).alias("label")).dropna()
    if learn_from is not None:
        known = known.filter(learn_from)
    few = (known.groupBy("doc_id").agg(F.max("label").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound))
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).dropna()
    # At most ``bound`` ids and labels are broadcast.
    return (rows.join(F.broadcast(few), "doc_id").groupBy("doc_id")
            .agg(F.max("text").alias("text"), F.max("label").alias("label"))
            .select("text", "label").toArrow())
