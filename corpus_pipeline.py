"""Turn a table of documents into packed training sequences, in five stages.

Every stage takes (spark, documents, tables), where ``tables`` is the folder that holds
``labels`` and ``benchmark``, and works on all that the stage before it kept.  All but the
last return the columns of ``documents``.

Null and empty texts count alike; the first stage drops them, as they have too few words.
Repeated rows are judged one by one up to the third stage, which keeps one of each group of
like texts.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbucket.jobs.tables import table
from rollbucket.llm.decontamination import contaminated, with_item_passages
from rollbucket.llm.near_duplicates import near_duplicate_groups
from rollbucket.llm.quality_rules import with_quality
from rollbucket.llm.queries import packed_pieces
from rollbucket.llm.tables import saved
from rollbucket.llm.toxicity import with_toxicity

# Documents travel as one column, so that no name of theirs can clash with an operator's.
TEXT, DOC_ID = "document.text", "document.doc_id"


def _whole(documents: DataFrame) -> DataFrame:
    return documents.select(F.struct("*").alias("document"))


def good_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    labels = table(spark, tables, "labels")
    return with_quality(_whole(documents), labels, TEXT, DOC_ID).filter("kept").select("document.*")


def civil_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    labels = table(spark, tables, "labels")
    return with_toxicity(_whole(documents), labels, TEXT, DOC_ID).filter("toxicity < 0.5").select("document.*")


def distinct_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates."""
    return near_duplicate_groups(_whole(documents), TEXT, DOC_ID).filter("first_of_group").select("document.*")


def untested_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = with_item_passages(_whole(documents), table(spark, tables, "benchmark"), text=TEXT)
    return found.filter(~contaminated()).select("document.*")


def packed_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packed_pieces(documents)


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", untested_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    documents = table(spark, tables, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, tables), name.replace(" ", "-"))
    return documents
