"""The pipeline, stage by stage, on a small table with odd rows added."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from rollbucket.llm.tables import saved


def test_each_stage_keeps_whole_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    item = spark.read.parquet(f"{tables}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    # Made up for the test: a null and an empty text, a copy, and a text that is mostly a benchmark item.
    prose = documents.where("lang = 'en'").orderBy(F.abs(F.length("text") - 2000), "doc_id").first()
    odd = [(-1, None), (-2, ""), (10 ** 6, prose.text), (-3, item + " and so on it went")]
    odd = spark.createDataFrame(odd, "doc_id long, text string")
    documents = documents.withColumn("found", F.lit("own")).unionByName(odd, allowMissingColumns=True)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, documents, tables), "stage")
        assert kept.columns == documents.columns
        assert kept.exceptAll(documents).count() == 0
        documents, left[name] = kept, {r.doc_id for r in kept.select("doc_id").collect()}
    assert not left["quality rules"] & {-1, -2}
    assert 10 ** 6 not in left["near duplicates"]
    assert -3 not in left["benchmark decontamination"]
    pieces = corpus_pipeline.STAGES[-1][1](spark, documents, tables).collect()
    lengths = {}
    for piece in pieces:
        lengths.setdefault(piece.doc_id, [piece.doc_tokens]).append(piece.length)
    assert set(lengths) == left["benchmark decontamination"] and len(lengths) > 50
    assert all(sum(of) == total for total, *of in lengths.values())
