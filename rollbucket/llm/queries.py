"""Jobs over the tables of a folder: each runs one operator on all documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbucket.jobs.tables import table
from rollbucket.llm import decontamination, kneser_ney, language_id, maxent_lm, near_duplicates
from rollbucket.llm import filter_audit, mixing, packing, quality_rules, sharding, token_counts, toxicity
from rollbucket.llm.tables import fold


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pieces of documents in training sequences, with a checksum for the token ids."""
    pieces = packing.packed(documents, tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_pieces(table(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are fit for training, with the counts that the rules look at."""
    judged = quality_rules.with_quality(table(spark, tables, "documents").select("doc_id", "text"),
                                        table(spark, tables, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "p_good")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How many words and tokens each document has."""
    return token_counts.with_token_counts(table(spark, tables, "documents").select("doc_id", "text"),
                                          tokenizer_file("piece_bpe_32k.model")).drop("text")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = decontamination.with_item_passages(table(spark, tables, "documents").select("doc_id", "text"),
                                               table(spark, tables, "benchmark"))
    items = F.col("found.items")
    return found.select("doc_id", "found.n_words", decontamination.hit_words().alias("n_hit"),
                        F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """The log-probability of each document under a language model; a seventh is held out."""
    documents = table(spark, tables, "documents").select(
        "doc_id", "text", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)).alias("held_out"))
    return maxent_lm.with_scores(documents, ~F.col("held_out"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic; labels of a fifth of the documents are held out."""
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    scored = toxicity.with_toxicity(table(spark, tables, "documents").select("doc_id", "text"),
                                    table(spark, tables, "labels"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    groups = near_duplicates.near_duplicate_groups(
        table(spark, tables, "documents").select("doc_id", "text"), keep_text=False)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def trusted_perplexity(spark: SparkSession, tables: str) -> DataFrame:
    """How far each document is from trusted text, and whether its language allows that."""
    documents = table(spark, tables, "documents").select("doc_id", "lang", "text")
    return kneser_ney.with_perplexity(documents, table(spark, tables, "labels"),
                                      tokenizer_file("word_bpe_49k.json"))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out."""
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = language_id.with_language(table(spark, tables, "documents").select("doc_id", "lang", "text"),
                                      learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A uniform shuffle of all documents, whole texts included, into 40 shards of equal row counts."""
    dealt = sharding.shuffled_shards(table(spark, tables, "documents").select("doc_id", "text"), 40)
    text = F.coalesce("text", F.lit(""))
    return dealt.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each language, step by step, in all 120 orders."""
    labels = table(spark, tables, "labels").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    failures = filter_audit.text_failures(table(spark, tables, "documents"),
                                          kept={"part": F.coalesce("lang", F.lit(""))})
    filters, losses = list("ABCDE"), ["good_lost", "toxic_lost"]
    removals = filter_audit.coalition_removals(
        failures.join(labels, F.col("doc_id") == F.col("_id"), "left"), filters, "part", losses)
    return filter_audit.filter_orders(removals, filters, losses)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes, counted where they arrive."""
    documents = table(spark, tables, "documents").select("doc_id", "source", "text")
    sizes = mixing.document_sizes(documents)
    plan = mixing.mix_plan(sizes)
    taken = (mixing.mixed(documents, plan).select("doc_id", mixing.word_count(F.col("text")).alias("taken"))
             .groupBy("doc_id").agg(F.sum("taken").alias("taken")))
    sources = plan.select(F.col("source").alias("_source"), "source_size", "target")
    return (sizes.join(sources, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
