"""Named corpus queries: each takes (spark, table folder) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import (benchmark_leaks, bpe, filter_audit, markov_model, near_duplicates, quality_classifier,
                           quality_rules, repeats, secret_spans, toxicity)
from claimwise.llm.columns import fold, read_documents


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, basic failures and the keep verdict of every document."""
    judged = quality_rules.judge_documents(read_documents(spark, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def document_token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    vocabulary = vocabulary or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    encoded = bpe.encode(docs, vocabulary).select("doc_id", "ids")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a hidden Markov model, trained on six of seven folds, finds every document."""
    docs = read_documents(spark, folder).select("doc_id", "text", (fold("doc_id", 7) != 2).alias("training"))
    return markov_model.score_texts(docs).withColumn("held_out", fold("doc_id", 7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; labels of one fold in four are never seen."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").filter(fold("doc_id", 4) != 2)
    scores = quality_classifier.score_quality(read_documents(spark, folder), labels)
    return scores.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in five are never seen."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").filter(fold("doc_id", 5) != 0)
    scores = toxicity.score_toxicity(read_documents(spark, folder), labels)
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, on four-word shingles."""
    groups = near_duplicates.group_near_duplicates(read_documents(spark, folder), size=4, threshold=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return repeats.remove_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id", F.col("n_units").alias("n_bytes"), _removed().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    return repeats.remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", F.col("n_units").alias("n_words"), _removed().alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))


def _removed() -> Column:
    return F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def benchmark_leaks_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return benchmark_leaks.find_leaks(read_documents(spark, folder), benchmark)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from every source, at each step of each order."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return filter_audit.audit_filters(read_documents(spark, folder), labels)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts of the well-known forms, their digest, and all spans as text."""
    found = secret_spans.find_secrets(read_documents(spark, folder))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != secret_spans.MODEL)
    return found.select("doc_id", *[counted(kind) for kind in secret_spans.PATTERNS],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
