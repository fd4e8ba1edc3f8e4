"""The operators applied to the tables of a data folder: documents, benchmark, labels and pages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, run_dir
from . import byte_repeats, context_trees, leaks, licenses, ordinal, packing, quality_rules, similar_sets, substrings, token_counts, warc, word_counts


def _words_digest(text: str) -> Column:
    """SHA-256 of a text's words joined by one space."""
    single = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.trim(single).cast("binary"), 256)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that stay in each document once 13-word windows of earlier documents are removed, as a digest."""
    kept = substrings.count_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _words_digest("text").alias("kept_sha256"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each document stand in ten-word windows of benchmark items, and in which items."""
    found = leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256")
    size = F.size("items").cast("long").alias("n_items")
    return found.select("doc_id", "n_words", "n_hit", size, digest, (F.col("n_hit") > 0).alias("contaminated"), "longest")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's surface counts and the verdict of the voting quality rules."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the first document of its group of near copies."""
    return similar_sets.similar_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer)


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents under context trees and word counts learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    learned = docs.where("not held_out").select("text")
    chances = context_trees.learn(docs)
    model = context_trees.hold(chances)
    if model is None:
        return word_counts.score(context_trees.rate(docs, chances), learned)
    return word_counts.score(docs, learned, lambda text: model.value.log10(text))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 poor, 1 toxic but well written, 2 good. Those whose labels don't tell are left out."""
    known = labels.where("quality = 0 or quality = 1 and toxic is not null")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    return known.select("doc_id", grade.alias("grade"))


def graded_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, learned from the labelled ones."""
    return ordinal.grade(read_table(spark, data_dir, "documents"), ratings(read_table(spark, data_dir, "labels")), 3)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document mentions."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives and read back, equal payloads stored once."""
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that stay in each document once 50-byte strings of earlier documents are removed, as a digest."""
    kept = byte_repeats.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of each document in byte-level BPE tokens, and whether it exceeds a context of 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
