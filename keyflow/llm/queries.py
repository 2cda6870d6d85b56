"""The corpus operators applied to the standard tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (fingerprints, language, line_chunks, mixing, near_duplicates, neighbours, packing, phrases, repetition,
                         search, sharding, toxicity, warc)
from keyflow.session import materialize, run_dir

SHARDS = 8
TOXIC_FROM = 0.3


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_shards(spark: SparkSession, base_dir: str, maps: str | None = None) -> DataFrame:
    """Every document's shard, of near-equal bytes, and its place there.

    ``maps`` names the folder with the versions of the slot map. Give the same one
    again when the documents have grown, and few of them change their shard.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, base_dir, "documents").select(
        F.col("doc_id").alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    sizes = materialize(sharding.slot_sizes(docs))
    placed = sharding.assign_shards(docs, sharding.rebalance(sizes, SHARDS, maps or run_dir(spark, "slot-maps")), sizes)
    return placed.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four of five folds."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang", (fold("doc_id", 5) == 0).alias("held_out"))
    model = language.learn(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read(spark, base_dir, "documents").select("doc_id", "text"), tokenizer)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's position in a mix in which each source weighs the square root of its size."""
    return mixing.mix_sources(read(spark, base_dir, "documents").select("doc_id", "source"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled rows of three of four folds."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    labels = read(spark, base_dir, "labels").select("doc_id", "toxic").where(fold("doc_id", 4) != 2)
    index = toxicity.learn(docs, labels)
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def document_repetition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's repetition measures, and whether it passes the quality rules."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    scored = repetition.judge_repetition(repetition.score_repetition(docs))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"), "longest_repeat")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = read(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as it is read back from dictionary-compressed web archives."""
    files = warc.write_archives(read(spark, base_dir, "pages"), run_dir(spark, "archives"))
    return warc.read_archives(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's near-duplicate group: five-word shingles, similarity 0.75 or more."""
    return near_duplicates.near_duplicates(read(spark, base_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    return line_chunks.remove_repeated_passages(read(spark, base_dir, "documents").select("doc_id", "text"))


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's 64-bit fingerprint and the group of documents within 3 bits of one another."""
    return fingerprints.near_duplicates(read(spark, base_dir, "documents").select("doc_id", "text"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find items that leaked into the corpus."""
    folder = run_dir(spark, "index")
    search.write_index(read(spark, base_dir, "documents"), folder)
    return search.search(spark, folder, read(spark, base_dir, "benchmark"))


def language_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language's documents."""
    return phrases.collocations(read(spark, base_dir, "documents"))
