"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept and returns a table
with the same columns; the source mix adds each document's ``position``, and the
last stage returns the packed pieces in sequences that follow it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import language, line_chunks, mixing, near_duplicates, packing
from keyflow.session import run_dir

#: A document whose language is less certain than this is rejected.
MIN_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or without a clear language; the others get the language found.

    Where no document names its language, there is nothing to learn from and all are kept.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs
    found = language.identify(docs, model)
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_CERTAINTY))
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take long passages out of all documents but the first that has them; drop documents left without words."""
    cleaned = line_chunks.remove_repeated_passages(docs)
    left = (F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that every stretch holds the sources in their target shares."""
    return mixing.mix_sources(docs).repartitionByRange("position").sortWithinPartitions("position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 1024 tokens, numbered in the order of the mix.

    A sequence is the ``ids`` of its pieces, little-endian 32-bit numbers, in the order of ``offset``.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), place="position", with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each one's result before the next reads it."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
