"""Run the text operators on a folder of tables: one ``(spark, source_dir)`` function each.

Tokenizer files come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.llm import (bpe, exact_dedup, filter_audit, jaccard_join, language_model, mixing, packing,
                          quality, secret_scan, sharding, substring_dedup, whitening)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file, which every executor must be able to read."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.copy_groups(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and the keep-or-reject verdict for every document."""
    return quality.quality_report(_table(spark, source_dir, "documents"),
                                  _table(spark, source_dir, "labels"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the component of near copies that it belongs to."""
    return jaccard_join.near_duplicates(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier document, and a digest of the rest."""
    return (substring_dedup.remove_repeated_passages(_table(spark, source_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document among 40 shards."""
    return sharding.document_shards(_table(spark, source_dir, "documents"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode_documents(_table(spark, source_dir, "documents"), path)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return bpe.decode_documents(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies among the packed training sequences."""
    return packing.piece_digests(packing.pack_documents(
        _table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under single-word counts and under the neural model."""
    return language_model.score_documents(_table(spark, source_dir, "documents"))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every secret-like string of every document, with the forest's verdict."""
    return secret_scan.find_secrets(_table(spark, source_dir, "documents"), secret_scan.train_forest())


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whiten(_table(spark, source_dir, "embeddings"))


def mixed_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, beside its source's target."""
    return mixing.mixed_amounts(_table(spark, source_dir, "documents"))


def filter_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove in every order, for each language."""
    return filter_audit.audit_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
