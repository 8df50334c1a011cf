"""Prepare a corpus for training: quality rules, de-duplication, secrets, packing.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. :func:`run` writes what a
stage returns as Parquet on the shared checkpoint storage and hands it to the next one.

Every stage takes an empty table and gives one back. Documents are told apart by id and text, so a
repeated doc_id loses nothing, and a row without a doc_id is a document like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidymart.llm import exact_dedup, jaccard_join, packing, quality, secret_scan
from tidymart.llm.reports import tokenizer_file
from tidymart.staging import stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; texts without words, NULL included, fail."""
    return quality.good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text; a NULL text counts as empty and comes back as an empty text."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; those without words or doc_id all stay."""
    return jaccard_join.without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask secrets inside the texts; every document stays, and NULL texts stay NULL."""
    return secret_scan.mask_secrets(docs, secret_scan.train_forest())


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; a NULL text counts as empty."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one makes."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, source_dir)
