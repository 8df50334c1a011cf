"""Weighted rendezvous hashing of records to shards, and gapless slots within each shard.

Every record scores every shard with a hash of its key and the shard's number, and goes to
the highest score. A shard added at the end only takes the records that it wins; no record
moves between the old shards. Weights scale the share of each shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.staging import stored


def _score(key: Column, shard: Column, weight: Column) -> Column:
    """weight / -ln(u) for a uniform u in (0, 1) drawn from the key and the shard."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return weight / -F.ln(uniform)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins ``key`` among ``len(weights)`` shards.

    Equal keys share a shard; a NULL key is a key like any other. Equal scores go to the
    shard with the larger number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive numbers, one for each shard")
    every = F.array(*[F.lit(float(w)) for w in weights])
    scores = F.transform(every, lambda w, i: F.struct(_score(key, i, w).alias("score"),
                                                      i.alias("shard")))
    return F.array_max(scores)["shard"].cast("int")


def assign_shards(records: DataFrame, key: str, weights: Sequence[float],
                  next_weight: float = 1.0) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard of ``next_weight``) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps. No shard is gathered for it:
    rows are numbered within the part of the shard that one task of the first pass wrote,
    and each part starts after the rows of the parts before it. An even spread therefore
    does not depend on the keys. Repeated rows each get a slot; an empty table gives an
    empty result. The records are written once to the shared checkpoint folder, so keep
    large columns out of ``records`` and join them afterwards by key.
    """
    placed = records.withColumns({
        "shard": rendezvous_shard(F.col(key), weights),
        "grown_shard": rendezvous_shard(F.col(key), [*weights, next_weight]),
        "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    placed = stored(placed, "shards")
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .drop("_rows"))
    within = Window.partitionBy("shard", "_part").orderBy("_row")
    return (placed.withColumn("_rank", F.row_number().over(within))
            .join(starts, ["shard", "_part"])
            .withColumn("slot", F.col("_start") + F.col("_rank") - 1)
            .select(*records.columns, "shard", "slot", "grown_shard"))


def write_shards(records: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write whole records as Parquet under ``path``, one ``shard=`` folder for each shard.

    Rows are spread over several files of a shard, so a large shard is no single task.
    """
    (records.withColumn("shard", rendezvous_shard(F.col(key), weights))
     .write.partitionBy("shard").parquet(path))


def document_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Place documents by ``doc_id`` into equally weighted shards.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law, shard, slot and
    grown_shard. A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    records = documents.select(
        "doc_id", (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(records, "doc_id", [1.0] * shards)
