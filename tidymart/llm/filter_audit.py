"""Filter interaction audit: what each text filter removes alone, and in every order of filters.

Filters overlap, so how much one removes depends on those before it. Each document gets one bit
for each filter that it fails; the counts of the bit combinations then answer every order
without another pass over the texts.

Copies are found by an existential self-join: a document fails if another one has the same hash,
exactly the same text and a smaller doc_id.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.common import text_bytes, text_slices

FILTERS = "ABCDE"
LEAST_WORDS = 100
DISTINCT_PERCENT = 80
CAPITALS_PERCENT = 10
CODE_SIGNS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))
COPIES_TOGETHER = 1 << 12


def failed_rules(text: bytes) -> int:
    """Bits of the filters A to D that a text fails: short, repetitive, loud, code-like."""
    words = text.split()
    characters = len(text) if text.isascii() else len(text.decode())
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > CAPITALS_PERCENT * characters) << 2
            | (CODE_SIGNS.search(text) is not None) << 3)


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        failed = pa.array([failed_rules(text) for text in text_bytes(batch)], pa.int32())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "hash", "part")), failed],
                                         ["doc_id", "hash", "part", "failed"])


def later_copies(texts: DataFrame) -> DataFrame:
    """Of ``texts`` (doc_id, hash, text), the doc_id and hash of rows whose text a smaller doc_id has.

    Only texts whose hash occurs under several ids are moved. The side that is searched has one row
    for each text, with its smallest id; a text with very many copies is searched in several places.
    """
    shared = (texts.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                        F.count("*").alias("copies"))
              .filter("first < last").select("hash", (F.col("copies") / COPIES_TOGETHER).cast("int").alias("more")))
    texts = texts.join(shared, "hash")
    place = F.pmod(F.xxhash64("doc_id"), F.col("more") + 1)
    first = (texts.groupBy("hash", "text", "more").agg(F.min("doc_id").alias("first_id"))
             .select("hash", "text", "first_id", F.explode(F.sequence(F.lit(0), "more")).alias("place")))
    own, other = texts.withColumn("place", place).alias("own"), first.alias("other")
    same = [F.col(f"own.{c}") == F.col(f"other.{c}") for c in ("hash", "place", "text")]
    return (own.join(other, [*same, F.col("other.first_id") < F.col("own.doc_id")], "left_semi")
            .select("doc_id", "hash"))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents for each part, combination of failed filters, and label.

    ``failed`` has bit i for filter i; ``good`` and ``toxic`` are 0 or 1.
    """
    # Rows are told apart by id and text, so a repeated doc_id does no harm.
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce("lang", F.lit("")).alias("part"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    judged = texts.mapInArrow(_judge, "doc_id long, hash long, part string, failed int") \
        .withColumn("rows", F.lit(1))
    copies = later_copies(texts.select("doc_id", "hash", "text")).select(
        "doc_id", "hash", F.lit(None).cast("string").alias("part"), F.lit(1 << 4).alias("failed"), F.lit(0).alias("rows"))
    marked = judged.union(copies)
    by_part = F.map_from_entries(F.collect_list(F.when(F.col("rows") > 0, F.struct("part", "rows"))))
    # A row that occurs under several parts keeps its count in each.
    bits = (marked.groupBy("doc_id", "hash", "part").agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
            .groupBy("doc_id", "hash").agg(F.bit_or("failed").alias("failed"), by_part.alias("parts")))
    known = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(to)
                                           for c, to in (("quality", "good"), ("toxic", "toxic"))))
    return (bits.join(known, "doc_id", "left")
            .select("failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"),
                    F.explode("parts").alias("part", "rows"))
            .groupBy("part", "failed", "good", "toxic").agg(F.sum("rows").alias("documents")))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (language), order of the five filters, and step in that order.

    Counts of documents: kept after the step, removed by it, redundant (fails the filter but is gone
    already), unique_fails (fails no other filter), good_lost and toxic_lost (removed here, with such
    a label), and shapley (removed by the filter, summed over all orders).

    NULL texts count as empty and fail filter A. NULL languages form the part named by an empty
    string. Repeated rows count each time; of equal texts those with the smallest doc_id pass filter
    E, and so does a row without a doc_id. An empty table gives no rows. Other columns are ignored.
    """
    steps = F.array(*[F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"),
                               F.lit(1 << FILTERS.index(name)).alias("own"),
                               F.lit(sum(1 << FILTERS.index(c) for c in order[:i])).alias("earlier"))
                      for order in permutations(FILTERS) for i, name in enumerate(order)])
    every = failure_counts(documents, labels).select("*", F.explode(steps).alias("at")).select("*", "at.*")
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) > 0
    removed = fails & ~gone
    count = lambda which: F.sum(F.when(which, F.col("documents")).otherwise(0))
    found = every.groupBy("part", "filter_order", "step", "own").agg(
        count(~fails & ~gone).alias("kept"), count(removed).alias("removed"), count(fails & gone).alias("redundant"),
        count(F.col("failed") == F.col("own")).alias("unique_fails"),
        count(removed & (F.col("good") == 1)).alias("good_lost"),
        count(removed & (F.col("toxic") == 1)).alias("toxic_lost"))
    orders = found.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return found.join(orders, ["part", "own"]).drop("own")
