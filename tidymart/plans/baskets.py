"""Products that the same customers buy, and what to recommend because of it."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.staging import stored

TOGETHER = 128
# Similarities in the memory of one task.
HELD = 4_000_000
BEST = "user_uuid string, best array<struct<minus: bigint, product_code: string>>"


def products_bought_together(orders: DataFrame, together: int = TOGETHER) -> DataFrame:
    """One row for each pair of products that a customer has bought both of, with its lift.

    ``lift`` compares the customers of both with what chance would give; 1 means no connection.
    Repeated purchases count once, rows without a customer or product not at all.

    Products of a customer are dealt into blocks of about ``together``, and each pair of blocks is
    joined on its own. So the pairs of one customer who has bought very much spread over many tasks.
    """
    bought = stored(orders.select("user_uuid", "product_code").dropna().distinct(), "bought")
    customers = bought.select("user_uuid").distinct().count()
    blocks = bought.groupBy("user_uuid").agg(F.ceil(F.count("*") / together).cast("int").alias("blocks"))
    own = bought.join(blocks, "user_uuid").withColumn("block", F.pmod(F.hash("product_code"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = own.select("user_uuid", F.col("product_code").alias("product_a"), F.col("block").alias("a"), every.alias("b"))
    second = own.select("user_uuid", F.col("product_code").alias("product_b"), every.alias("a"), F.col("block").alias("b"))
    pairs = (first.join(second, ["user_uuid", "a", "b"]).filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both")))
    buyers = bought.groupBy("product_code").agg(F.count("*").alias("customers"))
    lift = F.col("customers_both").cast("double") * customers / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return (pairs.join(buyers.toDF("product_a", "customers_a"), "product_a")
            .join(buyers.toDF("product_b", "customers_b"), "product_b")
            .select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift")))


def recommend_products(orders: DataFrame, products: DataFrame, k: int = 10, held: int = HELD) -> DataFrame:
    """Up to ``k`` available products for each customer that they have not bought, best first.

    Two products are similar if many of their customers bought both (cosine similarity). A product
    scores the sum of its similarities to all that the customer bought; equal scores go by code.

    Customers and recommended products are dealt into groups, and each task scores one group of
    products for one group of customers. It holds about ``held`` similarities, reads the customers
    one after the other and passes on the best ``k`` products of each, not every score.
    """
    spark = orders.sparkSession
    similarity = F.col("customers_both") / F.sqrt(F.col("customers_a").cast("double") * F.col("customers_b"))
    pairs = stored(products_bought_together(orders).select(
        "product_a", "product_b", (similarity.cast("decimal(20,9)") * 10**9).cast("long").alias("similarity")), "similar-products")
    tasks = spark.sparkContext.defaultParallelism
    across = max(math.isqrt(tasks), math.ceil(2 * pairs.count() / held))
    down = math.ceil(tasks / across)

    available = products.filter("still_available").select("product_code").distinct()
    both_ways = F.inline(F.array(F.struct(F.col("product_a").alias("name"), F.col("product_b").alias("product_code"), "similarity"),
                                 F.struct(F.col("product_b").alias("name"), F.col("product_a").alias("product_code"), "similarity")))
    similar = (pairs.select(both_ways).join(available, "product_code", "left_semi")
               .groupBy(F.pmod(F.hash("product_code"), F.lit(across)).alias("across"), "name")
               .agg(F.collect_list(F.struct("product_code", "similarity")).alias("similar"))
               .select("across", F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("down"), "name",
                       F.col("similar.product_code").alias("codes"), F.col("similar.similarity").alias("similarity")))
    baskets = (orders.select("user_uuid", "product_code").dropna()
               .groupBy(F.col("user_uuid").alias("name")).agg(F.collect_set("product_code").alias("codes"))
               .select(F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("across"),
                       F.pmod(F.hash("name"), F.lit(down)).alias("down"), "name", "codes",
                       F.lit(None).cast("array<bigint>").alias("similarity")))
    best = (similar.union(baskets).withColumn("cell", (F.col("down") * across + F.col("across")).cast("int"))
            .select("cell", "name", "codes", "similarity").repartitionById(across * down, "cell")
            .sortWithinPartitions("cell", F.col("similarity").isNull())
            .mapInArrow(lambda batches: _best_of_cells(batches, k), BEST))
    return (best.groupBy("user_uuid").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
            .select("user_uuid", F.posexplode("best").alias("position", "p"))
            .select("user_uuid", (F.col("position") + 1).alias("position"), "p.product_code",
                    (-F.col("p.minus").cast("decimal(20,0)") * F.lit(Decimal("1e-9"))).cast("decimal(20,9)").alias("score")))


def _best_of_cells(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Each cell's rows are its similarities, then its baskets, which have no ``similarity``."""
    cell, held, similar = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        cells, baskets = (c.to_numpy(zero_copy_only=False) for c in (batch["cell"], batch["similarity"].is_null()))
        cuts = (np.flatnonzero((np.diff(cells) != 0) | np.diff(baskets)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if cells[start] != cell:
                cell, held, similar = cells[start], [], None
            if not baskets[start]:
                held.append(batch.slice(start, end - start))
                continue
            if held:
                similar, held = _Similar(held), []
            if similar:
                yield from similar.best(batch.slice(start, end - start), k)


class _Similar:
    """Similarities of bought products to some others, which are numbered in the order of their codes."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        codes, self.bought = table["codes"].combine_chunks(), table["name"].combine_chunks()
        found = codes.flatten().dictionary_encode()
        order = pc.sort_indices(found.dictionary).to_numpy()
        self.codes = found.dictionary.take(order)
        self.column = np.argsort(order)[found.indices.to_numpy()]
        self.similarity = table["similarity"].combine_chunks().flatten().to_numpy().astype(np.float64)  # whole numbers
        self.size = pc.list_value_length(codes).to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size

    def best(self, baskets: pa.RecordBatch, k: int, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
        """The best ``k`` of these products for each basket, about ``most`` scores at a time."""
        bought, count, width = baskets["codes"].flatten(), pc.list_value_length(baskets["codes"]).to_numpy(), len(self.codes)
        row, own = (pc.fill_null(pc.index_in(bought, value_set=v), -1).to_numpy() for v in (self.bought, self.codes))
        ends = np.cumsum(count)
        sums = np.concatenate([[0], np.cumsum(np.where(row < 0, 0, self.size[row]))])[ends]
        group = np.stack([np.arange(len(count)) * width // most, sums // most])
        cuts = [0, *(np.flatnonzero(np.diff(group).any(axis=0)) + 1).tolist(), len(count)]
        for first, last in zip(cuts, cuts[1:]):
            lines = slice(ends[first] - count[first], ends[last - 1])
            who = np.repeat(np.arange(last - first), count[first:last])
            score = self._scores(who, row[lines], last - first)
            there = own[lines] >= 0
            score[who[there], own[lines][there]] = 0
            least = np.partition(score, width - k)[:, width - k] if width > k else np.zeros(last - first)
            who, what = np.nonzero((score > 0) & (score >= least[:, None]))
            order = np.lexsort((what, -score[who, what], who))
            who, what = who[order], what[order]
            top = np.arange(len(who)) - np.searchsorted(who, who) < k
            who, what = who[top], what[top]
            best = pa.StructArray.from_arrays([pa.array(-score[who, what].astype(np.int64)), self.codes.take(pa.array(what))],
                                              ["minus", "product_code"])
            offsets = np.searchsorted(who, np.arange(last - first + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([baskets["name"].slice(first, last - first),
                                              pa.ListArray.from_arrays(pa.array(offsets), best)], ["user_uuid", "best"])

    def _scores(self, who: np.ndarray, row: np.ndarray, customers: int) -> np.ndarray:
        """One row for each customer, one column for each product."""
        who, row = who[row >= 0], row[row >= 0]
        size = self.size[row]
        at = np.repeat(self.start[row] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cell = np.repeat(who * len(self.codes), size) + self.column[at]
        return np.bincount(cell, self.similarity[at], customers * len(self.codes)).reshape(customers, -1)
