"""A star schema on which all keys hold: merged dimension rows and a quarantine.

The plain load reports broken keys and publishes the rows as they are. This one repairs them:
rows of a dimension that share a key become one, and rows that no rule can repair go to a
quarantine table beside the published one, named ``<table>_quarantine``, with the keys they break.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.ids import packed_id, unpacked_id
from tidymart.operators.quality import orphan_row_count
from tidymart.plans.load import bad_key_rows, clean_table, in_parallel
from tidymart.schemas import (CLEAN_SCHEMAS, FOREIGN_KEYS, PRIMARY_KEYS, SOURCE_OF, TARGET_NAMES)
from tidymart.sources.warehouse import Warehouse, new_run_id

# Columns that only mean something beside another one: they follow the row that gives that one.
FOLLOWS = {"weight_class": "weight", "currency": "product_price"}
QUARANTINE = "_quarantine"
COUNTS = ("clean_rows", "merged_rows", "quarantined_rows", "published_rows", "conflicting_keys")


def merge_by_key(table: DataFrame, key: str, follows: dict[str, str] = FOLLOWS) -> DataFrame:
    """One row for each value of the text ``key``; ``conflict`` tells whether its rows contradict each other.

    Each column takes its smallest value that is not NULL, so reruns agree and Spark combines rows
    before it moves them. A column in ``follows`` comes from the row that gives its partner.
    """
    follows = {own: lead for own, lead in follows.items() if own in table.columns and lead in table.columns}
    others = [c for c in table.columns if c != key]
    values = [F.min(c).alias(c) for c in others]
    pairs = [F.min(F.when(F.col(lead).isNotNull(), F.struct(lead, own))).alias(f"{own} of {lead}")
             for own, lead in follows.items()]
    conflict = F.lit(False)
    for c in others:
        conflict = conflict | F.coalesce(F.min(c) != F.max(c), F.lit(False))
    merged = (table.groupBy(packed_id(key).alias(key)).agg(*values, *pairs, conflict.alias("conflict"))
              .withColumn(key, unpacked_id(key)))
    for own, lead in follows.items():
        merged = merged.withColumn(own, F.coalesce(F.col(f"`{own} of {lead}`")[own], own))
    return merged.select(*table.columns, "conflict")


def split_by_references(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The facts with ``broken_keys``: the columns whose value its dimension does not have.

    ``dimensions`` maps a text column of the facts to a table in which that column is unique. NULL breaks
    nothing. The facts move between tasks once for each large dimension, so all keys are packed.
    """
    columns = facts.columns
    facts = _packed(facts, dimensions)
    for column, dimension in dimensions.items():
        there = dimension.select(packed_id(column).alias("its_key"), F.lit(True).alias(f"has {column}"))
        facts = facts.join(there, F.col(column) == F.col("its_key"), "left").drop("its_key")
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & F.col(f"`has {c}`").isNull(), F.lit(c))
                                       for c in dimensions]))
    return facts.select(*[unpacked_id(c).alias(c) if c in dimensions else c for c in columns], broken.alias("broken_keys"))


def _packed(table: DataFrame, keys: Iterable[str]) -> DataFrame:
    return table.withColumns({c: packed_id(c) for c in keys})


def load_with_enforced_keys(spark: SparkSession, read_raw, warehouse: Warehouse) -> DataFrame:
    """Load all six tables so that five primary and five foreign keys hold; return the counts.

    ``read_raw(source_name)`` gives a raw source. All ten keys are checked on the written tables, and
    nothing is published if one fails. ``conflicting_keys`` counts keys whose merged rows held
    different values in some column.
    """
    run_id = new_run_id()

    def keep(name: str, table: DataFrame) -> DataFrame:
        """Write a step of this run beside its tables, so that all that follows sees the same rows."""
        return spark.read.schema(table.schema).parquet(warehouse.stage(name, table, run_id))

    cleaned = dict(zip(TARGET_NAMES, in_parallel(
        lambda t: keep(f"_clean_{t}", clean_table(t, read_raw(SOURCE_OF[t]))), TARGET_NAMES)))
    paths: dict[str, str] = {}

    def write(target: str, good: DataFrame, bad: DataFrame) -> None:
        paths[target] = warehouse.stage(target, good, run_id)
        paths[target + QUARANTINE] = warehouse.stage(target + QUARANTINE, bad, run_id)

    def written(name: str) -> DataFrame:
        schema = CLEAN_SCHEMAS.get(name)
        return (spark.read.schema(schema) if schema else spark.read).parquet(paths[name])

    def merge(target: str) -> int:
        key = PRIMARY_KEYS[target]
        merged = keep(f"_merged_{target}", merge_by_key(cleaned[target].filter(F.col(key).isNotNull()), key))
        write(target, merged.drop("conflict"),
              cleaned[target].filter(F.col(key).isNull()).withColumn("broken_keys", F.array(F.lit(key))))
        return merged.filter("conflict").count()

    dimensions = [t for t in TARGET_NAMES if PRIMARY_KEYS[t]]
    conflicts = dict(zip(dimensions, in_parallel(merge, dimensions)))
    judged = keep("_judged_orders", split_by_references(cleaned["orders_table"],
                                                        {c: written(d) for c, d in FOREIGN_KEYS.items()}))
    write("orders_table", judged.filter("size(broken_keys) = 0").drop("broken_keys"),
          judged.filter("size(broken_keys) > 0"))

    packed = {t: _packed(written(t), [PRIMARY_KEYS[t]]) for t in dimensions}
    broken = {t: n for t in dimensions if (n := bad_key_rows(packed[t], PRIMARY_KEYS[t]).first()[0])}
    orphans = orphan_row_count(_packed(written("orders_table"), FOREIGN_KEYS), {c: packed[d] for c, d in FOREIGN_KEYS.items()},
                               "level_0", row_id_unique=False).first()[0]
    if broken or orphans:
        raise ValueError(f"keys do not hold in run {run_id}: primary {broken}, rows without a dimension {orphans}")
    warehouse.publish(run_id, paths)

    rows = []
    for t in TARGET_NAMES:
        clean, quarantined, published = cleaned[t].count(), written(t + QUARANTINE).count(), written(t).count()
        rows.append((t, clean, clean - quarantined - published, quarantined, published, conflicts.get(t, 0)))
    return spark.createDataFrame(rows, "table_name string, " + ", ".join(f"{c} bigint" for c in COUNTS))
