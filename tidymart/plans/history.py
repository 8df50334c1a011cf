"""Versions of the dimensions, and what changed from one load to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.plans.load import clean_table, in_parallel
from tidymart.schemas import PRIMARY_KEYS, SOURCE_OF, TARGET_NAMES
from tidymart.sources.warehouse import Warehouse, new_run_id

DIMENSIONS = tuple(t for t in TARGET_NAMES if PRIMARY_KEYS[t])


def publish_version(read_raw, warehouse: Warehouse, tables: tuple[str, ...] = DIMENSIONS) -> str:
    """Clean and publish ``tables`` as their newest version; return the load's id.

    Earlier versions stay where they are: ``warehouse.version(table, load)`` reads them.
    """
    load = new_run_id()
    paths = in_parallel(lambda t: warehouse.stage(t, clean_table(t, read_raw(SOURCE_OF[t])), load), tables)
    warehouse.publish(load, dict(zip(tables, paths)))
    return load


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key_value, change, changed_columns) for keys whose set of different rows is not the same.

    NULL is one key and one value. Repeated rows and their order do not count. ``changed_columns`` is
    empty where the same values only meet in other rows, and NULL for added and removed keys.
    """
    columns = before.columns
    side = lambda table, old: table.select(*columns, F.lit(old).alias("old"), F.lit(not old).alias("new"))
    seen = F.max("old").alias("old"), F.max("new").alias("new")
    rows = side(before, True).unionByName(side(after, False)).groupBy(*columns).agg(*seen)
    keys = rows.groupBy(F.col(key).alias("key_value")).agg(*seen, F.max(F.col("old") != F.col("new")).alias("differs"))
    keys = keys.filter("differs").select("key_value", F.when(~F.col("old"), "added").when(~F.col("new"), "removed")
                                         .otherwise("changed").alias("change"))
    # Values are counted, not gathered, so a key with very many rows does no harm.
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                 for c in columns if c != key]))
    changed = keys.filter("change = 'changed'").select(F.col("key_value").alias("its_key"))
    differing = (rows.join(changed, F.col(key).eqNullSafe(F.col("its_key")), "left_semi")
                 .select(F.col(key).alias("its_key"), "old", "new", values.alias("at"))
                 .groupBy("its_key", "at.column", "at.value").agg(*seen).filter("old <> new")
                 .groupBy("its_key").agg(F.sort_array(F.collect_set("column")).alias("columns")))
    none = F.when(F.col("change") == "changed", F.array().cast("array<string>"))
    return (keys.join(differing, F.col("key_value").eqNullSafe(F.col("its_key")) & (F.col("change") == "changed"), "left")
            .select("key_value", "change", F.coalesce("columns", none).alias("changed_columns")))


def dimension_changes(spark: SparkSession, warehouse: Warehouse, before: str, after: str,
                      tables: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """What changed in each table between two published loads; nothing if both are the same."""
    return reduce(DataFrame.unionByName, [
        changed_keys(warehouse.version(t, before), warehouse.version(t, after), PRIMARY_KEYS[t])
        .select(F.lit(t).alias("table_name"), "key_value", "change", "changed_columns") for t in tables])
