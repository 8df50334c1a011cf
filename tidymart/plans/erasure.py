"""Erasing customers on request, with all sales totals left as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.text import strip_characters
from tidymart.plans.load import RAW_SUFFIX, VIOLATIONS_SUFFIX
from tidymart.sources.warehouse import Warehouse, new_run_id
from tidymart.staging import stored

USERS, CARDS, ORDERS = ERASED_TABLES = ("dim_users", "dim_card_details", "orders_table")


def cards_of_erased(orders: DataFrame, people: DataFrame) -> DataFrame:
    """Card numbers that only order lines of ``people`` hold; a line without a customer keeps its card."""
    marked = orders.join(people.withColumn("erased", F.lit(True)), "user_uuid", "left")
    return (marked.filter("card_number IS NOT NULL").groupBy("card_number")
            .agg(F.every(F.col("erased").isNotNull()).alias("only_erased")).filter("only_erased").select("card_number"))


def blanked_lines(orders: DataFrame, people: DataFrame, cards: DataFrame) -> DataFrame:
    """All order lines; those of ``people`` without customer and name, and none with one of ``cards``."""
    marked = (orders.join(people.withColumn("_person", F.lit(True)), "user_uuid", "left")
              .join(cards.withColumn("_card", F.lit(True)), "card_number", "left"))
    reason = {"user_uuid": "_person", "first_name": "_person", "last_name": "_person", "card_number": "_card"}
    return marked.select(*[F.when(F.col(reason[c]).isNull(), F.col(c)).alias(c) if c in reason else F.col(c)
                           for c in orders.columns])


def erase_customers(spark: SparkSession, warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Erase the ``user_uuid`` values of ``users`` from the published tables and their raw copies.

    Customers and the cards that nobody else used lose their rows. Order lines stay and lose only the
    customer and such a card. NULL erases nothing. All tables are replaced in one step; the result
    counts per table the rows before, deleted and changed.

    Tables derived from these, such as the wide sales table, have to be built again. Earlier versions
    stay readable under their old ``run=`` folders until the owner of the warehouse deletes those.
    """
    published, run_id = warehouse.current(), new_run_id()
    people = stored(users.select("user_uuid").dropna().distinct(), "erased-customers")
    before = {t: warehouse.read(t) for t in ERASED_TABLES}
    cards = stored(cards_of_erased(before[ORDERS], people), "erased-cards")

    after = {USERS: before[USERS].join(people, "user_uuid", "left_anti").select(before[USERS].columns),
             CARDS: before[CARDS].join(cards, "card_number", "left_anti").select(before[CARDS].columns),
             ORDERS: blanked_lines(before[ORDERS], people, cards)}
    raw = {t: warehouse.read(t + RAW_SUFFIX) for t in ERASED_TABLES if t + RAW_SUFFIX in published}
    if USERS in raw:
        after[USERS + RAW_SUFFIX] = raw[USERS].join(people, "user_uuid", "left_anti").select(raw[USERS].columns)
    if CARDS in raw:
        repaired = strip_characters(raw[CARDS]["card_number"])
        after[CARDS + RAW_SUFFIX] = raw[CARDS].join(cards, repaired == cards["card_number"], "left_anti")
    if ORDERS in raw:
        after[ORDERS + RAW_SUFFIX] = blanked_lines(raw[ORDERS], people, cards)
    for name, gone in ((USERS + VIOLATIONS_SUFFIX, people), (CARDS + VIOLATIONS_SUFFIX, cards)):
        if name in published:
            after[name] = warehouse.read(name).join(gone.toDF("key_value"), "key_value", "left_anti").select(
                warehouse.read(name).columns)

    paths = {name: warehouse.stage(name, table, run_id) for name, table in after.items()}
    warehouse.publish(run_id, paths)
    rows = []
    for name in ERASED_TABLES:
        count = before[name].count()
        changed = before[name].join(people, "user_uuid", "left_semi").count() if name == ORDERS else 0
        rows.append((name, count, count - spark.read.parquet(paths[name]).count(), changed))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_deleted long, rows_changed long")
