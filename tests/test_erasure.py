"""Erasing customers from published tables and raw copies."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tidymart.plans import history, load
from tidymart.plans.erasure import ERASED_TABLES, erase_customers
from tidymart.sources.tables import Sources
from tidymart.sources.warehouse import Warehouse


def _texts(df):
    return {v for row in df.collect() for v in row if isinstance(v, str)}


def test_small_tables(spark):
    # Customers and card numbers made up for the test: ann and bob share card 2, a line without customer holds card 4.
    tables = {"dim_users": ("user_uuid string, city string", [("ann", "x"), ("ann", "y"), ("bob", "x"), (None, "z")]),
              "dim_card_details": ("card_number string", [("1",), ("1",), ("2",), ("3",), ("4",), (None,)]),
              "orders_table": ("level_0 long, card_number string, user_uuid string, product_quantity int",
                               [(1, "1", "ann", 5), (2, "2", "ann", 1), (3, "2", "bob", 1), (4, "4", "ann", 2), (5, "4", None, 2),
                                (6, None, "ann", 3), (7, "3", "bob", 1)]),
              "dim_card_details_raw": ("card_number string, n int", [("??1", 1), ("1.", 2), ("2", 3), ("NULL", 4), (None, 5)]),
              "orders_table_raw": ("level_0 long, first_name string, last_name string, user_uuid string, card_number string",
                                   [(1, "Ann", "A", "ann", "1"), (3, "Bob", "B", "bob", "2"), (8, "C", None, None, None)]),
              "dim_users_key_violations": ("table_name string, key_value string", [("dim_users", "ann"), ("dim_users", None)])}
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidymart-wh-"))
    wh.publish("r1", {name: wh.stage(name, spark.createDataFrame(rows, schema), "r1") for name, (schema, rows) in tables.items()})

    def rows(name):
        return [tuple(r) for r in wh.read(name).orderBy(*wh.read(name).columns[:1]).collect()]

    nobody = {tuple(r) for r in erase_customers(spark, wh, spark.createDataFrame([(None,)], "user_uuid string")).collect()}
    assert nobody == {("dim_users", 4, 0, 0), ("dim_card_details", 6, 0, 0), ("orders_table", 7, 0, 0)}
    found = erase_customers(spark, wh, spark.createDataFrame([("ann",), ("ann",), (None,), ("stranger",)], "user_uuid string"))
    assert {tuple(r) for r in found.collect()} == {
        ("dim_users", 4, 2, 0), ("dim_card_details", 6, 2, 0), ("orders_table", 7, 0, 4)}
    assert rows("dim_users") == [(None, "z"), ("bob", "x")]
    assert rows("orders_table") == [(1, None, None, 5), (2, "2", None, 1), (3, "2", "bob", 1), (4, "4", None, 2),
                                    (5, "4", None, 2), (6, None, None, 3), (7, "3", "bob", 1)]
    assert {r[1] for r in rows("dim_card_details_raw")} == {3, 4, 5}
    assert rows("orders_table_raw") == [(1, None, None, None, None), (3, "Bob", "B", "bob", "2"), (8, "C", None, None, None)]
    assert rows("dim_users_key_violations") == [("dim_users", None)]


def test_nothing_is_left_and_totals_stay(spark, odd):
    raw, wh = Sources(spark, odd).raw, Warehouse(spark, tempfile.mkdtemp(prefix="tidymart-wh-"))
    history.publish_version(raw, wh, ERASED_TABLES)
    load.snapshot_sources(spark, raw, wh, ERASED_TABLES)
    orders = wh.read("orders_table")
    users = orders.select("user_uuid").dropna().distinct().filter(F.crc32("user_uuid") % 3 == 0)
    erased = {r[0] for r in users.collect()}
    kept = {r[0] for r in orders.filter(~F.col("user_uuid").isin(erased) | F.col("user_uuid").isNull())
            .select("card_number").distinct().collect()}
    own = {r[0] for r in orders.filter(F.col("user_uuid").isin(erased)).select("card_number").distinct().collect()} - kept - {None}
    totals = lambda df: {tuple(r) for r in df.groupBy("product_code", "store_code", "date_uuid")
                         .agg(F.count("*"), F.sum("product_quantity")).collect()}
    erase_customers(spark, wh, users)
    assert erased and own
    for name in wh.current():
        assert not _texts(wh.read(name)) & (erased | own), name
    assert totals(wh.read("orders_table")) == totals(orders)
