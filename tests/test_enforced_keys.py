"""Loads whose keys hold, versions of dimensions, bucketed sales and pseudonyms."""

from __future__ import annotations

import hashlib
import hmac
import itertools
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidymart.operators.quality import orphan_row_count
from tidymart.plans import history, keys, publish, pseudonyms
from tidymart.plans.baskets import products_bought_together
from tidymart.plans.load import bad_key_rows
from tidymart.plans.star import CleanStar
from tidymart.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TARGET_NAMES
from tidymart.sources.tables import Sources
from tidymart.sources.warehouse import Warehouse


def fresh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="tidymart-wh-"))


def test_merged_rows_keep_values_and_pairs(spark):
    rows = [("p", None, "Truck_Required", "£", None, "x"), ("p", 3.0, "Mid_Sized", "$", 2.5, None),
            ("p", 50.0, "Heavy", "€", 1.5, "a"), ("q", None, "Truck_Required", "£", None, None), ("r", 1.0, "Light", "$", 1.0, "b"),
            ("r", 1.0, "Light", "$", 1.0, None)]
    table = spark.createDataFrame(rows, "product_code string, weight double, weight_class string, currency string, "
                                        "product_price double, category string")
    found = {r[0]: tuple(r[1:]) for r in keys.merge_by_key(table, "product_code").collect()}
    assert found == {"p": (3.0, "Mid_Sized", "€", 1.5, "a", True), "q": (None, "Truck_Required", "£", None, None, False),
                     "r": (1.0, "Light", "$", 1.0, "b", False)}


def test_broken_references_are_named(spark):
    facts = spark.createDataFrame([(1, "a", "x"), (2, None, "y"), (3, "b", "y"), (4, None, None)], "id int, k string, m string")
    dims = {"k": spark.createDataFrame([("a",)], "k string"), "m": spark.createDataFrame([("x",)], "m string")}
    found = {r["id"]: r["broken_keys"] for r in keys.split_by_references(facts, dims).collect()}
    assert found == {1: [], 2: ["m"], 3: ["k", "m"], 4: []}


def test_facts_meet_dimensions_by_packed_keys(spark):
    keys_of_facts = ["0105ebb1-2c09-4682-b79b-4c4918b97275", "0123", "123", "odd key", None]
    facts = spark.createDataFrame(list(enumerate(keys_of_facts)), "id int, k string")
    judged = keys.split_by_references(facts, {"k": facts.filter("id IN (0, 2)").select("k")})
    assert sorted(map(tuple, judged.collect())) == [(i, k, ["k"] if i in (1, 3) else []) for i, k in enumerate(keys_of_facts)]
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("unhex") > 1


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_all_ten_keys_hold(spark, request, which):
    raw = Sources(spark, request.getfixturevalue(which)).raw
    wh, star = fresh(spark), CleanStar(raw)
    counts = {r["table_name"]: r for r in keys.load_with_enforced_keys(spark, raw, wh).collect()}
    dims = {c: wh.read(d) for c, d in FOREIGN_KEYS.items()}
    assert orphan_row_count(wh.read("orders_table"), dims, row_id_unique=False).first()[0] == 0
    for name in TARGET_NAMES:
        key, row = PRIMARY_KEYS[name], counts[name]
        clean, published = star.table(name), wh.read(name)
        assert published.columns == clean.columns
        assert row["clean_rows"] == clean.count() == sum(row[c] for c in ("merged_rows", "quarantined_rows", "published_rows"))
        assert (row["published_rows"], row["quarantined_rows"]) == (published.count(), wh.read(name + "_quarantine").count())
        if key:
            assert bad_key_rows(published, key).first()[0] == 0
            assert row["published_rows"] == clean.select(key).dropna().distinct().count()
            several = clean.filter(F.col(key).isNotNull()).groupBy(key).agg(
                *[F.countDistinct(c).alias(c) for c in clean.columns if c != key])
            assert row["conflicting_keys"] == several.filter(" OR ".join(f"{c} > 1" for c in several.columns if c != key)).count()
    assert counts["orders_table"]["merged_rows"] == counts["orders_table"]["conflicting_keys"] == 0


def test_changes_between_versions(spark):
    schema = "k string, a string, n int"
    before = spark.createDataFrame([("same", "x", 1), ("same", "x", 1), ("gone", "x", 1), ("new value", "x", 1),
                                    ("mixed", "x", 1), ("mixed", "y", 2), (None, "x", None), ("fewer", "x", 1), ("fewer", "y", 1)], schema)
    after = spark.createDataFrame([("same", "x", 1), ("added", "x", 1), ("new value", "x", 2), ("mixed", "x", 2),
                                   ("mixed", "y", 1), (None, "x", 5), ("fewer", "y", 1)], schema)
    found = {r[0]: (r[1], r[2]) for r in history.changed_keys(before, after, "k").collect()}
    assert found == {"gone": ("removed", None), "added": ("added", None), "new value": ("changed", ["n"]),
                     "mixed": ("changed", []), None: ("changed", ["n"]), "fewer": ("changed", ["a"])}
    assert history.changed_keys(before, before.union(before), "k").count() == 0


def test_earlier_versions_stay(spark, sf0001):
    wh, raw = fresh(spark), Sources(spark, sf0001).raw
    tables = ("dim_store_details", "dim_products")
    first = history.publish_version(raw, wh, tables)
    second = history.publish_version(lambda name: raw(name).limit(5), wh, tables)
    star = CleanStar(raw)
    assert wh.version("dim_products", first).exceptAll(star.products).count() == 0
    assert wh.version("dim_products", first).count() == star.products.count()
    assert wh.read("dim_products").count() == wh.version("dim_products", second).count() < 6
    assert history.dimension_changes(spark, wh, first, first, tables).count() == 0
    assert {r["change"] for r in history.dimension_changes(spark, wh, first, second, tables).collect()} >= {"removed"}
    with pytest.raises(KeyError):
        wh.version("dim_users", first)


def test_product_pairs_match_brute_force(spark):
    # One made-up customer buys nearly everything.
    bought = {("whale", f"p{i}") for i in range(60)} | {(f"u{i % 9}", f"p{i * 7 % 20}") for i in range(40)} | {("u1", "P1")}
    lines = [*bought, *list(bought)[:10], (None, "p1"), ("u1", None)]
    found = {tuple(r[:2]): tuple(r[2:]) for together in (7, 1000) for r in products_bought_together(
        spark.createDataFrame(lines, "user_uuid string, product_code string"), together).collect()}
    products, both = defaultdict(set), Counter()
    for user, product in bought:
        products[user].add(product)
    buyers = Counter(p for _, p in bought)
    for own in products.values():
        both.update(itertools.combinations(sorted(own), 2))
    n = len(products)
    assert found == {(a, b): (c, buyers[a], buyers[b], pytest.approx(c * n / buyers[a] / buyers[b])) for (a, b), c in both.items()}


def test_bucketed_sales_join_without_exchange(spark, sf0001):
    star = CleanStar(Sources(spark, sf0001).raw)
    wh = fresh(spark)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for _ in range(2):  # a rerun replaces both tables
        sales, times = publish.publish_bucketed_sales(spark, star, wh, "test_bucketed", buckets=4)
    assert spark.table(sales).drop("date_uuid").exceptAll(publish.sales_wide(star)).count() == 0
    assert spark.table(sales).count() == publish.sales_wide(star).count()
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = spark.table(sales).join(spark.table(times), "date_uuid")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() >= spark.table(sales).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_finished_sales_are_not_dealt_out_again(spark, sf0001, monkeypatch):
    dealt = []
    deal = type(spark.range(0)).repartition
    monkeypatch.setattr(type(spark.range(0)), "repartition", lambda table, *how: dealt.append(table.columns) or deal(table, *how))
    publish.publish_bucketed_sales(spark, CleanStar(Sources(spark, sf0001).raw), fresh(spark), "test_dealt", buckets=4)
    assert not any("revenue" in columns for columns in dealt)


def test_pseudonyms(spark, odd):
    secret = b"a made-up secret for this test"
    star, wh = CleanStar(Sources(spark, odd).raw), fresh(spark)
    found = {r["level_0"]: r for r in pseudonyms.publish_pseudonymised_sales(spark, star, wh, secret).collect()}
    name = lambda value: None if value is None else hmac.new(secret, value.encode(), hashlib.sha256).hexdigest()
    for row in star.orders.collect():
        assert (found[row["level_0"]]["customer"], found[row["level_0"]]["card"]) == (name(row["user_uuid"]), name(row["card_number"]))
    customers, cards = wh.read("customers_pseudonymised"), wh.read("cards_pseudonymised")
    assert customers.columns == ["customer", "country", "country_code", "join_date"]
    assert wh.read("sales_pseudonymised").join(customers, "customer").count() == star.orders.join(star.users, "user_uuid").count()
    assert cards.count() == star.cards.count()
    other = pseudonyms.publish_pseudonymised_sales(spark, star, fresh(spark)).select("customer").dropna()
    assert other.join(customers, "customer", "left_semi").count() == 0
    with pytest.raises(ValueError):
        pseudonyms.pseudonym("card_number", b"short")
