"""The plan for a relational copy, and deliveries of which some cannot be read."""

from __future__ import annotations

import tempfile

from tidymart.operators.quality import orphan_keys
from tidymart.plans.delivered import Delivery, load_delivered
from tidymart.plans.export import publish_export_plan, sql_type
from tidymart.plans.load import bad_key_rows, load_tables
from tidymart.plans.star import CleanStar
from tidymart.schemas import CLEAN_SCHEMAS, TARGET_NAMES
from tidymart.sources.tables import Sources
from tidymart.sources.warehouse import Warehouse


def test_types():
    assert [sql_type(*c) for c in (("uuid", "string", 36), ("EAN", "string", None), ("EAN", "string", 13), ("address", "string", 9),
                                   ("weight", "double", None), ("product_price", "decimal(12,2)", None))] \
        == ["UUID", "VARCHAR(1)", "VARCHAR(13)", "TEXT", "FLOAT", "DECIMAL(12,2)"]


def test_plan_and_statements(spark, odd):
    star, wh = CleanStar(Sources(spark, odd).raw), Warehouse(spark, tempfile.mkdtemp(prefix="tidymart-wh-"))
    plan = {(r["table_name"], r["column_name"]): r for r in publish_export_plan(
        spark, {t: star.table(t) for t in TARGET_NAMES}, wh).collect()}
    assert set(plan) == {(t, c) for t in TARGET_NAMES for c in CLEAN_SCHEMAS[t].fieldNames()}
    assert plan["dim_users", "user_uuid"]["key_violations"] == bad_key_rows(star.users, "user_uuid").first()[0]
    assert plan["orders_table", "card_number"]["key_violations"] == orphan_keys(
        star.orders, "card_number", star.table("dim_card_details")).count()
    assert plan["orders_table", "level_0"]["key_violations"] is None
    steps = [r["statement"] for r in wh.read("export_statements").orderBy("step").collect()]
    assert [s.startswith("CREATE TABLE") for s in steps] == [True] * 6 + [False] * 10
    assert ['PRIMARY KEY ("' in s for s in steps[6:]] == [True] * 5 + [False] * 5
    assert 'ALTER TABLE "orders_table" ADD FOREIGN KEY ("user_uuid") REFERENCES "dim_users" ("user_uuid")' in steps[11:]


def test_a_broken_source_does_not_stop_the_others(spark, odd, tmp_path):
    raw, wh = Sources(spark, odd).raw, Warehouse(spark, tempfile.mkdtemp(prefix="tidymart-wh-"))
    (tmp_path / "broken.parquet").write_text("made up for this test: not a Parquet file")
    found = load_delivered(spark, [
        Delivery("card_details", "gone", lambda: spark.read.parquet(str(tmp_path / "gone"))),
        Delivery("date_times", "broken", lambda: spark.read.schema(raw("date_times").schema).parquet(str(tmp_path))),
        Delivery("store_details", "none", lambda: raw("store_details").limit(0)),
        Delivery("product_catalog", "whole", lambda: raw("product_catalog"))], wh)
    assert {r["source_format"]: r["status"] for r in found.collect()} \
        == {"gone": "missing", "broken": "missing", "none": "empty", "whole": "ok"}
    assert set(wh.current()) == {"dim_store_details", "dim_products"}


def test_a_load_publishes_what_its_checks_found(spark, odd):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidymart-wh-"))
    audit = load_tables(spark, Sources(spark, odd).raw, wh, ["dim_users"]).first()
    found = wh.read("dim_users_key_violations").collect()
    assert sum(r["row_count"] for r in found) == audit["bad_key_rows"] > 0
    assert {r["column_name"] for r in wh.read("dim_users_widths").collect()} >= {"address", "user_uuid"}
