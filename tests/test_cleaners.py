"""Each cleaner against independently written reference SQL, on normal and odd data."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidymart.operators.cleaners import with_clean_tables
from tidymart.plans.star import CleanStar
from tidymart.sources.tables import Sources

TABLES = {
    "dim_users": "dim_users",
    "dim_card_details": "dim_card_details",
    "dim_store_details": "dim_store_details",
    "dim_products": "dim_products",
    "orders_table": "orders_table_clean",
    "dim_date_times": "dim_date_times",
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("table", list(TABLES))
def test_cleaner_matches_reference_sql(spark, request, which, table):
    source_dir = request.getfixturevalue(which)
    star = CleanStar(Sources(spark, source_dir).raw)
    cols = ", ".join(star.table(table).columns)
    assert_same(star.table(table), source_dir,
                with_clean_tables(f"SELECT {cols} FROM {TABLES[table]}"))


def test_orders_shortcut_equals_full_dedup(spark, odd):
    trusted = CleanStar(Sources(spark, odd).raw, trust_row_id=True).orders
    full = CleanStar(Sources(spark, odd).raw, trust_row_id=False).orders
    assert trusted.exceptAll(full).count() == 0
    assert full.exceptAll(trusted).count() == 0


@pytest.mark.parametrize("table", ["dim_users", "dim_card_details", "dim_store_details",
                                   "dim_products"])
def test_lookup_view_has_the_same_distinct_rows(spark, odd, table):
    star = CleanStar(Sources(spark, odd).raw)
    full, lookup = star.table(table), star.lookup(table)
    assert lookup.distinct().exceptAll(full.distinct()).count() == 0
    assert full.distinct().exceptAll(lookup.distinct()).count() == 0
    assert lookup.count() >= full.count()
