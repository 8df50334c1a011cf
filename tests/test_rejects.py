"""Quarantined rows plus cleaned rows account for every raw row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidymart import jobs
from tidymart.plans.rejects import cleaning_rejects
from tidymart.plans.star import CleanStar
from tidymart.schemas import SOURCE_OF, TARGET_NAMES
from tidymart.sources.tables import Sources


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rejects_plus_clean_rows_equal_raw_rows(spark, request, which):
    source_dir = request.getfixturevalue(which)
    src = Sources(spark, source_dir)
    star = CleanStar(src.raw)
    dropped = {r.table_name: r.n for r in jobs.cleaning_rejects(spark, source_dir)
               .groupBy("table_name").agg(F.sum("copies").alias("n")).collect()}
    for t in TARGET_NAMES:
        assert src.raw(SOURCE_OF[t]).count() == star.table(t).count() + dropped.get(t, 0), t


def test_every_dropped_copy_is_listed(spark, sf0001):
    users = Sources(spark, sf0001).raw("legacy_users").filter("email_address LIKE '%@%'").limit(1)
    copies = users.unionByName(users.withColumn("index", F.lit(900001).cast("long"))).unionByName(
        users.withColumn("index", F.lit(900002).cast("long")))
    rows = cleaning_rejects("dim_users", copies).collect()
    assert [(r.rule, r.copies) for r in rows] == [("duplicate", 1)] * 2
    assert len({r.raw_row for r in rows}) == 2


def test_rules_are_named(spark, odd):
    rules = {r.rule for r in jobs.cleaning_rejects(spark, odd).select("rule").distinct().collect()}
    assert rules <= {"duplicate", "all_null", "email_without_at", "expiry_without_slash",
                     "unknown_store_type", "price_without_currency", "incomplete_sale_time"}
    assert "duplicate" in rules


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_counts_by_rule_account_for_every_dropped_row(spark, request, which):
    source_dir = request.getfixturevalue(which)
    src = Sources(spark, source_dir)
    star = CleanStar(src.raw)
    found = jobs.cleaning_rejects_by_rule(spark, source_dir).collect()
    assert len(found) == 15 and len({(r["table_name"], r["rule"]) for r in found}) == 15
    for t in TARGET_NAMES:
        dropped = sum(r["rows_dropped"] for r in found if r["table_name"] == SOURCE_OF[t])
        assert src.raw(SOURCE_OF[t]).count() == star.table(t).count() + dropped, t
