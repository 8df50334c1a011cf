"""Matching customers by their details."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidymart.operators.cleaners import clean_users
from tidymart.plans.matching import DETAILS, _met, link_customers
from tidymart.sources.tables import Sources

SCHEMA = "user_uuid string, " + ", ".join(f"{c} string" for c in DETAILS)


def test_changed_missing_and_equal_details(spark):
    # People made up for the test, in the order of DETAILS.
    ann = ("Ann", "Lee", "1980-01-02", "Acme", "ann@example.org", "1 High St", "0100", "2010-05-06")
    bob = ("Bob", "Ray", "1975-03-04", None, "bob@example.org", "2 Low Rd", "0200", "2011-07-08")
    twin = ("Tim", "Two", "1990-09-09", None, None, "3 Mid Ln", None, "2015-01-01")
    first = [("a", *ann), ("a", *ann), ("b", *bob), ("t1", *twin), ("t2", *twin), ("gone", "Gus", *[None] * 7), (None, *ann),
             ("empty", *[None] * 8)]
    second = [("A", "Ann", "May", "1980-01-02", None, "ann@example.org", "9 New St", "0100", None),
              ("B", None, "Ray", "1975-03-04", None, None, None, None, "2011-07-08"), ("T", *twin),
              ("new", "Ann", "Lee", "1999-09-09", None, None, None, None, None), ("none", *[None] * 8), (None, *bob)]
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (first, second)]
    assert sorted(tuple(r) for r in link_customers(*tables).collect()) == [("a", "A"), ("b", "B")]
    assert link_customers(tables[0].limit(0), tables[1]).count() == 0


def test_long_details_do_not_travel(spark):
    # A person made up for the test.
    person = ("0105ebb1-2c09-4682-b79b-4c4918b97275", *[c * 100 for c in DETAILS])
    rows = [r["a"] for r in _met(spark.createDataFrame([person], SCHEMA), "a").collect()]
    assert len(rows) == 6 and len(rows[0]["user_uuid"]) == 16 and all(isinstance(rows[0][c], int) for c in DETAILS)


def test_finds_the_customers_of_the_next_delivery(spark, sf001):
    raw = Sources(spark, sf001).raw("legacy_users")
    first, second = clean_users(raw), clean_users(spark.read.schema(raw.schema).parquet(f"{sf001}/legacy_users_next.parquet"))
    # The second list gets ids of its own, so nothing can be matched by them.
    renamed = second.withColumn("user_uuid", F.sha2("user_uuid", 256))
    found = {tuple(r) for r in link_customers(first, renamed).withColumn("own", F.sha2("user_uuid", 256))
             .select("own", "next_user_uuid").collect()}
    right = sum(own == other for own, other in found)
    both = first.join(second, "user_uuid", "left_semi").select("user_uuid").dropna().distinct().count()
    assert right >= 0.99 * len(found) and right >= 0.98 * both
