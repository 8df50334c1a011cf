"""Joinable columns on small tables with results worked out by hand."""

from __future__ import annotations

from tidymart.operators.joinable import join_columns


def test_join_columns(spark):
    sales = spark.createDataFrame([("a", "x", 1), ("a", "None", 2), ("b", None, 3), ("c", "A", 4)],
                                  "customer string, note string, n long")
    people = spark.createDataFrame([("a", "b"), ("b", "b"), ("NULL", "b"), ("d", " a")], "id string, friend string")
    empty = spark.createDataFrame([], "id string")
    found = [tuple(r) for r in join_columns({"sales": sales, "people": people, "empty": empty}).collect()]
    assert sorted(found) == [
        ("people", "friend", "sales", "customer", 2, 1, 0.5, 0),
        ("people", "id", "sales", "customer", 3, 2, 2 / 3, 1),
        ("sales", "customer", "people", "friend", 3, 1, 1 / 3, 1),
        ("sales", "customer", "people", "id", 3, 2, 2 / 3, 0)]
