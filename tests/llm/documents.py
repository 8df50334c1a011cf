"""Small document tables for the tests of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A documents table of (doc_id, text) rows in a few partitions."""
    full = [(i, t, "en", "src1", None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def by_id(result: DataFrame, *columns: str) -> dict:
    """doc_id -> the named columns; fails when an id has more than one row."""
    rows = result.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) if len(columns) > 1 else r[1] for r in rows}
    assert len(found) == len(rows)
    return found
