"""Headed CSV files and JSON documents, read with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             multi_line: bool = True) -> DataFrame:
    """A headed CSV (any Hadoop path or URI) with the given schema.

    Quoted fields may hold commas, doubled quotes and, with ``multi_line``, line breaks
    (long product names, multi-line addresses). Column names come from ``schema`` in
    order, so a blank-headed index column needs no special name. A multi-line file is
    read by one task; many files are read side by side.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", multi_line)
            .option("escape", '"').option("mode", "PERMISSIVE").csv(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON documents holding an array of records (or one record per line)."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_json_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """JSON documents in column layout, ``{column: {row_id: value}}``, as one table.

    Each document is read whole (one task per document), decoded to a map of maps,
    exploded to (document, row, column, value) cells and pivoted back on the declared
    columns, so no pass is spent discovering them. Values are kept as text; ``_row``
    holds the row id.
    """
    cells = (spark.read.text(path, wholetext=True)
             .select(F.input_file_name().alias("_document"),
                     F.from_json("value", "map<string, map<string, string>>").alias("doc"))
             .select("_document", F.explode("doc").alias("_column", "values"))
             .select("_document", "_column", F.explode("values").alias("_row", "value")))
    table = (cells.groupBy("_document", "_row").pivot("_column", list(columns))
             .agg(F.first("value")))
    return table.select(*[F.col(c) for c in columns],
                        F.col("_row").cast("long").alias("_row"), "_document")
