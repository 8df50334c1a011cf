"""Finding the columns on which tables can be joined, by their values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymart.functions.text import nullify_token
from tidymart.operators.transforms import string_columns, union_by_name


def join_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ordered pairs of text columns of different tables that share a value.

    ``coverage`` is the share of the first column's distinct values that the second holds;
    ``repeated_values`` counts the shared ones that stand in several rows there, so that a join
    would repeat rows. Null tokens count as NULL, and NULL is no value.

    Every value is counted per column before it travels, and then meets only the columns that hold
    it: what one task sees of a value is bounded by the number of columns.
    """
    counted = []
    for name, df in tables.items():
        cells = F.explode(F.array(*[F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"),
                                             nullify_token(c).alias("value")) for c in string_columns(df)]))
        counted.append(df.select(cells.alias("cell")).select("cell.*").filter("value IS NOT NULL")
                       .groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n")))
    holders = union_by_name(counted).groupBy("value").agg(
        F.collect_list(F.struct("table", "column", (F.col("n") > 1).alias("repeated"))).alias("holders"))
    pairs = holders.select(F.explode("holders").alias("a"), "holders").select("a", F.explode("holders").alias("b"))
    itself = (F.col("table_name") == F.col("other_table")) & (F.col("column_name") == F.col("other_column"))
    found = (pairs.select(F.col("a.table").alias("table_name"), F.col("a.column").alias("column_name"),
                          F.col("b.table").alias("other_table"), F.col("b.column").alias("other_column"), "b.repeated")
             .filter((F.col("table_name") != F.col("other_table")) | itself)
             .groupBy("table_name", "column_name", "other_table", "other_column")
             .agg(F.count(F.lit(1)).alias("shared_values"), F.count_if("repeated").alias("repeated_values")))
    # A column paired with itself shares all its distinct values.
    distinct = F.max(F.when(itself, F.col("shared_values"))).over(Window.partitionBy("table_name", "column_name"))
    return (found.withColumn("distinct_values", distinct).filter(~itself)
            .select("table_name", "column_name", "other_table", "other_column", "distinct_values", "shared_values",
                    (F.col("shared_values") / F.col("distinct_values")).alias("coverage"), "repeated_values"))
