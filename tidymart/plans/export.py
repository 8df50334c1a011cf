"""Plan of the star schema in a relational database: column types, keys and their statements.

The plan tells how each column would be declared and how many rows break its key. The statements
create the six tables first and the keys last, when all tables are filled. They are published as text
for whoever owns the database; nothing here connects to one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from tidymart.operators.quality import column_max_lengths, orphan_keys
from tidymart.plans.load import bad_key_rows, in_parallel
from tidymart.schemas import CLEAN_SCHEMAS, FOREIGN_KEYS, PRIMARY_KEYS, TARGET_NAMES
from tidymart.sources.warehouse import Warehouse, new_run_id

# Text columns with a type of their own; MEASURED ones are as wide as their longest value, others are TEXT.
TEXT_TYPES = {
    "user_uuid": "UUID", "date_uuid": "UUID", "uuid": "UUID",
    "first_name": "VARCHAR(255)", "last_name": "VARCHAR(255)", "locality": "VARCHAR(255)", "continent": "VARCHAR(255)",
    "currency": "VARCHAR(3)",
}
MEASURED = ("card_number", "expiry_date", "store_code", "product_code", "country_code", "EAN", "weight_class")
SQL_TYPES = {"date": "DATE", "timestamp_ntz": "TIMESTAMP", "double": "FLOAT", "smallint": "SMALLINT",
             "bigint": "BIGINT", "boolean": "BOOLEAN"}


def sql_type(column: str, spark_type: str, width: int | None) -> str:
    """The declared type of a column whose longest value has ``width`` characters."""
    if spark_type != "string":
        return SQL_TYPES.get(spark_type, spark_type.upper())
    if column in MEASURED:
        return f"VARCHAR({max(width or 0, 1)})"
    return TEXT_TYPES.get(column, "TEXT")


def column_plan(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each column of the six cleaned ``tables``, with the rows that break its key."""
    def widths(name: str) -> dict[str, int]:
        return {r["column_name"]: r["max_length"] for r in column_max_lengths(
            tables[name].select(*[c for c in tables[name].columns if c in MEASURED]), name).collect()}

    def broken(key: tuple[str, str]) -> int:
        table, column = key
        if table == "orders_table":
            return orphan_keys(tables[table], column, tables[FOREIGN_KEYS[column]]).count()
        return bad_key_rows(tables[table], column).first()[0]

    keys = [(t, k) for t, k in PRIMARY_KEYS.items() if k] + [("orders_table", c) for c in FOREIGN_KEYS]
    violations = dict(zip(keys, in_parallel(broken, keys)))
    longest = dict(zip(TARGET_NAMES, in_parallel(widths, TARGET_NAMES)))
    rows = [(t, f.name, sql_type(f.name, f.dataType.simpleString(), longest[t].get(f.name)), PRIMARY_KEYS[t] == f.name,
             FOREIGN_KEYS.get(f.name) if t == "orders_table" else None, violations.get((t, f.name)))
            for t in TARGET_NAMES for f in CLEAN_SCHEMAS[t].fields]
    return tables["orders_table"].sparkSession.createDataFrame(
        rows, "table_name string, column_name string, sql_type string, primary_key boolean, "
              "references_table string, key_violations bigint")


def statements(plan: list[Row]) -> list[str]:
    """Statements in running order: six tables, five primary keys, and five foreign keys after the load."""
    columns: dict[str, list[str]] = {}
    primary, foreign = [], []
    for row in plan:
        table, column = row["table_name"], row["column_name"]
        columns.setdefault(table, []).append(f'"{column}" {row["sql_type"]}')
        if row["primary_key"]:
            primary.append(f'ALTER TABLE "{table}" ADD PRIMARY KEY ("{column}")')
        if row["references_table"]:
            foreign.append(f'ALTER TABLE "{table}" ADD FOREIGN KEY ("{column}") '
                           f'REFERENCES "{row["references_table"]}" ("{column}")')
    return [f'CREATE TABLE "{t}" ({", ".join(c)})' for t, c in columns.items()] + primary + foreign


def publish_export_plan(spark: SparkSession, tables: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Publish the plan and its statements as ``export_plan`` and ``export_statements``; return the plan."""
    plan = column_plan(tables)
    numbered = spark.createDataFrame(list(enumerate(statements(plan.collect()), 1)), "step int, statement string")
    run_id = new_run_id()
    warehouse.publish(run_id, {name: warehouse.stage(name, table.coalesce(1), run_id)
                               for name, table in (("export_plan", plan), ("export_statements", numbered))})
    return plan
