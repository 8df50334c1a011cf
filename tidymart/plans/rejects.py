"""Quarantine: the raw rows a cleaner drops, each with the rule that dropped it.

Rules are tried in cleaning order, so a row is blamed on the first rule that removes
it. Repeated rows are one entry per distinct content with ``copies`` = the number of
dropped copies (one copy survives), which keeps a row copied a million times to one
output row and one partial aggregation.

Output columns: ``table_name``, ``rule``, ``raw_row`` (the raw row as JSON, NULLs
kept) and ``copies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.dates import assemble_timestamp, parse_mixed_date
from tidymart.functions.retail import CURRENCY_PATTERN, currency_symbol
from tidymart.operators.cleaners import STORE_TYPES
from tidymart.operators.transforms import drop_columns, nullify_tokens
from tidymart.operators.transforms import union_by_name
from tidymart.schemas import SOURCE_OF

_RAW = "_raw_row"
# What counts by rule call a rule, where the list of rows has another name for it.
RULE_NAMES = {"all_null": "empty_row", "price_without_currency": "unknown_currency", "incomplete_sale_time": "incomplete_row"}


def _prepare(target: str, raw: DataFrame) -> tuple[DataFrame, bool]:
    """Raw rows as the cleaner sees them just before de-duplication; and whether it de-duplicates."""
    df = raw.withColumn(_RAW, F.to_json(F.struct(*raw.columns),
                                        {"ignoreNullFields": "false"}))
    if target == "dim_users":
        df = (df.transform(drop_columns, ["index"])
                .withColumn("date_of_birth", parse_mixed_date("date_of_birth"))
                .withColumn("join_date", parse_mixed_date("join_date")))
    elif target == "dim_store_details":
        df = df.transform(drop_columns, ["index", "lat"])
    elif target == "dim_products":
        df = df.transform(drop_columns, ["unnamed_0", "Unnamed: 0", "_c0"])
    elif target == "orders_table":
        df = df.transform(drop_columns, ["first_name", "last_name", "col_1", "1", "index"])
    elif target == "dim_date_times":
        df = df.withColumn("date_timestamp",
                           assemble_timestamp("year", "month", "day", "timestamp"))
        return df, False
    text = [c for c, t in df.dtypes if t == "string" and c != _RAW]
    return df.transform(nullify_tokens, columns=text), target != "orders_table"


def _row_rules(target: str, cols: list[str]) -> list[tuple[str, Column]]:
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(c).isNull()
    rules = [("all_null", all_null)]
    if target == "dim_users":
        rules.append(("email_without_at", ~F.coalesce(F.col("email_address").contains("@"),
                                                      F.lit(False))))
    elif target == "dim_card_details":
        rules.append(("expiry_without_slash", ~F.coalesce(F.col("expiry_date").contains("/"),
                                                          F.lit(False))))
    elif target == "dim_store_details":
        rules.append(("unknown_store_type",
                      ~F.coalesce(F.col("store_type").isin(*STORE_TYPES), F.lit(False))))
    elif target == "dim_products":
        rules.append(("price_without_currency",
                      ~F.coalesce(currency_symbol("product_price").rlike(CURRENCY_PATTERN),
                                  F.lit(False))))
    elif target == "dim_date_times":
        rules = [("incomplete_sale_time", F.col("time_period").isNull()
                  | F.col("date_uuid").isNull() | F.col("date_timestamp").isNull())]
    return rules


def cleaning_rejects(target: str, raw: DataFrame) -> DataFrame:
    """Dropped rows of one source, with the rule that dropped them."""
    df, dedups = _prepare(target, raw)
    cols = [c for c in df.columns if c != _RAW]
    if target == "dim_date_times":
        cols = ["time_period", "date_uuid", "date_timestamp"]
    parts = []
    if dedups:
        survivors = df.groupBy(*cols).agg(F.min(_RAW).alias(_RAW), F.count(F.lit(1)).alias("_n"))
        content = F.to_json(F.struct(*cols)).alias("_content")
        stays = survivors.filter("_n > 1").select(content, F.col(_RAW).alias("_stays"))
        survivors = survivors.drop("_n")
        # Copies can differ outside the compared columns, so each raw row is listed.
        copies = df.groupBy(content, _RAW).agg(F.count(F.lit(1)).alias("_n")).join(stays, "_content")
        dropped = F.col("_n") - F.when(F.col(_RAW) == F.col("_stays"), 1).otherwise(0)
        parts.append(copies.select(F.lit("duplicate").alias("rule"), F.col(_RAW).alias("raw_row"),
                                   dropped.alias("copies")).filter("copies > 0"))
    else:
        survivors = df
    blame = None
    for rule, dropped in _row_rules(target, cols):
        blame = F.when(dropped, rule) if blame is None else blame.when(dropped, rule)
    rejected = survivors.withColumn("rule", blame).filter(F.col("rule").isNotNull())
    parts.append(rejected.groupBy("rule", F.col(_RAW).alias("raw_row"))
                 .agg(F.count(F.lit(1)).alias("copies")))
    return union_by_name(parts).select(F.lit(target).alias("table_name"), "rule", "raw_row",
                                       "copies")


def cleaning_rejects_by_rule(target: str, raw: DataFrame) -> DataFrame:
    """How many raw rows each rule of one cleaner drops, in cleaning order; each row counts once.

    Unlike :func:`cleaning_rejects` this keeps no row, so equal rows are combined before they move.
    """
    df, dedups = _prepare(target, raw)
    df = df.drop(_RAW)
    cols = ["time_period", "date_uuid", "date_timestamp"] if target == "dim_date_times" else df.columns
    rules = _row_rules(target, cols)
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")) if dedups else df.withColumn("_n", F.lit(1))
    blame = F.lit(None)
    for rule, dropped in reversed(rules):
        blame = F.when(dropped, rule).otherwise(blame)
    counts = [] if target == "dim_date_times" else [("repeated_row", F.sum(F.col("_n") - 1))]
    counts += [(RULE_NAMES.get(rule, rule), F.count(F.when(F.col("_rule") == rule, 1))) for rule, _ in rules]
    found = F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(n, F.lit(0)).cast("long").alias("rows_dropped"))
                      for name, n in counts])
    return (rows.withColumn("_rule", blame).agg(found.alias("found"))
            .select(F.lit(SOURCE_OF[target]).alias("table_name"), F.inline("found")))
