"""Data-quality checks and profiles: key checks, text widths, bad values, null tokens.

Every check returns a DataFrame of findings rather than raising, so a load can stage,
check and only then publish. Each one is a single pass per table with partial
aggregation; none gathers a table into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart.functions.dates import is_bad_date
from tidymart.functions.ids import is_integer_text, is_uuid
from tidymart.functions.phone import is_uk_phone
from tidymart.functions.text import is_null_token, nullify_token
from tidymart.functions.weights import weight_to_kg
from tidymart.operators.transforms import string_columns, union_by_name
from tidymart.staging import stored


def _value_counts(df: DataFrame, column: str, bad: Column, labels: Mapping[str, str],
                  value_name: str = "value") -> DataFrame:
    found = (df.filter(F.col(column).isNotNull() & bad)
             .groupBy(F.col(column).alias(value_name))
             .agg(F.count(F.lit(1)).alias("row_count")))
    return found.select(*[F.lit(v).alias(k) for k, v in labels.items()], value_name, "row_count")


def _unpivot(one_row: DataFrame, id_cols: list[str], names: list[str], value_cols: list[str],
             prefix_sep: str = "__") -> DataFrame:
    """Turn the one-row ``<column>__<measure>`` aggregate into one row per column."""
    structs = [F.struct(F.lit(n).alias("column_name"),
                        *[F.col(f"{n}{prefix_sep}{v}").alias(v) for v in value_cols])
               for n in names]
    return (one_row.select(*id_cols, F.explode(F.array(*structs)).alias("m"))
            .select(*id_cols, "m.*"))


# ---- keys ----

def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select(F.lit(table_name).alias("table_name"),
                    F.col("key_value").cast("string"), "row_count"))


def primary_key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """:func:`key_violations` of every dimension, stacked."""
    return union_by_name([key_violations(tables[t], k, t) for t, k in keys.items()])


def orphan_keys(fact: DataFrame, column: str, dimension: DataFrame, row_id: str = "level_0",
                dimension_key: str | None = None) -> DataFrame:
    """Fact rows whose non-NULL key has no row in the dimension (a left anti join)."""
    dim_key = dimension_key or column
    keys = dimension.select(F.col(dim_key).alias(column))
    return (fact.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
            .select(row_id, F.lit(column).alias("key_column"),
                    F.col(column).alias("key_value")))


def orphan_order_keys(orders: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Orphans of each fact key (``date_uuid`` ... ``product_code``) against its dimension."""
    return union_by_name([orphan_keys(orders, col, dim) for col, dim in dimensions.items()])


def orphan_row_count(orders: DataFrame, dimensions: Mapping[str, DataFrame],
                     row_id: str = "level_0", row_id_unique: bool = True) -> DataFrame:
    """One row, ``orphan_rows``: fact rows with at least one orphan key.

    With a unique row id each key is checked by its own anti join that moves only
    (row id, key), and the orphan row ids, a small set, are counted once. Without one,
    each row carries one flag and the keys not yet looked up through the joins.
    """
    if row_id_unique:
        orphans = orphan_order_keys(orders, dimensions) if row_id == "level_0" else \
            union_by_name([orphan_keys(orders, c, d, row_id) for c, d in dimensions.items()])
        return orphans.agg(F.countDistinct(row_id).alias("orphan_rows"))
    flagged = orders.select(*dimensions, F.lit(False).alias("orphan"))
    for col, dim in dimensions.items():
        keys = dim.select(F.col(col).alias("_key")).distinct().withColumn("_hit", F.lit(True))
        orphan = F.col("orphan") | (F.col(col).isNotNull() & F.col("_hit").isNull())
        flagged = (flagged.join(keys, F.col(col) == F.col("_key"), "left").withColumn("orphan", orphan)
                   .drop(col, "_key", "_hit"))
    return flagged.agg(F.count(F.when(F.col("orphan"), 1)).alias("orphan_rows"))


# ---- sizes and profiles ----

def column_max_lengths(df: DataFrame, table_name: str) -> DataFrame:
    """Longest value, in characters, of each text column; NULL for an all-NULL column."""
    names = string_columns(df)
    if not names:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, max_length int")
    one = df.agg(*[F.max(F.length(c)).cast("int").alias(f"{c}__max_length") for c in names])
    return _unpivot(one.withColumn("table_name", F.lit(table_name)), ["table_name"], names,
                    ["max_length"])


NUMERIC_MEASURES = ["non_null", "mean", "stddev", "min", "q25", "q50", "q75", "max"]
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def quartiles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """(column_name, q25, q50, q75) of numeric columns, exact at any number of values.

    Quartiles interpolate linearly between closest ranks (1, 2, 3, 4 give a median of 2.5).
    The different values are counted and range-ordered; totals per range tell which ranges
    hold the wanted ranks, and only these are numbered. A column without values has no row.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                       for c in columns])
    counted = (df.select(F.explode(values).alias("v")).select("v.*").filter("value IS NOT NULL")
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    ranged = stored(counted.repartitionByRange("column_name", "value")
                    .withColumn("part", F.spark_partition_id()), "value-counts")
    column = Window.partitionBy("column_name")
    parts = (ranged.groupBy("column_name", "part").agg(F.sum("n").alias("size"))
             .withColumns({"total": F.sum("size").over(column),
                           "before": F.sum("size").over(column.orderBy("part")) - F.col("size")}))
    measure = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(q).alias("q")) for m, q in QUARTILES.items()])
    place = F.col("m.q") * (F.col("total") - 1)
    ranks = (parts.select("*", F.explode(measure).alias("m"))
             .select("column_name", "part", "before", "size", "m.measure", place.alias("place"))
             .filter("ceil(place) >= before AND floor(place) < before + size"))
    needed = ranged.join(ranks.select("column_name", "part", "before").distinct(), ["column_name", "part"])
    upto = F.sum("n").over(Window.partitionBy("column_name", "part").orderBy("value"))
    numbered = needed.withColumn("end", F.col("before") + upto).drop("before")
    low, high = [(rank >= F.col("end") - F.col("n")) & (rank < F.col("end"))
                 for rank in (F.floor("place"), F.ceil("place"))]
    share = F.col("place") - F.floor("place")
    found = (numbered.join(ranks, ["column_name", "part"]).groupBy("column_name", "measure")
             .agg(F.max(F.when(low, F.col("value"))).alias("low"), F.max(F.when(high, F.col("value"))).alias("high"),
                  F.max(share).alias("share")))
    value = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
        (1 - F.col("share")) * F.col("low") + F.col("share") * F.col("high"))
    return found.groupBy("column_name").agg(*[F.max(F.when(F.col("measure") == m, value)).alias(m) for m in QUARTILES])


def numeric_profile(df: DataFrame, table_name: str, columns: Iterable[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns."""
    profile = profile_table(df.select(*[F.col(c).cast("double").alias(c) for c in columns]), table_name)
    return profile.select("table_name", "column_name", *NUMERIC_MEASURES)


# ---- bad raw values ----

def find_bad_integers(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values that are not whole integers, with their row counts."""
    return _value_counts(df, column, ~is_integer_text(F.col(column)), {})


def find_bad_dates(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Distinct raw date texts no accepted format reads, with their row counts."""
    return _value_counts(df, column, is_bad_date(F.col(column)),
                         {"table_name": table_name, "column_name": column})


def invalid_uuid_values(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Distinct raw ids without the 8-4-4-4-12 hex shape, with their row counts."""
    return _value_counts(df, column, ~is_uuid(F.col(column)),
                         {"table_name": table_name, "column_name": column})


def phone_rejects(users: DataFrame, phone: str = "phone_number",
                  group: str = "country_code") -> DataFrame:
    """Per raw country code: phones the UK grammar rejects, against all non-NULL phones."""
    present = F.col(phone).isNotNull()
    counts = users.groupBy(group).agg(
        F.count(F.when(present & ~is_uk_phone(F.col(phone)), 1)).alias("rejected"),
        F.count(F.when(present, 1)).alias("total"))
    return counts.filter(F.col("rejected") > 0)


def weight_parse_failures(products: DataFrame, column: str = "weight") -> DataFrame:
    """Distinct raw weights (not NULL, not a null token) that give no kilogram value."""
    c = F.col(column)
    bad = ~is_null_token(c) & weight_to_kg(c).isNull()
    return _value_counts(products, column, bad, {}, value_name=column)


# ---- raw table census ----

def null_token_census(df: DataFrame, table_name: str) -> DataFrame:
    """Per text column: real NULLs, null tokens (any case, untrimmed) and other values."""
    names = string_columns(df)
    aggs = []
    for c in names:
        col = F.col(c)
        aggs += [F.count(F.when(col.isNull(), 1)).alias(f"{c}__real_nulls"),
                 F.count(F.when(is_null_token(col), 1)).alias(f"{c}__token_nulls"),
                 F.count(F.when(col.isNotNull() & ~is_null_token(col), 1))
                 .alias(f"{c}__non_null_values")]
    one = df.agg(*aggs).withColumn("table_name", F.lit(table_name))
    return _unpivot(one, ["table_name"], names, ["real_nulls", "token_nulls", "non_null_values"])


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Total rows, distinct rows (NULL equal to NULL) and their difference.

    One grouping over all columns with partial aggregation, so heavy copies collapse
    in each task before the shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("long").alias("total_rows"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("total_rows"), F.lit(0)).alias("total_rows"), "distinct_rows",
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).alias("duplicate_rows"))


def empty_columns_and_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Columns NULL in every row, and rows NULL in every column, null tokens counting as NULL."""
    text = set(string_columns(df))
    cols = {c: (nullify_token(F.col(c)) if c in text else F.col(c)) for c in df.columns}
    all_null = F.lit(True)
    for c in cols.values():
        all_null = all_null & c.isNull()
    one = df.agg(*[F.count(v).alias(f"{c}__n") for c, v in cols.items()],
                 F.count(F.when(all_null, 1)).alias("all_null_rows"))
    names = sorted(df.columns)
    empty = F.filter(F.array(*[F.when(F.col(f"{c}__n") == 0, F.lit(c)) for c in names]),
                     lambda x: x.isNotNull())
    return one.select(F.lit(table_name).alias("table_name"),
                      empty.cast(T.ArrayType(T.StringType())).alias("empty_columns"),
                      "all_null_rows")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Every column's Spark type and non-NULL count, and for numeric columns the mean,
    sample deviation, min, quartiles and max."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    aggs = [F.count(F.col(c)).alias(f"{c}__non_null") for c in df.columns]
    for c in numeric:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__stddev"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    types = dict(df.dtypes)
    none = F.lit(None).cast("double")
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                     F.col(f"{c}__non_null").alias("non_null"),
                     *[(F.col(f"{c}__{m}") if c in numeric else none).alias(m)
                       for m in ("mean", "stddev", "min", "max")]) for c in df.columns]
    one = df.agg(*aggs).select(F.explode(F.array(*rows)).alias("p")).select("p.*")
    if numeric:
        one = one.join(quartiles(df, numeric), "column_name", "left")
    else:
        one = one.withColumns(dict.fromkeys(QUARTILES, none))
    return one.select(F.lit(table_name).alias("table_name"), "column_name", "data_type", *NUMERIC_MEASURES)
