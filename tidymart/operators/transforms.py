"""Table transforms: ``DataFrame -> DataFrame`` steps the cleaners chain with ``transform``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart.functions.text import NULL_TOKENS, nullify_token


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns by name; names the frame lacks are ignored."""
    return df.drop(*names)


def select_columns(df: DataFrame, names: Iterable[str | Column]) -> DataFrame:
    """Select, order and alias columns."""
    return df.select(*names)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def nullify_tokens(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS,
                   columns: Iterable[str] | None = None) -> DataFrame:
    """Replace null tokens by NULL in every text column (or the given ones), in one projection."""
    targets = set(string_columns(df) if columns is None else columns)
    return df.select(*[nullify_token(F.col(c), tokens).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove columns that are NULL in every row.

    This needs the data: one aggregation counts the non-NULL values of all columns at
    once (partial counts per task, a single tiny final stage), then a projection.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return df.select(*[c for c in df.columns if counts[c] > 0])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows that are NULL in every column."""
    return df.na.drop(how="all")


def drop_incomplete_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Remove rows with a NULL in any column (or in any of ``subset``)."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def dedup_rows(df: DataFrame, unique_row_id: str | None = None) -> DataFrame:
    """Remove rows equal to another in every column, NULL equal to NULL.

    Spark plans this as a partial aggregation per task followed by a final one, so a
    row copied many times is collapsed before the shuffle. When the source declares a
    column that is unique and never NULL (``unique_row_id``), no two rows can be equal
    and the shuffle is skipped altogether.
    """
    if unique_row_id is not None and unique_row_id in df.columns:
        return df
    return df.dropDuplicates()


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Keep rows whose text contains ``text``; a NULL drops the row."""
    return df.filter(F.col(column).contains(text))


def filter_allowlist(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose value is exactly one of ``values``."""
    return df.filter(F.col(column).isin(*list(values)))


def filter_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose value matches the regular expression (anchor it with ``^``)."""
    return df.filter(F.col(column).rlike(pattern))


def set_where(df: DataFrame, condition: Column, column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on rows meeting ``condition``."""
    return df.withColumn(column, F.when(condition, F.lit(value)).otherwise(F.col(column)))


def remap_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values, e.g. ``eeEurope`` by ``Europe``."""
    c = F.col(column)
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == old, new) if expr is None else expr.when(c == old, new)
    return df.withColumn(column, expr.otherwise(c) if expr is not None else c)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns to the given SQL types: NULL for a bad value, or raise with ``strict``."""
    return df.select(*[
        (F.col(c).cast(types[c]) if strict else F.col(c).try_cast(types[c])).alias(c)
        if c in types else F.col(c) for c in df.columns])


def clean_common(df: DataFrame, unique_row_id: str | None = None,
                 distinct: bool = True) -> DataFrame:
    """The shared prelude: null tokens, then duplicate rows, then all-NULL rows.

    ``distinct=False`` keeps repeated rows. Removing copies never changes which distinct
    rows survive the row-wise steps after it, only how often, so consumers that only
    test existence or take distinct values, minima or maxima can skip its shuffle.

    A declared row id (unique and never NULL) means no row can repeat another or be
    NULL everywhere, so both checks are skipped. Besides saving a shuffle, that keeps
    every column out of the plan that a query does not use, so Parquet scans of the
    largest table read only the columns the query needs.
    """
    df = df.transform(nullify_tokens)
    if unique_row_id is not None and unique_row_id in df.columns:
        return df
    if distinct:
        df = df.transform(dedup_rows)
    return df.transform(drop_empty_rows)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates and filling missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
