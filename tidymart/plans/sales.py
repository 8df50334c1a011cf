"""Sales: the fact table joined to its dimensions, and the measures reports share.

Every join is an inner equi-join on a dimension key, so an order line that matches
``k`` rows of a dimension counts ``k`` times and one that matches none is left out.
No side is forced into a broadcast: Spark broadcasts a dimension only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution
re-checks that with runtime sizes) and otherwise runs a sort-merge join, splitting
skewed keys such as the web portal's store code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.retail import line_revenue, round_money

TIME_COLUMNS = ("date_uuid", "date_timestamp", "time_period")
PRODUCT_COLUMNS = ("product_code", "currency", "product_price", "product_name", "category",
                   "weight_class", "still_available")
STORE_COLUMNS = ("store_code", "store_type", "country_code", "locality", "staff_numbers")


def with_times(orders: DataFrame, times: DataFrame) -> DataFrame:
    """Order lines with their sale time and part of the day."""
    return orders.join(times.select(*TIME_COLUMNS), "date_uuid", "inner")


def sales(orders: DataFrame, times: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with sale time and product, plus ``revenue`` = price times quantity."""
    joined = with_times(orders, times).join(products.select(*PRODUCT_COLUMNS),
                                            "product_code", "inner")
    return joined.withColumn("revenue", line_revenue("product_price", "product_quantity"))


def with_stores(df: DataFrame, stores: DataFrame, columns: Iterable[str] = STORE_COLUMNS,
                prefix: str = "") -> DataFrame:
    """Join the store dimension on ``store_code``; other store columns can be prefixed."""
    cols = [F.col(c).alias(prefix + c) if c != "store_code" and prefix else F.col(c)
            for c in columns]
    return df.join(stores.select(*cols), "store_code", "inner")


def orders_count() -> Column:
    return F.count(F.lit(1)).alias("orders")


def units_sum(name: str = "units") -> Column:
    return F.sum(F.col("product_quantity").cast("long")).alias(name)


def revenue_sum(name: str = "revenue") -> Column:
    """Exact decimal revenue, NULL terms skipped, rounded half away from zero to cents."""
    return round_money(F.sum("revenue")).alias(name)


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in the given order; planned as a distributed top-k."""
    return df.orderBy(*order).limit(k)
