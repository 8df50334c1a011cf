"""Analyses on the star schema: revenue, channels, cards, customers and timing.

All take clean tables. Aggregations are partial-then-final, rankings run on the
aggregated rows only, and the one global ordering (the next sale) uses the
distributed operator in :mod:`tidymart.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymart.functions.retail import WEB_STORE_TYPE, percentage, sales_channel
from tidymart.operators.ordering import with_next_row
from tidymart.plans.sales import (orders_count, revenue_sum, sales, top_k, units_sum,
                                  with_stores, with_times)

def _year():
    return F.year("date_timestamp").cast("int").alias("year")


def _month():
    return F.month("date_timestamp").cast("int").alias("month")


# ---- revenue ----

def monthly_revenue_by_currency(orders, times, products) -> DataFrame:
    """Orders, units and revenue per (year, month, currency) with sales."""
    return (sales(orders, times, products)
            .groupBy(_year(), _month(), "currency")
            .agg(orders_count(), units_sum(), revenue_sum()))


def revenue_by_store(orders, times, products, stores) -> DataFrame:
    """Orders, units and revenue per store (with its type and country) and currency."""
    joined = with_stores(sales(orders, times, products), stores,
                         ["store_code", "store_type", "country_code"])
    return (joined.groupBy("store_code", "store_type", "country_code", "currency")
            .agg(orders_count(), units_sum(), revenue_sum()))


def revenue_by_country_year(orders, times, products, stores) -> DataFrame:
    """Orders and revenue per store country, calendar year and currency."""
    joined = with_stores(sales(orders, times, products), stores, ["store_code", "country_code"])
    return (joined.groupBy("country_code", _year(), "currency")
            .agg(orders_count(), revenue_sum()))


def top_products_by_revenue(orders, times, products, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue within each currency, ranked 1..k."""
    per_product = (sales(orders, times, products).groupBy("currency", "product_code")
                   .agg(revenue_sum()))
    rank = F.row_number().over(Window.partitionBy("currency").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_code").asc_nulls_last()))
    names = products.groupBy("product_code").agg(F.min("product_name").alias("product_name"))
    ranked = per_product.withColumn("rank", rank).filter(F.col("rank") <= k)
    return (ranked.join(names, "product_code", "left")
            .select("currency", F.col("rank").cast("int"), "product_code", "product_name",
                    "revenue"))


def revenue_by_weight_class(orders, times, products) -> DataFrame:
    """Units and revenue per weight class and currency."""
    return (sales(orders, times, products).groupBy("weight_class", "currency")
            .agg(units_sum(), revenue_sum()))


def revenue_by_category(orders, times, products) -> DataFrame:
    """Orders, units and revenue per product category and currency."""
    return (sales(orders, times, products).groupBy("category", "currency")
            .agg(orders_count(), units_sum(), revenue_sum()))


def yearly_sales_growth(orders, times, products) -> DataFrame:
    """Revenue per (year, currency) beside the same currency's revenue a year before."""
    yearly = (sales(orders, times, products).groupBy(_year(), "currency").agg(revenue_sum()))
    before = yearly.select((F.col("year") + 1).alias("year"), "currency",
                           F.col("revenue").alias("previous_revenue"))
    joined = yearly.join(before, ["year", "currency"], "left")
    change = F.when(F.col("previous_revenue") != 0,
                    (F.col("revenue") - F.col("previous_revenue")).cast("double") * 100.0
                    / F.col("previous_revenue").cast("double"))
    return joined.select(F.col("year").cast("int"), "currency", "revenue", "previous_revenue",
                         change.alias("change_percent"))


def top_localities_by_revenue(orders, times, products, stores, k: int = 5) -> DataFrame:
    """The ``k`` store localities with the highest revenue within each currency."""
    joined = with_stores(sales(orders, times, products), stores, ["store_code", "locality"])
    per_locality = joined.groupBy("currency", "locality").agg(revenue_sum())
    rank = F.row_number().over(Window.partitionBy("currency").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("locality").asc_nulls_last()))
    return (per_locality.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("currency", "rank", "locality", "revenue"))


def revenue_per_staff_by_store(orders, times, products, stores) -> DataFrame:
    """Revenue per staff member for each store and currency."""
    joined = with_stores(sales(orders, times, products), stores, ["store_code"])
    per_store = joined.groupBy("store_code", "currency").agg(revenue_sum())
    staff = stores.groupBy("store_code").agg(F.max("staff_numbers").alias("staff_numbers"))
    per_staff = F.when(F.col("staff_numbers") != 0,
                       F.col("revenue").cast("double") / F.col("staff_numbers").cast("double"))
    return (per_store.join(staff, "store_code", "left")
            .select("store_code", "currency", "revenue", "staff_numbers",
                    per_staff.alias("revenue_per_staff")))


def sales_by_user_country(orders, times, products, users) -> DataFrame:
    """Orders and revenue per customer country and currency."""
    joined = sales(orders, times, products).join(
        users.select("user_uuid", F.col("country_code")), "user_uuid", "inner")
    return joined.groupBy("country_code", "currency").agg(orders_count(), revenue_sum())


# ---- stores and channels ----

def store_rank_within_country(orders, stores, web_store_type: str = WEB_STORE_TYPE) -> DataFrame:
    """Physical stores ranked by units sold within their country (ties share a rank)."""
    physical = stores.filter(F.col("store_type") != web_store_type)
    joined = with_stores(orders, physical, ["store_code", "country_code"])
    units = (joined.groupBy("country_code", "store_code")
             .agg(F.coalesce(F.sum(F.col("product_quantity").cast("long")), F.lit(0))
                  .alias("units")))
    rank = F.rank().over(Window.partitionBy("country_code").orderBy(F.col("units").desc()))
    return units.withColumn("rank", rank.cast("int"))


def store_type_share_by_country(orders, stores) -> DataFrame:
    """Order lines per store type within each country, and their share of its lines."""
    joined = with_stores(orders, stores, ["store_code", "store_type", "country_code"])
    per_type = joined.groupBy("country_code", "store_type").agg(orders_count())
    country_total = F.sum("orders").over(Window.partitionBy("country_code"))
    return per_type.withColumn("percentage", percentage(F.col("orders"), country_total))


def product_mix_by_channel(orders, stores, products) -> DataFrame:
    """Orders and units per sales channel and product weight class."""
    joined = (with_stores(orders, stores, ["store_code", "store_type"])
              .join(products.select("product_code", "weight_class"), "product_code", "inner"))
    return (joined.groupBy(sales_channel("store_type").alias("location"), "weight_class")
            .agg(orders_count(), units_sum()))


def average_basket_by_store_type(orders, stores) -> DataFrame:
    """Order lines and mean units per line for each store type."""
    joined = with_stores(orders, stores, ["store_code", "store_type"])
    return joined.groupBy("store_type").agg(
        orders_count(), F.avg(F.col("product_quantity").cast("double")).alias("mean_quantity"))


# ---- cards ----

def card_provider_share(orders, cards) -> DataFrame:
    """Order lines per card provider and their share of all matched lines."""
    joined = orders.join(cards.select("card_number", "card_provider"), "card_number", "inner")
    per_provider = joined.groupBy("card_provider").agg(orders_count())
    total = F.sum("orders").over(Window.partitionBy())
    return per_provider.withColumn("percentage", percentage(F.col("orders"), total))


# Expiry written as two-digit month (01-12), a slash and a two-digit year.
EXPIRY_PATTERN = r"^(0[1-9]|1[0-2])/([0-9]{2})\z"
# Two-digit expiry years from this value up are 19YY, below it 20YY.
EXPIRY_CENTURY_PIVOT = 50


def card_expiry_end(expiry: str = "expiry_date"):
    """Last valid day of an ``MM/YY`` expiry; NULL for any other text."""
    c = F.col(expiry)
    month = F.regexp_extract(c, EXPIRY_PATTERN, 1).cast("int")
    yy = F.regexp_extract(c, EXPIRY_PATTERN, 2).cast("int")
    year = F.when(yy >= EXPIRY_CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    return F.when(c.rlike(EXPIRY_PATTERN), F.last_day(F.make_date(year, month, F.lit(1))))


def orders_on_expired_cards(orders, times, cards) -> DataFrame:
    """Order lines paid with a card whose expiry month had ended before the sale date."""
    joined = (with_times(orders, times)
              .join(cards.select("card_number", "expiry_date"), "card_number", "inner"))
    return (joined.filter(F.to_date("date_timestamp") > card_expiry_end())
            .select("level_0", "card_number", "expiry_date", "date_timestamp"))


def card_reuse_across_users(orders) -> DataFrame:
    """Card numbers used by two or more customers, with their order lines."""
    return (orders.filter(F.col("card_number").isNotNull()).groupBy("card_number")
            .agg(F.countDistinct("user_uuid").alias("users"), orders_count())
            .filter(F.col("users") >= 2))


# ---- products, users and stores without activity ----

def removed_product_sales(orders, products) -> DataFrame:
    """Order lines and units of products the catalog marks as removed."""
    removed = products.filter(~F.col("still_available")).select("product_code")
    return (orders.join(removed, "product_code", "inner").groupBy("product_code")
            .agg(orders_count(), units_sum()))


def users_without_orders(users, orders) -> DataFrame:
    """Clean users whose id appears on no order line."""
    return (users.select("user_uuid").filter(F.col("user_uuid").isNotNull()).distinct()
            .join(orders.select("user_uuid").distinct(), "user_uuid", "left_anti"))


def products_never_sold(products, orders) -> DataFrame:
    """Catalog products with no order line; available if any of their rows says so."""
    codes = (products.filter(F.col("product_code").isNotNull()).groupBy("product_code")
             .agg(F.bool_or("still_available").alias("still_available")))
    return codes.join(orders.select("product_code").distinct(), "product_code", "left_anti")


def stores_without_sales(stores, orders) -> DataFrame:
    """Stores with no order line, with their (smallest) store type."""
    codes = (stores.filter(F.col("store_code").isNotNull()).groupBy("store_code")
             .agg(F.min("store_type").alias("store_type")))
    return codes.join(orders.select("store_code").distinct(), "store_code", "left_anti")


# ---- time of sale ----

def sales_by_time_period(orders, times) -> DataFrame:
    """Order lines and units per part of the day."""
    return with_times(orders, times).groupBy("time_period").agg(orders_count(), units_sum())


def sales_by_weekday_hour(orders, times) -> DataFrame:
    """Order lines and units per weekday (1 = Monday) and hour."""
    weekday = (F.weekday("date_timestamp") + 1).cast("int").alias("weekday")
    hour = F.hour("date_timestamp").cast("int").alias("hour")
    return with_times(orders, times).groupBy(weekday, hour).agg(orders_count(), units_sum())


def sales_heatmap_month_time_period(orders, times) -> DataFrame:
    """Order lines per calendar month and part of the day, all years pooled."""
    return (with_times(orders, times)
            .groupBy(F.month("date_timestamp").cast("int").alias("month"), "time_period")
            .agg(orders_count()))


def daily_sales_series(orders, times, window_days: int = 7) -> DataFrame:
    """Daily order lines and units, with units over the trailing ``window_days`` dates.

    The trailing total is distributed: each day's row is sent to itself and the next
    ``window_days - 1`` dates, and one aggregation per date gives both the day's own
    counts and the trailing sum; dates without sales of their own are dropped. No
    single-partition window is involved.
    """
    daily = (with_times(orders, times)
             .groupBy(F.to_date("date_timestamp").alias("day"))
             .agg(orders_count(),
                  F.coalesce(F.sum(F.col("product_quantity").cast("long")), F.lit(0))
                  .alias("units")))
    spread = daily.select(
        "day", "orders", "units",
        F.explode(F.sequence(F.col("day"), F.date_add("day", window_days - 1))).alias("sale_date"))
    own = F.col("sale_date") == F.col("day")
    return (spread.groupBy("sale_date")
            .agg(F.max(F.when(own, F.col("orders"))).alias("orders"),
                 F.max(F.when(own, F.col("units"))).alias("units"),
                 F.sum("units").cast("long").alias("units_7d"))
            .filter(F.col("orders").isNotNull()))


def time_to_next_sale(times) -> DataFrame:
    """Every sale time with the next one in global (timestamp, date_uuid) order and the gap."""
    nxt = with_next_row(times.select("date_uuid", "date_timestamp"),
                        ["date_timestamp", "date_uuid"], ["date_timestamp"])
    return nxt.select("date_uuid", "date_timestamp",
                      F.col("next_date_timestamp").alias("next_timestamp"),
                      F.timestamp_diff("SECOND", F.col("date_timestamp"),
                                       F.col("next_date_timestamp")).alias("gap_seconds"))


def longest_gaps_between_sales(times, k: int = 10) -> DataFrame:
    """The ``k`` longest quiet periods between consecutive sales."""
    gaps = (time_to_next_sale(times).filter(F.col("next_timestamp").isNotNull())
            .select(F.col("date_timestamp").alias("sale_time"),
                    F.col("next_timestamp").alias("next_sale_time"), "gap_seconds"))
    return top_k(gaps, k, F.col("gap_seconds").desc(), F.col("sale_time").asc())


def avg_gap_by_store(orders, times) -> DataFrame:
    """Mean seconds between consecutive sales per store: (latest - earliest) / (sales - 1)."""
    per_store = (with_times(orders, times).groupBy("store_code")
                 .agg(orders_count().alias("sales"), F.min("date_timestamp").alias("lo"),
                      F.max("date_timestamp").alias("hi")))
    span = F.timestamp_diff("MICROSECOND", F.col("lo"), F.col("hi")).cast("double") / 1e6
    return per_store.select("store_code", "sales",
                            F.when(F.col("sales") > 1, span / (F.col("sales") - 1))
                            .alias("mean_gap_seconds"))


# ---- customers ----

def user_order_summary(orders, times, users) -> DataFrame:
    """Per customer: order lines, units, stores used, first and last sale."""
    joined = with_times(orders, times).join(users.select("user_uuid"), "user_uuid", "inner")
    return joined.groupBy("user_uuid").agg(
        orders_count(), units_sum(), F.countDistinct("store_code").alias("stores"),
        F.min("date_timestamp").alias("first_sale"), F.max("date_timestamp").alias("last_sale"))


def purchase_frequency(orders, users) -> DataFrame:
    """How many customers placed n order lines, for every n that occurs."""
    per_user = (orders.join(users.select("user_uuid"), "user_uuid", "inner")
                .groupBy("user_uuid").agg(F.count(F.lit(1)).alias("orders_per_user")))
    return per_user.groupBy("orders_per_user").agg(F.count(F.lit(1)).alias("users"))


def first_purchase_lag(orders, times, users) -> DataFrame:
    """Days from each customer's (earliest) join date to their first sale."""
    first = user_order_summary(orders, times, users).select("user_uuid", "first_sale")
    joined_on = users.groupBy("user_uuid").agg(F.min("join_date").alias("join_date"))
    return (first.join(joined_on, "user_uuid", "left")
            .select("user_uuid", "join_date", "first_sale",
                    F.datediff(F.to_date("first_sale"), F.col("join_date"))
                    .cast("int").alias("days_to_first_sale")))


def users_by_country_join_year(users) -> DataFrame:
    """Distinct customers per country and year of joining."""
    return (users.groupBy("country_code", F.year("join_date").cast("int").alias("join_year"))
            .agg(F.countDistinct("user_uuid").alias("users")))


# ---- approximate answers, for very large inputs ----

def approx_distinct_users_by_month(orders, times, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per year and month (HyperLogLog++ sketches)."""
    return (with_times(orders, times).groupBy(_year(), _month())
            .agg(F.approx_count_distinct("user_uuid", relative_sd).alias("distinct_users"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "distinct_users"))


def approx_price_quantiles(orders, products, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles over order lines, per currency (rank error 1/accuracy)."""
    joined = (orders.join(products.select("product_code", "currency", "product_price"),
                          "product_code", "inner")
              .filter(F.col("product_price").isNotNull()))
    q = F.percentile_approx("product_price", [0.25, 0.5, 0.75], accuracy)
    return (joined.groupBy("currency").agg(orders_count().alias("lines"), q.alias("q"))
            .select("currency", "lines",
                    *[F.get("q", i).cast("decimal(12,2)").alias(n)
                      for i, n in enumerate(["q25", "q50", "q75"])]))


def approx_top_products(orders, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counting per product is one partial aggregation whose output is one row per product
    code, so exact counts cost no more than a sketch here; the threshold is applied
    against the total of those aggregated rows.
    """
    per_product = orders.groupBy("product_code").agg(orders_count())
    # NULL codes included, so this is every line.
    total_lines = per_product.agg(F.sum("orders")).scalar()
    return per_product.filter(F.col("product_code").isNotNull() & (F.col("orders") >= total_lines * share))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the clean tables of
# tidymart.operators.cleaners.CLEAN_TABLES_SQL, used by the tests. Row-level
# windows (lag, lead) serve as brute-force checks of the distributed versions.
# ---------------------------------------------------------------------------

_S = """orders_table_clean o
    JOIN dim_date_times dt ON dt.date_uuid = o.date_uuid
    JOIN dim_products p ON p.product_code = o.product_code"""
_SS = _S + "\n    JOIN dim_store_details s ON s.store_code = o.store_code"
_REV = "CAST(round(sum(p.product_price * o.product_quantity), 2) AS DECIMAL(38,2))"
_Y = "CAST(year(dt.date_timestamp) AS INTEGER)"
_M = "CAST(month(dt.date_timestamp) AS INTEGER)"
_OT = """orders_table_clean o JOIN dim_date_times dt ON dt.date_uuid = o.date_uuid"""
_OS = """orders_table_clean o JOIN dim_store_details s ON s.store_code = o.store_code"""

MONTHLY_REVENUE_BY_CURRENCY_SQL = f"""
SELECT {_Y} AS year, {_M} AS month, p.currency, count(*) AS orders,
       sum(o.product_quantity) AS units, {_REV} AS revenue
FROM {_S} GROUP BY ALL"""

REVENUE_BY_STORE_SQL = f"""
SELECT s.store_code, s.store_type, s.country_code, p.currency, count(*) AS orders,
       sum(o.product_quantity) AS units, {_REV} AS revenue
FROM {_SS} GROUP BY ALL"""

REVENUE_BY_COUNTRY_YEAR_SQL = f"""
SELECT s.country_code, {_Y} AS year, p.currency, count(*) AS orders, {_REV} AS revenue
FROM {_SS} GROUP BY ALL"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT currency, rank, product_code,
       (SELECT min(product_name) FROM dim_products d WHERE d.product_code = r.product_code)
         AS product_name, revenue
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY currency
             ORDER BY revenue DESC NULLS LAST, product_code NULLS LAST) AS INTEGER) AS rank
      FROM (SELECT p.currency, o.product_code, {_REV} AS revenue FROM {_S} GROUP BY ALL) a) r
WHERE rank <= 10"""

REVENUE_BY_WEIGHT_CLASS_SQL = f"""
SELECT p.weight_class, p.currency, sum(o.product_quantity) AS units, {_REV} AS revenue
FROM {_S} GROUP BY ALL"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT p.category, p.currency, count(*) AS orders, sum(o.product_quantity) AS units,
       {_REV} AS revenue
FROM {_S} GROUP BY ALL"""

YEARLY_SALES_GROWTH_SQL = f"""
SELECT * FROM (
  WITH y AS (SELECT {_Y} AS year, p.currency, {_REV} AS revenue FROM {_S} GROUP BY ALL)
  SELECT a.year, a.currency, a.revenue, b.revenue AS previous_revenue,
         CASE WHEN b.revenue <> 0
              THEN 100.0 * CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE)
         END AS change_percent
  FROM y a LEFT JOIN y b ON b.year = a.year - 1 AND b.currency = a.currency)"""

TOP_LOCALITIES_BY_REVENUE_SQL = f"""
SELECT currency, rank, locality, revenue
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY currency
             ORDER BY revenue DESC NULLS LAST, locality NULLS LAST) AS INTEGER) AS rank
      FROM (SELECT p.currency, s.locality, {_REV} AS revenue FROM {_SS} GROUP BY ALL) a) r
WHERE rank <= 5"""

REVENUE_PER_STAFF_BY_STORE_SQL = f"""
SELECT r.store_code, r.currency, r.revenue, st.staff_numbers,
       CASE WHEN st.staff_numbers <> 0 THEN CAST(r.revenue AS DOUBLE) / st.staff_numbers END
         AS revenue_per_staff
FROM (SELECT o.store_code, p.currency, {_REV} AS revenue FROM {_SS} GROUP BY ALL) r
LEFT JOIN (SELECT store_code, max(staff_numbers) AS staff_numbers
           FROM dim_store_details GROUP BY store_code) st ON st.store_code = r.store_code"""

SALES_BY_USER_COUNTRY_SQL = f"""
SELECT u.country_code, p.currency, count(*) AS orders, {_REV} AS revenue
FROM {_S} JOIN dim_users u ON u.user_uuid = o.user_uuid GROUP BY ALL"""

STORE_RANK_WITHIN_COUNTRY_SQL = f"""
SELECT country_code, store_code, units,
       CAST(rank() OVER (PARTITION BY country_code ORDER BY units DESC) AS INTEGER) AS rank
FROM (SELECT s.country_code, s.store_code, coalesce(sum(o.product_quantity), 0) AS units
      FROM {_OS} WHERE s.store_type <> 'Web Portal' GROUP BY ALL) u"""

STORE_TYPE_SHARE_BY_COUNTRY_SQL = f"""
SELECT country_code, store_type, orders,
       CAST(round(100.0 * orders / sum(orders) OVER (PARTITION BY country_code), 2)
            AS DECIMAL(38,2)) AS percentage
FROM (SELECT s.country_code, s.store_type, count(*) AS orders FROM {_OS} GROUP BY ALL) t"""

PRODUCT_MIX_BY_CHANNEL_SQL = f"""
SELECT CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location,
       p.weight_class, count(*) AS orders, sum(o.product_quantity) AS units
FROM {_OS} JOIN dim_products p ON p.product_code = o.product_code GROUP BY ALL"""

AVERAGE_BASKET_BY_STORE_TYPE_SQL = f"""
SELECT s.store_type, count(*) AS orders, avg(o.product_quantity) AS mean_quantity
FROM {_OS} GROUP BY ALL"""

CARD_PROVIDER_SHARE_SQL = """
SELECT card_provider, orders,
       CAST(round(100.0 * orders / sum(orders) OVER (), 2) AS DECIMAL(38,2)) AS percentage
FROM (SELECT c.card_provider, count(*) AS orders
      FROM orders_table_clean o JOIN dim_card_details c ON c.card_number = o.card_number
      GROUP BY ALL) t"""

ORDERS_ON_EXPIRED_CARDS_SQL = f"""
SELECT o.level_0, o.card_number, c.expiry_date, dt.date_timestamp
FROM {_OT} JOIN dim_card_details c ON c.card_number = o.card_number
WHERE regexp_full_match(c.expiry_date, '(0[1-9]|1[0-2])/[0-9]{{2}}')
  AND CAST(dt.date_timestamp AS DATE) > last_day(make_date(
        CASE WHEN CAST(right(c.expiry_date, 2) AS INTEGER) >= 50
             THEN 1900 ELSE 2000 END + CAST(right(c.expiry_date, 2) AS INTEGER),
        CAST(left(c.expiry_date, 2) AS INTEGER), 1))"""

CARD_REUSE_ACROSS_USERS_SQL = """
SELECT card_number, count(DISTINCT user_uuid) AS users, count(*) AS orders
FROM orders_table_clean WHERE card_number IS NOT NULL GROUP BY card_number
HAVING count(DISTINCT user_uuid) >= 2"""

REMOVED_PRODUCT_SALES_SQL = """
SELECT o.product_code, count(*) AS orders, sum(o.product_quantity) AS units
FROM orders_table_clean o JOIN dim_products p ON p.product_code = o.product_code
WHERE NOT p.still_available GROUP BY o.product_code"""

USERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT user_uuid FROM dim_users u WHERE user_uuid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM orders_table_clean o WHERE o.user_uuid = u.user_uuid)"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_code, bool_or(still_available) AS still_available FROM dim_products p
WHERE product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM orders_table_clean o WHERE o.product_code = p.product_code)
GROUP BY product_code"""

STORES_WITHOUT_SALES_SQL = """
SELECT store_code, min(store_type) AS store_type FROM dim_store_details s
WHERE store_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM orders_table_clean o WHERE o.store_code = s.store_code)
GROUP BY store_code"""

SALES_BY_TIME_PERIOD_SQL = f"""
SELECT dt.time_period, count(*) AS orders, sum(o.product_quantity) AS units
FROM {_OT} GROUP BY ALL"""

SALES_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(isodow(dt.date_timestamp) AS INTEGER) AS weekday,
       CAST(hour(dt.date_timestamp) AS INTEGER) AS hour,
       count(*) AS orders, sum(o.product_quantity) AS units
FROM {_OT} GROUP BY ALL"""

SALES_HEATMAP_MONTH_TIME_PERIOD_SQL = f"""
SELECT {_M} AS month, dt.time_period, count(*) AS orders FROM {_OT} GROUP BY ALL"""

DAILY_SALES_SERIES_SQL = f"""
SELECT d.sale_date, d.orders, d.units,
       (SELECT sum(e.units) FROM (SELECT CAST(dt.date_timestamp AS DATE) AS sale_date,
                                         coalesce(sum(o.product_quantity), 0) AS units
                                  FROM {_OT} GROUP BY ALL) e
        WHERE e.sale_date BETWEEN d.sale_date - INTERVAL 6 DAY AND d.sale_date) AS units_7d
FROM (SELECT CAST(dt.date_timestamp AS DATE) AS sale_date, count(*) AS orders,
             coalesce(sum(o.product_quantity), 0) AS units
      FROM {_OT} GROUP BY ALL) d"""

TIME_TO_NEXT_SALE_SQL = """
SELECT date_uuid, date_timestamp, next_timestamp,
       date_diff('second', date_timestamp, next_timestamp) AS gap_seconds
FROM (SELECT date_uuid, date_timestamp,
             lead(date_timestamp) OVER (ORDER BY date_timestamp, date_uuid) AS next_timestamp
      FROM dim_date_times) t"""

LONGEST_GAPS_BETWEEN_SALES_SQL = f"""
SELECT date_timestamp AS sale_time, next_timestamp AS next_sale_time, gap_seconds
FROM ({TIME_TO_NEXT_SALE_SQL}) g WHERE next_timestamp IS NOT NULL
ORDER BY gap_seconds DESC, sale_time LIMIT 10"""

AVG_GAP_BY_STORE_SQL = f"""
SELECT store_code, count(*) AS sales, avg(gap) AS mean_gap_seconds
FROM (SELECT o.store_code,
             epoch(dt.date_timestamp) - epoch(lag(dt.date_timestamp) OVER (
                 PARTITION BY o.store_code ORDER BY dt.date_timestamp)) AS gap
      FROM {_OT}) g GROUP BY store_code"""

USER_ORDER_SUMMARY_SQL = f"""
SELECT o.user_uuid, count(*) AS orders, sum(o.product_quantity) AS units,
       count(DISTINCT o.store_code) AS stores, min(dt.date_timestamp) AS first_sale,
       max(dt.date_timestamp) AS last_sale
FROM {_OT} JOIN dim_users u ON u.user_uuid = o.user_uuid GROUP BY o.user_uuid"""

PURCHASE_FREQUENCY_SQL = """
SELECT n AS orders_per_user, count(*) AS users
FROM (SELECT o.user_uuid, count(*) AS n
      FROM orders_table_clean o JOIN dim_users u ON u.user_uuid = o.user_uuid
      GROUP BY o.user_uuid) t GROUP BY n"""

FIRST_PURCHASE_LAG_SQL = f"""
SELECT f.user_uuid, j.join_date, f.first_sale,
       CAST(date_diff('day', j.join_date, CAST(f.first_sale AS DATE)) AS INTEGER)
         AS days_to_first_sale
FROM (SELECT o.user_uuid, min(dt.date_timestamp) AS first_sale
      FROM {_OT} JOIN dim_users u ON u.user_uuid = o.user_uuid GROUP BY o.user_uuid) f
JOIN (SELECT user_uuid, min(join_date) AS join_date FROM dim_users GROUP BY user_uuid) j
  ON j.user_uuid = f.user_uuid"""

USERS_BY_COUNTRY_JOIN_YEAR_SQL = """
SELECT country_code, CAST(year(join_date) AS INTEGER) AS join_year,
       count(DISTINCT user_uuid) AS users
FROM dim_users GROUP BY ALL"""

APPROX_TOP_PRODUCTS_SQL = """
SELECT product_code, orders FROM (
  SELECT product_code, count(*) AS orders, sum(count(*)) OVER () AS n
  FROM orders_table_clean GROUP BY product_code) t
WHERE product_code IS NOT NULL AND orders >= 0.01 * n"""

EXACT_DISTINCT_USERS_BY_MONTH_SQL = f"""
SELECT {_Y} AS year, {_M} AS month, count(DISTINCT o.user_uuid) AS distinct_users
FROM {_OT} GROUP BY ALL"""

EXACT_PRICE_RANKS_SQL = """
SELECT p.currency, p.product_price
FROM orders_table_clean o JOIN dim_products p ON p.product_code = o.product_code
WHERE p.product_price IS NOT NULL"""

SALES_PER_HOUR_SQL = """
SELECT date_trunc('hour', date_timestamp) AS window_start, count(*) AS sales
FROM dim_date_times GROUP BY ALL"""
