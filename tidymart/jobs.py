"""One entry point per job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is a folder holding the six raw sources as ``<name>.parquet``
(``orders_table``, ``date_times``, ``legacy_users``, ``card_details``,
``store_details``, ``product_catalog``). Each job reads and cleans only the sources
it needs, lazily; jobs that publish tables write under the warehouse folder of the
session (see ``tidymart.session.warehouse_dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tidymart.functions.ids import UUID_PATTERN as _UUID
from tidymart.functions.phone import UK_PHONE_PATTERN as _PHONE
from tidymart.operators import quality
from tidymart.operators.cleaners import _sql_date, clean_stores, clean_users, with_clean_tables
from tidymart.operators.joinable import join_columns
from tidymart.operators.transforms import union_by_name
from tidymart.plans import analyses as an
from tidymart.plans import baskets, cards, customers, erasure, history, keys, pseudonyms
from tidymart.plans import export as _export
from tidymart.plans import forecast as _forecast
from tidymart.plans import load as _load
from tidymart.plans import matching as _matching
from tidymart.plans import publish as _publish
from tidymart.plans import reports
from tidymart.plans.rejects import cleaning_rejects as _rejects
from tidymart.plans.rejects import cleaning_rejects_by_rule as _rejects_by_rule
from tidymart.plans.star import CleanStar
from tidymart.plans.star import PublishedStar
from tidymart.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from tidymart.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SOURCE_NAMES, SOURCE_OF, TARGET_NAMES
from tidymart.session import ensure_checkpoint_dir
from tidymart.session import warehouse_dir
from tidymart.sources import jdbc as _jdbc
from tidymart.sources.tables import Sources, source_path
from tidymart.sources.tables import check_sources as _check_sources
from tidymart.sources.warehouse import Warehouse, new_run_id
from tidymart.streaming import loads as _streams


def star(spark: SparkSession, source_dir: str) -> CleanStar:
    """The clean star schema over the raw sources in ``source_dir``."""
    return CleanStar(Sources(spark, source_dir).raw)


# ---- the ten business reports ----

def stores_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical stores per country code, most first."""
    return reports.stores_by_country(star(spark, source_dir).stores)


def top_store_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country with the most physical stores; ties go to the smallest code."""
    return reports.top_store_country(star(spark, source_dir).stores)


def top_store_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` localities with the most physical stores."""
    return reports.top_store_localities(star(spark, source_dir).stores)


def top_sales_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` (month, currency) pairs with the highest revenue, all years pooled."""
    s = star(spark, source_dir)
    return reports.top_sales_months(s.orders, s.times, s.products)


def sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and units on the web against offline stores."""
    s = star(spark, source_dir)
    return reports.sales_by_channel(s.orders, s.stores)


def store_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per store type and their percentage of all lines, most first."""
    s = star(spark, source_dir)
    return reports.store_type_share(s.orders, s.stores)


def top_sales_year_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` (year, month, currency) groups with the highest revenue."""
    s = star(spark, source_dir)
    return reports.top_sales_year_months(s.orders, s.times, s.products)


def staff_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff per country code, web portal staff included, most first."""
    return reports.staff_by_country(star(spark, source_dir).stores)


def country_store_type_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store type and currency for one country's stores, smallest first."""
    s = star(spark, source_dir)
    return reports.country_store_type_sales(s.orders, s.times, s.products, s.stores)


def avg_time_between_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` years with the longest mean time between consecutive sales."""
    return reports.avg_time_between_sales(star(spark, source_dir).times)


# ---- data quality ----



def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`key_violations` of every dimension, stacked."""
    s = star(spark, source_dir)
    keys = {t: k for t, k in PRIMARY_KEYS.items() if k}
    return quality.primary_key_violations({t: s.table(t) for t in keys}, keys)


def orphan_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphans of each fact key (``date_uuid`` ... ``product_code``) against its dimension."""
    s = star(spark, source_dir)
    return quality.orphan_order_keys(s.orders, {c: s.lookup(t) for c, t in FOREIGN_KEYS.items()})


def column_max_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest value, in characters, of each text column; NULL for an all-NULL column."""
    s = star(spark, source_dir)
    return union_by_name([quality.column_max_lengths(s.table(t), t) for t in TARGET_NAMES])


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns."""
    s = star(spark, source_dir)
    return union_by_name([
        quality.numeric_profile(s.stores, "dim_store_details",
                                ["staff_numbers", "longitude", "latitude"]),
        quality.numeric_profile(s.products, "dim_products", ["product_price", "weight"]),
        quality.numeric_profile(s.orders, "orders_table", ["product_quantity"]),
    ])


def find_bad_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-NULL values that are not whole integers, with their row counts."""
    return quality.find_bad_integers(Sources(spark, source_dir).raw("store_details"),
                                     "staff_numbers")


# Raw date columns, per source.
RAW_DATE_COLUMNS = (("legacy_users", "date_of_birth"), ("legacy_users", "join_date"),
                    ("card_details", "date_payment_confirmed"),
                    ("store_details", "opening_date"), ("product_catalog", "date_added"))
# Raw id columns that must hold 8-4-4-4-12 hex ids.
RAW_UUID_COLUMNS = (("legacy_users", "user_uuid"), ("product_catalog", "uuid"),
                    ("date_times", "date_uuid"), ("orders_table", "date_uuid"),
                    ("orders_table", "user_uuid"))


def find_bad_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw date texts no accepted format reads, with their row counts."""
    src = Sources(spark, source_dir)
    return union_by_name([quality.find_bad_dates(src.raw(t), c, t) for t, c in RAW_DATE_COLUMNS])


def invalid_uuid_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw ids without the 8-4-4-4-12 hex shape, with their row counts."""
    src = Sources(spark, source_dir)
    return union_by_name([quality.invalid_uuid_values(src.raw(t), c, t)
                          for t, c in RAW_UUID_COLUMNS])


def phone_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw country code: phones the UK grammar rejects, against all non-NULL phones."""
    return quality.phone_rejects(Sources(spark, source_dir).raw("legacy_users"))


def weight_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw weights (not NULL, not a null token) that give no kilogram value."""
    return quality.weight_parse_failures(Sources(spark, source_dir).raw("product_catalog"))


def null_token_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column: real NULLs, null tokens (any case, untrimmed) and other values."""
    src = Sources(spark, source_dir)
    return union_by_name([quality.null_token_census(src.raw(t), t) for t in SOURCE_NAMES])


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total rows, distinct rows (NULL equal to NULL) and their difference."""
    src = Sources(spark, source_dir)
    return union_by_name([quality.duplicate_rows(src.raw(t), t) for t in SOURCE_NAMES])


def empty_columns_and_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns NULL in every row, and rows NULL in every column, null tokens counting as NULL."""
    src = Sources(spark, source_dir)
    return union_by_name([quality.empty_columns_and_rows(src.raw(t), t) for t in SOURCE_NAMES])


def check_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: present and non-empty, with its row count."""
    return _check_sources(spark, source_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the data-quality jobs: raw sources are views under
# their own names, clean tables come from cleaners.CLEAN_TABLES_SQL.
# ---------------------------------------------------------------------------


_CLEAN_SQL_NAME = {t: ("orders_table_clean" if t == "orders_table" else t) for t in TARGET_NAMES}


def _text_columns(schema) -> list[str]:
    return [f.name for f in schema.fields if f.dataType.typeName() == "string"]


PRIMARY_KEY_VIOLATIONS_SQL = with_clean_tables(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS.items() if k))

ORPHAN_ORDER_KEYS_SQL = with_clean_tables(" UNION ALL ".join(
    f"SELECT level_0, '{c}' AS key_column, {c} AS key_value FROM orders_table_clean o "
    f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t} d WHERE d.{c} = o.{c})"
    for c, t in FOREIGN_KEYS.items()))

COLUMN_MAX_LENGTHS_SQL = with_clean_tables(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {_CLEAN_SQL_NAME[t]}"
    for t in TARGET_NAMES for c in _text_columns(CLEAN_SCHEMAS[t])))

NUMERIC_PROFILE_SQL = with_clean_tables(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
    f"avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM {_CLEAN_SQL_NAME[t]}"
    for t, cols in (("dim_store_details", ["staff_numbers", "longitude", "latitude"]),
                    ("dim_products", ["product_price", "weight"]),
                    ("orders_table", ["product_quantity"])) for c in cols))

FIND_BAD_INTEGERS_SQL = r"""
SELECT staff_numbers AS value, count(*) AS row_count FROM store_details
WHERE staff_numbers IS NOT NULL AND NOT regexp_full_match(staff_numbers, '\s*[+-]?[0-9]+\s*')
GROUP BY staff_numbers"""

FIND_BAD_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
    f"FROM {t} WHERE {c} IS NOT NULL AND {_sql_date(c)} IS NULL GROUP BY {c}"
    for t, c in RAW_DATE_COLUMNS)

INVALID_UUID_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
    f"FROM {t} WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '{_UUID}') GROUP BY {c}"
    for t, c in RAW_UUID_COLUMNS)

PHONE_REJECTS_SQL = f"""
SELECT country_code, rejected, total FROM (
  SELECT country_code,
         count(*) FILTER (WHERE phone_number IS NOT NULL
                          AND NOT regexp_matches(phone_number, '{_PHONE}')) AS rejected,
         count(phone_number) AS total
  FROM legacy_users GROUP BY country_code) t WHERE rejected > 0"""

NULL_TOKEN_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS real_nulls, "
    f"count(*) FILTER (WHERE lower(\"{c}\") IN ('null', 'none', 'nan')) AS token_nulls, "
    f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND lower(\"{c}\") NOT IN ('null', 'none', 'nan'))"
    f" AS non_null_values FROM {t}"
    for t in SOURCE_NAMES for c in _text_columns(RAW_SCHEMAS[t]))

DUPLICATE_RAW_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
    f" AS duplicate_rows"
    for t in SOURCE_NAMES)


def _nt(c: str, schema) -> str:
    if c in _text_columns(schema):
        return f"CASE WHEN lower(\"{c}\") IN ('null', 'none', 'nan') THEN NULL ELSE \"{c}\" END"
    return f'"{c}"'


EMPTY_COLUMNS_AND_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, list_filter([" + ", ".join(
        f"CASE WHEN count({_nt(c, s)}) = 0 THEN '{c}' END" for c in sorted(s.names))
    + "], lambda x: x IS NOT NULL) AS empty_columns, count(*) FILTER (WHERE "
    + " AND ".join(f"{_nt(c, s)} IS NULL" for c in s.names) + f") AS all_null_rows FROM {t}"
    for t, s in RAW_SCHEMAS.items())

CHECK_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_name, count(*) AS row_count, "
    f"CASE WHEN count(*) > 0 THEN 'ok' ELSE 'empty' END AS status FROM {t}"
    for t in SOURCE_NAMES)


# ---- analyses ----



def monthly_revenue_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units and revenue per (year, month, currency) with sales."""
    s = star(spark, source_dir)
    return an.monthly_revenue_by_currency(s.orders, s.times, s.products)


def revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units and revenue per store (with its type and country) and currency."""
    s = star(spark, source_dir)
    return an.revenue_by_store(s.orders, s.times, s.products, s.stores)


def revenue_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per store country, calendar year and currency."""
    s = star(spark, source_dir)
    return an.revenue_by_country_year(s.orders, s.times, s.products, s.stores)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` products with the highest revenue within each currency, ranked 1..k."""
    s = star(spark, source_dir)
    return an.top_products_by_revenue(s.orders, s.times, s.products)


def revenue_by_weight_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per weight class and currency."""
    s = star(spark, source_dir)
    return an.revenue_by_weight_class(s.orders, s.times, s.products)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units and revenue per product category and currency."""
    s = star(spark, source_dir)
    return an.revenue_by_category(s.orders, s.times, s.products)


def yearly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per (year, currency) beside the same currency's revenue a year before."""
    s = star(spark, source_dir)
    return an.yearly_sales_growth(s.orders, s.times, s.products)


def top_localities_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` store localities with the highest revenue within each currency."""
    s = star(spark, source_dir)
    return an.top_localities_by_revenue(s.orders, s.times, s.products, s.stores)


def revenue_per_staff_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per staff member for each store and currency."""
    s = star(spark, source_dir)
    return an.revenue_per_staff_by_store(s.orders, s.times, s.products, s.stores)


def sales_by_user_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per customer country and currency."""
    s = star(spark, source_dir)
    return an.sales_by_user_country(s.orders, s.times, s.products, s.users)


def store_rank_within_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical stores ranked by units sold within their country (ties share a rank)."""
    s = star(spark, source_dir)
    return an.store_rank_within_country(s.orders, s.stores)


def store_type_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per store type within each country, and their share of its lines."""
    s = star(spark, source_dir)
    return an.store_type_share_by_country(s.orders, s.stores)


def product_mix_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and units per sales channel and product weight class."""
    s = star(spark, source_dir)
    return an.product_mix_by_channel(s.orders, s.stores, s.products)


def average_basket_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and mean units per line for each store type."""
    s = star(spark, source_dir)
    return an.average_basket_by_store_type(s.orders, s.stores)


def card_provider_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per card provider and their share of all matched lines."""
    s = star(spark, source_dir)
    return an.card_provider_share(s.orders, s.cards)


def orders_on_expired_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines paid with a card whose expiry month had ended before the sale date."""
    s = star(spark, source_dir)
    return an.orders_on_expired_cards(s.orders, s.times, s.cards)


def card_reuse_across_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card numbers used by two or more customers, with their order lines."""
    return an.card_reuse_across_users(star(spark, source_dir).orders)


def removed_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and units of products the catalog marks as removed."""
    s = star(spark, source_dir)
    return an.removed_product_sales(s.orders, s.products)


def users_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean users whose id appears on no order line."""
    s = star(spark, source_dir)
    return an.users_without_orders(s.lookup("dim_users"), s.orders)


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog products with no order line; available if any of their rows says so."""
    s = star(spark, source_dir)
    return an.products_never_sold(s.lookup("dim_products"), s.orders)


def stores_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with no order line, with their (smallest) store type."""
    s = star(spark, source_dir)
    return an.stores_without_sales(s.lookup("dim_store_details"), s.orders)


def sales_by_time_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and units per part of the day."""
    s = star(spark, source_dir)
    return an.sales_by_time_period(s.orders, s.times)


def sales_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and units per weekday (1 = Monday) and hour."""
    s = star(spark, source_dir)
    return an.sales_by_weekday_hour(s.orders, s.times)


def sales_heatmap_month_time_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per calendar month and part of the day, all years pooled."""
    s = star(spark, source_dir)
    return an.sales_heatmap_month_time_period(s.orders, s.times)


def daily_sales_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order lines and units, with units over the trailing ``window_days`` dates."""
    s = star(spark, source_dir)
    return an.daily_sales_series(s.orders, s.times)


def time_to_next_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale time with the next one in global (timestamp, date_uuid) order and the gap."""
    return an.time_to_next_sale(star(spark, source_dir).times)


def longest_gaps_between_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` longest quiet periods between consecutive sales."""
    return an.longest_gaps_between_sales(star(spark, source_dir).times)


def avg_gap_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean seconds between consecutive sales per store: (latest - earliest) / (sales - 1)."""
    s = star(spark, source_dir)
    return an.avg_gap_by_store(s.orders, s.times)


def user_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: order lines, units, stores used, first and last sale."""
    s = star(spark, source_dir)
    return an.user_order_summary(s.orders, s.times, s.users)


def purchase_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers placed n order lines, for every n that occurs."""
    s = star(spark, source_dir)
    return an.purchase_frequency(s.orders, s.users)


def first_purchase_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from each customer's (earliest) join date to their first sale."""
    s = star(spark, source_dir)
    return an.first_purchase_lag(s.orders, s.times, s.users)


def users_by_country_join_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per country and year of joining."""
    return an.users_by_country_join_year(star(spark, source_dir).lookup("dim_users"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again, per later month."""
    s = star(spark, source_dir)
    return customers.customer_cohort_retention(s.orders, s.times, s.lookup("dim_users"))


def linked_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped over any number of shared payment cards."""
    return customers.linked_customer_groups(star(spark, source_dir).orders)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that the same customers buy, and how much more often than by chance."""
    return baskets.products_bought_together(star(spark, source_dir).orders)


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for every customer, judging by what customers with the same purchases bought."""
    s = star(spark, source_dir)
    return baskets.recommend_products(s.orders, s.lookup("dim_products"))


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's scores for recency, frequency and revenue, per currency."""
    s = star(spark, source_dir)
    return customers.customer_value_scores(s.orders, s.times, s.products)


def impossible_card_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of sales on one card in stores too far apart to travel between them in time."""
    s = star(spark, source_dir)
    stores = clean_stores(cards.signed_coordinates(Sources(spark, source_dir).raw("store_details")), keep_sign=True)
    return cards.impossible_card_use(s.orders, s.times, stores)


def forecast_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units of every store: the past year beside its forecast, and the coming year."""
    s = star(spark, source_dir)
    return _forecast.forecast_store_sales(s.orders, s.times)


def find_join_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which text columns of the raw sources share values, and how well a join on them would do."""
    src = Sources(spark, source_dir)
    return join_columns({name: src.raw(name) for name in SOURCE_NAMES})


def approx_distinct_users_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per year and month (HyperLogLog++ sketches)."""
    s = star(spark, source_dir)
    return an.approx_distinct_users_by_month(s.orders, s.times)


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price quartiles over order lines, per currency (rank error 1/accuracy)."""
    s = star(spark, source_dir)
    return an.approx_price_quantiles(s.orders, s.products)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts."""
    return an.approx_top_products(star(spark, source_dir).orders)


# ---- the load and its outputs ----



def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of one set of sources: a folder named after the source folder under
    ``spark.tidymart.warehouse`` (else under the SQL warehouse). Loads and reports on the
    same sources meet there, and tables built from different sources never mix."""
    name = source_dir.rstrip("/").rsplit("/", 1)[-1] or "sources"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:8]
    return Warehouse(spark, f"{warehouse_dir(spark)}/{name}-{digest}")


def _load_one(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    _load.load_tables(spark, Sources(spark, source_dir).raw, wh, [target])
    return wh.read(target)


def load_dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, check and publish the user dimension; return the published table."""
    return _load_one(spark, source_dir, "dim_users")


def load_dim_card_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, check and publish the card dimension; return the published table."""
    return _load_one(spark, source_dir, "dim_card_details")


def load_dim_store_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, check and publish the store dimension; return the published table."""
    return _load_one(spark, source_dir, "dim_store_details")


def load_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, check and publish the product dimension; return the published table."""
    return _load_one(spark, source_dir, "dim_products")


def load_orders_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, check and publish the fact table; return the published table."""
    return _load_one(spark, source_dir, "orders_table")


def load_dim_date_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, check and publish the sale-time dimension; return the published table."""
    return _load_one(spark, source_dir, "dim_date_times")


def load_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """All six tables; fails early when a source is missing or empty."""
    bad = [r.source_name for r in _check_sources(spark, source_dir).collect() if r.status != "ok"]
    if bad:
        raise ValueError(f"sources missing or empty: {bad}")
    return _load.load_tables(spark, Sources(spark, source_dir).raw,
                             warehouse(spark, source_dir))


# The tables a selective load refreshes by default: the catalogs and the fact table.
SELECTED_TARGETS = ("dim_store_details", "dim_products", "orders_table")


def load_selected_tables(spark: SparkSession, source_dir: str,
                         targets=SELECTED_TARGETS) -> DataFrame:
    """Load only the chosen tables; the audit rows of those tables."""
    return _load.load_tables(spark, Sources(spark, source_dir).raw,
                             warehouse(spark, source_dir), targets)


def resume_load_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continue the newest load that stopped before publishing (or run a fresh one)."""
    return _load.load_tables(spark, Sources(spark, source_dir).raw, warehouse(spark, source_dir),
                             resume=True)


def snapshot_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every chosen source unchanged as ``<target>_raw`` and report its row count."""
    return _load.snapshot_sources(spark, Sources(spark, source_dir).raw,
                                  warehouse(spark, source_dir))


def published_star(spark: SparkSession, source_dir: str) -> PublishedStar:
    """The published star schema, loading it from ``source_dir`` first if it is incomplete."""
    wh = warehouse(spark, source_dir)
    if not all(wh.has(t) for t in TARGET_NAMES):
        _load.load_tables(spark, Sources(spark, source_dir).raw, wh)
    return PublishedStar(wh.read)


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each report as its own table (replacing earlier ones) and count its rows."""
    return _publish.publish_reports(spark, published_star(spark, source_dir),
                                    warehouse(spark, source_dir))


def build_sales_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the wide sales table partitioned by year and month, publish it, return it."""
    return _publish.build_sales_wide_table(spark, star(spark, source_dir),
                                           warehouse(spark, source_dir))


def _beside(spark: SparkSession, source_dir: str, name: str) -> Warehouse:
    """A warehouse of its own for tables that must not replace those of the plain load."""
    return Warehouse(spark, f"{warehouse(spark, source_dir).root}/{name}")


def load_with_enforced_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all six tables with merged dimension keys and a quarantine; the counts per table."""
    return keys.load_with_enforced_keys(spark, Sources(spark, source_dir).raw,
                                        _beside(spark, source_dir, "enforced"))


def dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the dimensions of two deliveries as two versions; what changed between them.

    The second delivery lies in the same folder, each source as ``<name>_next``.
    """
    wh = _beside(spark, source_dir, "history")
    first = history.publish_version(Sources(spark, source_dir).raw, wh)
    second = history.publish_version(lambda name: _next_delivery(spark, source_dir, name), wh)
    return history.dimension_changes(spark, wh, first, second)


def _next_delivery(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(source_path(source_dir, f"{name}_next"))


def link_customers_without_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of two deliveries matched by their personal details alone, as if ids had changed."""
    second = clean_users(_next_delivery(spark, source_dir, "legacy_users"), distinct=False)
    return _matching.link_customers(star(spark, source_dir).lookup("dim_users"), second)


def erase_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish customers, cards and order lines with raw copies, then erase the customers whom the
    next delivery no longer has; the rows deleted and changed per table."""
    raw, wh = Sources(spark, source_dir).raw, _beside(spark, source_dir, "erasure")
    history.publish_version(raw, wh, erasure.ERASED_TABLES)
    _load.snapshot_sources(spark, raw, wh, erasure.ERASED_TABLES)
    remaining = clean_users(_next_delivery(spark, source_dir, "legacy_users"), distinct=False)
    return erasure.erase_customers(spark, wh, wh.read("dim_users").join(remaining, "user_uuid", "left_anti"))


def sales_wide_bucketed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the wide sales table and the sale times in matching buckets; return the sales."""
    wh = warehouse(spark, source_dir)
    name = "bucketed_" + hashlib.sha1(wh.root.encode()).hexdigest()[:8]
    return spark.table(_publish.publish_bucketed_sales(spark, star(spark, source_dir), wh, name)[0])


def publish_pseudonymised_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish order lines, customers and cards under fresh pseudonyms; return the order lines."""
    return pseudonyms.publish_pseudonymised_sales(spark, star(spark, source_dir), warehouse(spark, source_dir))


def export_star_schema_to_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed, keyed layout of the six tables for a relational copy (widths measured).

    Writing it needs a JDBC URL: set ``spark.tidymart.export.url`` (and optionally
    ``spark.tidymart.export.user`` / ``.password``) and the tables are written too.
    """
    s = star(spark, source_dir)
    tables = {t: s.table(t) for t in TARGET_NAMES}
    url = spark.conf.get("spark.tidymart.export.url", None)
    if url:
        props = {k: spark.conf.get(f"spark.tidymart.export.{k}")
                 for k in ("user", "password") if spark.conf.get(f"spark.tidymart.export.{k}", None)}
        _jdbc.export_tables(tables, url, props)
    return _jdbc.export_plan(tables)


def database_export_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish how the six tables would be declared in a database, with the statements; return the columns."""
    s = star(spark, source_dir)
    return _export.publish_export_plan(spark, {t: s.table(t) for t in TARGET_NAMES}, warehouse(spark, source_dir))


# ---- streaming ----



def _stream_paths(spark: SparkSession, name: str, source_dir: str) -> tuple[str, str]:
    """Folders of a stream's output and of its progress. They lie side by side, so another
    application finds the progress that belongs to the output."""
    key = _streams.stream_key(name, source_dir)
    root = f"{warehouse_dir(spark)}/streams"
    return f"{root}/{name}/{key}", f"{root}/_progress/{name}/{key}"


def _publish_stream(spark: SparkSession, source_dir: str, name: str, target: str) -> None:
    """Make the stream's folder the published table. The file sink commits each
    micro-batch atomically, so readers of the published table see whole batches only."""
    wh = warehouse(spark, source_dir)
    if wh.current().get(name) != target:
        wh.publish(new_run_id(), {name: target})


def stream_orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append newly arrived order lines, cleaned and de-duplicated, exactly once."""
    target, ckpt = _stream_paths(spark, "orders_table", source_dir)
    loaded = _streams.orders_load(spark, source_dir, target, ckpt)
    _publish_stream(spark, source_dir, "orders_table", target)
    return loaded


def stream_sale_times_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append newly arrived sale times, cleaned, exactly once."""
    target, ckpt = _stream_paths(spark, "dim_date_times", source_dir)
    loaded = _streams.sale_times_load(spark, source_dir, target, ckpt)
    _publish_stream(spark, source_dir, "dim_date_times", target)
    return loaded


def stream_channel_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep web and offline order-line and unit totals current."""
    result, ckpt = _stream_paths(spark, "channel_totals", source_dir)
    return _streams.channel_totals(spark, source_dir, star(spark, source_dir).stores, result, ckpt)


def stream_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep revenue per year, month and currency current."""
    result, ckpt = _stream_paths(spark, "monthly_revenue", source_dir)
    s = star(spark, source_dir)
    return _streams.monthly_revenue(spark, source_dir, s.times, s.products, result, ckpt)


def stream_sales_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep sales per clock hour current, late rows included."""
    result, ckpt = _stream_paths(spark, "sales_per_hour", source_dir)
    return _streams.sales_per_hour(spark, source_dir, result, ckpt)


def cleaning_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row the six cleaners drop, with the rule that dropped it."""
    src = Sources(spark, source_dir)
    return union_by_name([_rejects(t, src.raw(SOURCE_OF[t])) for t in TARGET_NAMES])


def cleaning_rejects_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows each cleaning rule drops from each raw table, zeros included."""
    src = Sources(spark, source_dir)
    return union_by_name([_rejects_by_rule(t, src.raw(SOURCE_OF[t])) for t in TARGET_NAMES])
