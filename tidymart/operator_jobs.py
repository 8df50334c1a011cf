"""Each operator of the library run on the whole table it exists for.

``op(spark, source_dir) -> DataFrame``: the raw sources are read from ``source_dir``
as in :mod:`tidymart.jobs`, and one operator (a transform, a filter, a join, a
column function or a cleaner) is applied to every row of the table it was built for,
such as card numbers stripped of ``?`` and ``.`` or store coordinates reduced to
their digits. They show each building block on real input and are what the tests
compare against reference SQL one operator at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart import functions as fn
from tidymart.functions.retail import CURRENCY_PATTERN, WEB_STORE_TYPE
from tidymart.operators import quality, transforms
from tidymart.functions.phone import UK_PHONE_PATTERN
from tidymart.operators.cleaners import (CONTINENT_FIXES, STORE_TYPES, _sql_date, _sql_numeric,
                                         _sql_token, with_clean_tables)
from tidymart.operators.transforms import union_by_name
from tidymart.plans.star import CleanStar
from tidymart.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, TARGET_NAMES
from tidymart.sources.tables import Sources


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return Sources(spark, source_dir).raw(name)


def _star(spark: SparkSession, source_dir: str) -> CleanStar:
    return CleanStar(Sources(spark, source_dir).raw)


# ---- projections and filters ----

def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines without the leftover name, ``col_1`` and ``index`` columns."""
    return transforms.drop_columns(_raw(spark, source_dir, "orders_table"),
                                   ["first_name", "last_name", "col_1", "index"])


def select_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store responses as the ten columns of the store dimension, in its order."""
    return transforms.select_columns(_raw(spark, source_dir, "store_details"),
                                     CLEAN_SCHEMAS["dim_store_details"].fieldNames())


def nullify_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users with ``null``/``none``/``nan`` text replaced by NULL in every text column."""
    return transforms.nullify_tokens(_raw(spark, source_dir, "legacy_users"))


def drop_empty_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines without the columns that hold nothing but NULLs and null tokens."""
    return transforms.drop_empty_columns(
        transforms.nullify_tokens(_raw(spark, source_dir, "orders_table")))


def drop_empty_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw card rows that are not NULL in every column once tokens count as NULL."""
    return transforms.drop_empty_rows(transforms.nullify_tokens(_raw(spark, source_dir,
                                                                     "card_details")))


def drop_incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sale-time rows with a value in every column."""
    return transforms.drop_incomplete_rows(_raw(spark, source_dir, "date_times"))


def filter_contains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users whose email address contains ``@``."""
    return transforms.filter_contains(_raw(spark, source_dir, "legacy_users"),
                                      "email_address", "@")


def filter_allowlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw store responses of a known store type."""
    return transforms.filter_allowlist(_raw(spark, source_dir, "store_details"), "store_type",
                                       STORE_TYPES)


def filter_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw products whose price starts with a known currency sign."""
    return transforms.filter_pattern(_raw(spark, source_dir, "product_catalog"),
                                     "product_price", CURRENCY_PATTERN)


def filter_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean stores other than the web portal."""
    return _star(spark, source_dir).stores.filter(F.col("store_type") != WEB_STORE_TYPE)


def set_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users with country code ``GB`` wherever the country is the United Kingdom."""
    return transforms.set_where(_raw(spark, source_dir, "legacy_users"),
                                F.col("country") == "United Kingdom", "country_code", "GB")


def remap_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw store responses with the continent typos repaired."""
    return transforms.remap_values(_raw(spark, source_dir, "store_details"), "continent",
                                   CONTINENT_FIXES)


def cast_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store coordinates and staff counts reduced to digits, then typed (NULL if not a number)."""
    stores = _raw(spark, source_dir, "store_details").select(
        "store_code", *[fn.keep_numeric(c).alias(c) for c in ("longitude", "latitude",
                                                            "staff_numbers")])
    return transforms.cast_columns(stores, {"longitude": "double", "latitude": "double",
                                            "staff_numbers": "smallint"})


def clean_common(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users after the shared prelude: null tokens, repeated rows, all-NULL rows."""
    return transforms.clean_common(_raw(spark, source_dir, "legacy_users").drop("index"))


def dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users without rows that repeat another row's content under a new index."""
    return transforms.dedup_rows(_raw(spark, source_dir, "legacy_users").drop("index"))


# ---- joins ----

def join_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines joined to their store."""
    s = _star(spark, source_dir)
    return s.orders.join(s.stores.select("store_code", "store_type", "country_code"),
                         "store_code", "inner")


def join_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines joined to their sale time, product and store."""
    s = _star(spark, source_dir)
    return (s.orders.join(s.times.select("date_uuid", "date_timestamp"), "date_uuid")
            .join(s.products.select("product_code", "currency", "product_price"), "product_code")
            .join(s.stores.select("store_code", "store_type"), "store_code"))


def join_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines that have a sale time (a semi join: no columns, no repeats)."""
    s = _star(spark, source_dir)
    return s.orders.join(s.times.select("date_uuid"), "date_uuid", "left_semi")


# ---- profiles and listings ----

def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every clean table: type, non-NULL count and numeric summary."""
    s = _star(spark, source_dir)
    return union_by_name([quality.profile_table(s.table(t), t) for t in TARGET_NAMES])


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five clean users in key order (every column breaks ties, so the five
    are always the same)."""
    users = _star(spark, source_dir).users
    return users.orderBy(*[F.col(c).asc_nulls_last() for c in
                           ["user_uuid", *[c for c in users.columns if c != "user_uuid"]]]
                         ).limit(5)


# ---- column functions on their columns ----

def strip_characters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw card numbers without ``?`` and ``.``."""
    return _raw(spark, source_dir, "card_details").select(
        "card_number", fn.strip_characters("card_number").alias("stripped"))



def keep_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digits and dots of raw store coordinates and staff counts."""
    return _raw(spark, source_dir, "store_details").select(
        "store_code", *[fn.keep_numeric(c).alias(c) for c in ("longitude", "latitude",
                                                                "staff_numbers")])



def normalise_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw phone numbers: the UK-grammar check, then the normalised form."""
    users = _raw(spark, source_dir, "legacy_users")
    valid = fn.validate_uk_phone("phone_number")
    return users.select("phone_number", valid.alias("valid"),
                        fn.normalise_phone(valid).alias("normalised"))



def weight_to_kg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product weights in kilograms, with their weight class."""
    kg = fn.weight_to_kg("weight")
    return _raw(spark, source_dir, "product_catalog").select(
        "product_code", "weight", kg.alias("weight_kg"), fn.weight_class(kg).alias("weight_class"))



def parse_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product prices split into currency sign, exact price and availability."""
    return _raw(spark, source_dir, "product_catalog").select(
        "product_code", "product_price", fn.currency_symbol("product_price").alias("currency"),
        fn.parse_price("product_price").alias("price"),
        fn.availability_flag("removed").alias("still_available"))



def parse_mixed_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw user birth and join dates, each value read with the first format that fits."""
    return _raw(spark, source_dir, "legacy_users").select(
        "user_uuid", "date_of_birth", fn.parse_mixed_date("date_of_birth").alias("birth"),
        "join_date", fn.parse_mixed_date("join_date").alias("joined"))



def parse_single_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product dates read with the one ISO format; other formats give NULL."""
    return _raw(spark, source_dir, "product_catalog").select(
        "product_code", "date_added", fn.parse_single_date("date_added").alias("added"))


def assemble_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sale-time parts as one zoneless timestamp."""
    return _raw(spark, source_dir, "date_times").select(
        "date_uuid", fn.assemble_timestamp("year", "month", "day", "timestamp").alias("date_timestamp"))



def extract_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year and month of every clean sale time."""
    return _star(spark, source_dir).times.select(
        "date_uuid", F.year("date_timestamp").cast("int").alias("year"),
        F.month("date_timestamp").cast("int").alias("month"))


# ---- the six cleaners, unpublished ----

def clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).users


def clean_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).cards


def clean_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).stores


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).products


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).orders


def clean_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).times


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the operator jobs, over the raw sources as views;
# the clean tables come from cleaners.CLEAN_TABLES_SQL.
# ---------------------------------------------------------------------------

def _reference_sql() -> dict[str, str]:
    users = RAW_SCHEMAS["legacy_users"].fieldNames()
    cards = RAW_SCHEMAS["card_details"].fieldNames()
    users_text = [c for c in users if c != "index"]

    def not_all_null(cols):
        return "NOT (" + " AND ".join(f"{c} IS NULL" for c in cols) + ")"

    phone_valid = (f"CASE WHEN regexp_matches(phone_number, '{UK_PHONE_PATTERN}') "
                   f"THEN phone_number END")
    sql = {
        "drop_columns": "SELECT level_0, date_uuid, user_uuid, card_number, store_code, "
                        "product_code, product_quantity FROM orders_table",
        "select_columns": "SELECT " + ", ".join(CLEAN_SCHEMAS["dim_store_details"].fieldNames())
                          + " FROM store_details",
        "nullify_tokens": "SELECT " + ", ".join(
            c if c == "index" else f"{_sql_token(c)} AS {c}" for c in users) + " FROM legacy_users",
        "drop_empty_rows": "SELECT * FROM (SELECT " + ", ".join(
            f"{_sql_token(c)} AS {c}" for c in cards) + " FROM card_details) t WHERE "
            + not_all_null(cards),
        "drop_incomplete_rows": "SELECT * FROM date_times WHERE " + " AND ".join(
            f'"{c}" IS NOT NULL' for c in RAW_SCHEMAS["date_times"].fieldNames()),
        "filter_contains": "SELECT * FROM legacy_users WHERE contains(email_address, '@')",
        "filter_allowlist": "SELECT * FROM store_details WHERE store_type IN "
                            "('Mall Kiosk', 'Super Store', 'Local', 'Web Portal', 'Outlet')",
        "filter_pattern": "SELECT * FROM product_catalog WHERE regexp_matches(product_price, "
                          "'^[£€$]')",
        "filter_compare": with_clean_tables(
            "SELECT * FROM dim_store_details WHERE store_type <> 'Web Portal'"),
        "set_where": "SELECT * REPLACE (CASE WHEN country = 'United Kingdom' THEN 'GB' "
                     "ELSE country_code END AS country_code) FROM legacy_users",
        "remap_values": "SELECT * REPLACE (CASE continent WHEN 'eeEurope' THEN 'Europe' "
                        "WHEN 'eeAmerica' THEN 'America' ELSE continent END AS continent) "
                        "FROM store_details",
        "cast_columns": "SELECT store_code, TRY_CAST(" + _sql_numeric("longitude")
                        + " AS DOUBLE) AS longitude, TRY_CAST(" + _sql_numeric("latitude")
                        + " AS DOUBLE) AS latitude, CASE WHEN regexp_full_match("
                        + _sql_numeric("staff_numbers") + ", '[0-9]+') THEN TRY_CAST("
                        + _sql_numeric("staff_numbers") + " AS SMALLINT) END AS staff_numbers "
                        "FROM store_details",
        "dedup_rows": "SELECT DISTINCT " + ", ".join(users_text) + " FROM legacy_users",
        "clean_common": "SELECT * FROM (SELECT DISTINCT " + ", ".join(
            f"{_sql_token(c)} AS {c}" for c in users_text) + " FROM legacy_users) t WHERE "
            + not_all_null(users_text),
        "join_dimension": with_clean_tables(
            "SELECT o.store_code, o.level_0, o.date_uuid, o.user_uuid, o.card_number, "
            "o.product_code, o.product_quantity, s.store_type, s.country_code "
            "FROM orders_table_clean o JOIN dim_store_details s ON s.store_code = o.store_code"),
        "join_star": with_clean_tables(
            "SELECT o.store_code, o.product_code, o.date_uuid, o.level_0, o.user_uuid, "
            "o.card_number, o.product_quantity, dt.date_timestamp, p.currency, p.product_price, "
            "s.store_type FROM orders_table_clean o "
            "JOIN dim_date_times dt ON dt.date_uuid = o.date_uuid "
            "JOIN dim_products p ON p.product_code = o.product_code "
            "JOIN dim_store_details s ON s.store_code = o.store_code"),
        "join_exists": with_clean_tables(
            "SELECT date_uuid, level_0, user_uuid, card_number, store_code, product_code, "
            "product_quantity FROM orders_table_clean o WHERE EXISTS "
            "(SELECT 1 FROM dim_date_times d WHERE d.date_uuid = o.date_uuid)"),
        "preview_rows": with_clean_tables(
            "SELECT * FROM dim_users ORDER BY user_uuid NULLS LAST, " + ", ".join(
                f"{c} NULLS LAST" for c in CLEAN_SCHEMAS["dim_users"].fieldNames()
                if c != "user_uuid") + " LIMIT 5"),
        "strip_characters": "SELECT card_number, translate(card_number, '?.', '') AS stripped "
                            "FROM card_details",
        "keep_numeric": "SELECT store_code, " + ", ".join(
            f"{_sql_numeric(c)} AS {c}" for c in ("longitude", "latitude", "staff_numbers"))
            + " FROM store_details",
        "normalise_phone": f"SELECT phone_number, {phone_valid} AS valid, regexp_replace("
                           f"regexp_replace(regexp_replace({phone_valid}, '\\+440', '0', 'g'), "
                           f"'\\+44', '0', 'g'), '[()\\- ]', '', 'g') AS normalised "
                           f"FROM legacy_users",
        "parse_price": "SELECT product_code, product_price, coalesce(substring(product_price, 1, 1),"
                       " '£') AS currency, TRY_CAST(" + _sql_numeric("product_price")
                       + " AS DECIMAL(12,2)) AS price, NOT coalesce(lower(removed) = 'removed', "
                       "false) AS still_available FROM product_catalog",
        "parse_mixed_date": f"SELECT user_uuid, date_of_birth, {_sql_date('date_of_birth')} AS birth,"
                            f" join_date, {_sql_date('join_date')} AS joined FROM legacy_users",
        "parse_single_date": "SELECT product_code, date_added, CAST(CASE WHEN regexp_full_match("
                             "date_added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime("
                             "date_added, '%Y-%m-%d') END AS DATE) AS added FROM product_catalog",
        "assemble_timestamp": "SELECT date_uuid, CASE WHEN regexp_full_match(t, '[0-9]{4}-"
                              "[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN "
                              "try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS date_timestamp FROM "
                              "(SELECT *, year || '-' || month || '-' || day || ' ' || "
                              "\"timestamp\" AS t FROM date_times) x",
        "extract_year_month": with_clean_tables(
            "SELECT date_uuid, CAST(year(date_timestamp) AS INTEGER) AS year, "
            "CAST(month(date_timestamp) AS INTEGER) AS month FROM dim_date_times"),
    }
    for job, table in (("clean_users", "dim_users"), ("clean_cards", "dim_card_details"),
                       ("clean_stores", "dim_store_details"), ("clean_products", "dim_products"),
                       ("clean_orders", "orders_table_clean"), ("clean_times", "dim_date_times")):
        sql[job] = with_clean_tables(f"SELECT * FROM {table}")
    return sql


# Reference SQL of each operator job, by job name.
OPERATOR_SQL = _reference_sql()
