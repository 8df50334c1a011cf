"""The six table cleaners: raw source in, typed clean table out.

The order of the steps is part of their meaning (for example, card numbers are
de-duplicated before ``?`` and ``.`` are stripped, so ``??123`` and ``123`` both
survive as ``123``). Every step is a native Spark expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.functions.dates import assemble_timestamp, parse_mixed_date
from tidymart.functions.phone import UK_PHONE_PATTERN, normalise_phone, validate_uk_phone
from tidymart.functions.retail import (CURRENCY_PATTERN, availability_flag, currency_symbol,
                                       parse_price)
from tidymart.functions.text import keep_numeric, strip_characters
from tidymart.functions.weights import weight_class, weight_to_kg
from tidymart.operators.transforms import (clean_common, drop_columns, drop_incomplete_rows,
                                           filter_allowlist, filter_contains, filter_pattern,
                                           remap_values, set_where)
from tidymart.schemas import CLEAN_SCHEMAS, UNIQUE_ROW_IDS

# Store types a store row must have; anything else marks a junk response.
STORE_TYPES = ("Mall Kiosk", "Super Store", "Local", "Web Portal", "Outlet")
# Whole-value repairs of the continent column.
CONTINENT_FIXES = {"eeEurope": "Europe", "eeAmerica": "America"}
# Names the blank-headed index column of the product CSV can arrive under.
PRODUCT_INDEX_COLUMNS = ("unnamed_0", "Unnamed: 0", "_c0")


def _clean_columns(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in CLEAN_SCHEMAS[table].fields])


def clean_users(raw: DataFrame, canonical_phone: bool = False,
                phone_pattern: str = UK_PHONE_PATTERN, distinct: bool = True) -> DataFrame:
    """Raw users to ``dim_users``.

    Drop ``index``; parse both dates; null tokens, duplicate and all-NULL rows; keep
    only UK-grammar phone numbers and normalise them; ``GB`` for the United Kingdom;
    keep rows whose email contains ``@``.
    """
    df = (raw.transform(drop_columns, ["index"])
             .withColumn("date_of_birth", parse_mixed_date("date_of_birth"))
             .withColumn("join_date", parse_mixed_date("join_date"))
             .transform(clean_common, None, distinct)
             .withColumn("phone_number", normalise_phone(
                 validate_uk_phone("phone_number", phone_pattern), canonical=canonical_phone))
             .transform(set_where, F.col("country") == "United Kingdom", "country_code", "GB")
             .transform(filter_contains, "email_address", "@"))
    return _clean_columns(df, "dim_users")


def clean_cards(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Raw card tables to ``dim_card_details``.

    Null tokens, duplicate and all-NULL rows; keep expiry dates with ``/``; strip ``?``
    and ``.`` from the card number and payment date, then parse the date.
    """
    df = (raw.transform(clean_common, None, distinct)
             .transform(filter_contains, "expiry_date", "/")
             .withColumn("card_number", strip_characters("card_number"))
             .withColumn("date_payment_confirmed",
                         parse_mixed_date(strip_characters("date_payment_confirmed"))))
    return _clean_columns(df, "dim_card_details")


def clean_stores(raw: DataFrame, keep_sign: bool = False, distinct: bool = True) -> DataFrame:
    """Raw store responses to ``dim_store_details``.

    Drop ``index`` and ``lat``; null tokens, duplicate and all-NULL rows; keep known
    store types; repair continents; numbers from coordinates and staff counts (minus
    signs are lost unless ``keep_sign``); parse the opening date; ten columns.
    """
    df = (raw.transform(drop_columns, ["index", "lat"])
             .transform(clean_common, None, distinct)
             .transform(filter_allowlist, "store_type", STORE_TYPES)
             .transform(remap_values, "continent", CONTINENT_FIXES)
             .withColumn("longitude", keep_numeric("longitude", keep_sign).try_cast("double"))
             .withColumn("latitude", keep_numeric("latitude", keep_sign).try_cast("double"))
             .withColumn("staff_numbers", keep_numeric("staff_numbers").try_cast("smallint"))
             .withColumn("opening_date", parse_mixed_date("opening_date")))
    return _clean_columns(df, "dim_store_details")


def clean_products(raw: DataFrame, multiply_packs: bool = False,
                   null_weight_class: bool = False, distinct: bool = True) -> DataFrame:
    """Raw product CSV to ``dim_products``.

    Drop the index; null tokens, duplicate and all-NULL rows; weight in kilograms;
    currency from the price text, keeping pound, euro and dollar; price as a decimal;
    parse ``date_added``; ``still_available`` from ``removed``; the weight class.
    """
    df = (raw.transform(drop_columns, PRODUCT_INDEX_COLUMNS)
             .transform(clean_common, None, distinct)
             .withColumn("weight", weight_to_kg("weight", multiply_packs))
             .withColumn("currency", currency_symbol("product_price"))
             .transform(filter_pattern, "currency", CURRENCY_PATTERN)
             .withColumn("product_price", parse_price("product_price"))
             .withColumn("date_added", parse_mixed_date("date_added"))
             .withColumn("still_available", availability_flag("removed"))
             .withColumn("weight_class", weight_class("weight", null_weight_class)))
    return _clean_columns(df, "dim_products")


def clean_orders(raw: DataFrame, trust_row_id: bool = True) -> DataFrame:
    """Raw order lines to the ``orders_table`` fact.

    Drop the leftover name, ``col_1``/``1`` and ``index`` columns; null tokens,
    duplicate and all-NULL rows; quantity as a small integer (NULL when out of range).
    ``level_0`` stays, so only rows repeating it collapse. The source declares
    ``level_0`` unique and never NULL; with ``trust_row_id`` the de-duplication shuffle
    and the all-NULL check, both no-ops then, are skipped, so queries read only the
    fact columns they use.
    """
    row_id = UNIQUE_ROW_IDS.get("orders_table") if trust_row_id else None
    df = (raw.transform(drop_columns, ["first_name", "last_name", "col_1", "1", "index"])
             .transform(clean_common, row_id)
             .withColumn("product_quantity", F.col("product_quantity").try_cast("smallint")))
    return _clean_columns(df, "orders_table")


def clean_times(raw: DataFrame) -> DataFrame:
    """Raw sale times to ``dim_date_times``.

    ``date_timestamp`` from year, month, day and time text; the four parts dropped;
    rows with any NULL dropped. No null-token rule and no de-duplication: every row is
    judged alone, so repeated rows stay (this also makes the cleaner safe per batch).
    """
    df = (raw.withColumn("date_timestamp",
                         assemble_timestamp("year", "month", "day", "timestamp"))
             .transform(drop_columns, ["year", "month", "day", "timestamp"]))
    df = _clean_columns(df, "dim_date_times")
    return drop_incomplete_rows(df)


CLEANERS = {
    "dim_users": clean_users,
    "dim_card_details": clean_cards,
    "dim_store_details": clean_stores,
    "dim_products": clean_products,
    "orders_table": clean_orders,
    "dim_date_times": clean_times,
}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the six clean tables, written independently
# of the Spark code above and used by the tests to check it. The raw sources are
# views under their own names; the result is a WITH list defining dim_users,
# dim_card_details, dim_store_details, dim_products, orders_table_clean and
# dim_date_times (the clean fact table gets its own name, since its raw source is
# also called orders_table).
# ---------------------------------------------------------------------------

def _sql_token(c: str) -> str:
    return f"CASE WHEN lower({c}) IN ('null', 'none', 'nan') THEN NULL ELSE {c} END"


_SQL_DATE_SHAPES = (
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    ("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
    ("[0-9]{4} [A-Za-z]+ [0-9]{1,2}", "%Y %B %d"),
    ("[A-Za-z]+ [0-9]{4} [0-9]{1,2}", "%B %Y %d"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
)


def _sql_date(c: str) -> str:
    tries = ", ".join(f"CASE WHEN regexp_full_match({c}, '{shape}') "
                      f"THEN try_strptime({c}, '{fmt}') END" for shape, fmt in _SQL_DATE_SHAPES)
    return f"CAST(COALESCE({tries}) AS DATE)"


def _sql_numeric(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '[^0-9.]', '', 'g'), '')"


def _sql_not_all_null(cols: list[str]) -> str:
    return "NOT (" + " AND ".join(f"{c} IS NULL" for c in cols) + ")"


def _sql_number(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


_USER_COLS = ["first_name", "last_name", "date_of_birth", "company", "email_address", "address",
              "country", "country_code", "phone_number", "join_date", "user_uuid"]
_CARD_COLS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]
_STORE_COLS = ["address", "longitude", "locality", "store_code", "staff_numbers", "opening_date",
               "store_type", "latitude", "country_code", "continent"]
_PRODUCT_COLS = ["product_name", "product_price", "weight", "category", "EAN", "date_added",
                 "uuid", "removed", "product_code"]
_ORDER_TEXT = ["date_uuid", "user_uuid", "card_number", "store_code", "product_code"]
_DATE_USER = ("date_of_birth", "join_date")

CLEAN_USERS_SQL = f"""
SELECT first_name, last_name, date_of_birth, company, email_address, address, country,
       CASE WHEN country = 'United Kingdom' THEN 'GB' ELSE country_code END AS country_code,
       regexp_replace(regexp_replace(regexp_replace(
           CASE WHEN regexp_matches(phone_number, '{UK_PHONE_PATTERN}') THEN phone_number END,
           '\\+440', '0', 'g'), '\\+44', '0', 'g'), '[()\\- ]', '', 'g') AS phone_number,
       join_date, user_uuid
FROM (SELECT DISTINCT {", ".join(c if c in _DATE_USER else _sql_token(c) + " AS " + c
                                 for c in _USER_COLS)}
      FROM (SELECT {", ".join(_sql_date(c) + " AS " + c if c in _DATE_USER else c
                              for c in _USER_COLS)} FROM legacy_users) u0) u1
WHERE {_sql_not_all_null(_USER_COLS)} AND contains(email_address, '@')
"""

CLEAN_CARDS_SQL = f"""
SELECT translate(card_number, '?.', '') AS card_number, expiry_date, card_provider,
       {_sql_date("translate(date_payment_confirmed, '?.', '')")} AS date_payment_confirmed
FROM (SELECT DISTINCT {", ".join(_sql_token(c) + " AS " + c for c in _CARD_COLS)}
      FROM card_details) c0
WHERE {_sql_not_all_null(_CARD_COLS)} AND contains(expiry_date, '/')
"""

CLEAN_STORES_SQL = f"""
SELECT store_code, store_type,
       CASE WHEN regexp_full_match({_sql_numeric("staff_numbers")}, '[0-9]+')
            THEN TRY_CAST({_sql_numeric("staff_numbers")} AS SMALLINT) END AS staff_numbers,
       {_sql_date("opening_date")} AS opening_date, address, locality,
       CASE continent WHEN 'eeEurope' THEN 'Europe' WHEN 'eeAmerica' THEN 'America'
            ELSE continent END AS continent,
       country_code,
       TRY_CAST({_sql_numeric("longitude")} AS DOUBLE) AS longitude,
       TRY_CAST({_sql_numeric("latitude")} AS DOUBLE) AS latitude
FROM (SELECT DISTINCT {", ".join(_sql_token(c) + " AS " + c for c in _STORE_COLS)}
      FROM store_details) s0
WHERE {_sql_not_all_null(_STORE_COLS)}
  AND store_type IN ('Mall Kiosk', 'Super Store', 'Local', 'Web Portal', 'Outlet')
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_name, TRY_CAST({_sql_numeric("product_price")} AS DECIMAL(12,2)) AS product_price,
       kg AS weight, category, EAN, {_sql_date("date_added")} AS date_added, uuid, product_code,
       currency, NOT coalesce(lower(removed) = 'removed', false) AS still_available,
       CASE WHEN kg < 2 THEN 'Light' WHEN kg < 40 THEN 'Mid_Sized' WHEN kg < 140 THEN 'Heavy'
            ELSE 'Truck_Required' END AS weight_class
FROM (
  SELECT *, abs(CASE WHEN n_parts > 1 AND pack IS NULL THEN NULL
                     WHEN suffix(body, 'kg') THEN {_sql_number("replace(body, 'kg', '')")} / pack
                     WHEN suffix(body, 'g') OR suffix(body, 'ml')
                       THEN {_sql_number("replace(replace(body, 'g', ''), 'ml', '')")} / 1000.0
                     ELSE {_sql_number("body")} / pack END) AS kg
  FROM (
    SELECT *, CASE WHEN n_parts <= 1 THEN 1.0
                   WHEN {_sql_number("parts[1]")} <> 0 THEN 1.0 / {_sql_number("parts[1]")}
              END AS pack,
              CASE WHEN n_parts > 1 THEN parts[2] ELSE w END AS body
    FROM (
      SELECT *, string_split(w, 'x') AS parts, len(string_split(w, 'x')) AS n_parts
      FROM (
        SELECT *, CASE WHEN suffix(w0, '.') THEN left(w0, length(w0) - 1) ELSE w0 END AS w
        FROM (
          SELECT *, replace(weight, ' ', '') AS w0,
                 coalesce(substring(product_price, 1, 1), '£') AS currency
          FROM (SELECT DISTINCT {", ".join(_sql_token(c) + " AS " + c for c in _PRODUCT_COLS)}
                FROM product_catalog) p0
          WHERE {_sql_not_all_null(_PRODUCT_COLS)}) p1) p2) p3) p4) p5
WHERE regexp_matches(currency, '^[£€$]')
"""

CLEAN_ORDERS_SQL = f"""
SELECT level_0, {", ".join(_ORDER_TEXT)},
       TRY_CAST(product_quantity AS SMALLINT) AS product_quantity
FROM (SELECT DISTINCT level_0, {", ".join(_sql_token(c) + " AS " + c for c in _ORDER_TEXT)},
             product_quantity FROM orders_table) o0
WHERE {_sql_not_all_null(["level_0", *_ORDER_TEXT, "product_quantity"])}
"""

CLEAN_TIMES_SQL = """
SELECT time_period, date_uuid, date_timestamp
FROM (SELECT time_period, date_uuid,
             CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                  THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS date_timestamp
      FROM (SELECT *, year || '-' || month || '-' || day || ' ' || "timestamp" AS t
            FROM date_times) t0) t1
WHERE time_period IS NOT NULL AND date_uuid IS NOT NULL AND date_timestamp IS NOT NULL
"""

CLEAN_TABLES_SQL = (
    f"dim_users AS ({CLEAN_USERS_SQL}), dim_card_details AS ({CLEAN_CARDS_SQL}), "
    f"dim_store_details AS ({CLEAN_STORES_SQL}), dim_products AS ({CLEAN_PRODUCTS_SQL}), "
    f"orders_table_clean AS ({CLEAN_ORDERS_SQL}), dim_date_times AS ({CLEAN_TIMES_SQL})"
)


def with_clean_tables(select_sql: str) -> str:
    """Prefix a query over the clean tables with the reference SQL that defines them."""
    return f"WITH {CLEAN_TABLES_SQL} {select_sql}"
