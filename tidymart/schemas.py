"""Raw and clean table schemas, table names and dimension keys of the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- raw sources, as delivered: text everywhere except the integer row ids ----
RAW_SCHEMAS: dict[str, T.StructType] = {
    "orders_table": _schema(
        ("level_0", L), ("index", L), ("first_name", S), ("last_name", S), ("col_1", S),
        ("date_uuid", S), ("user_uuid", S), ("card_number", S), ("store_code", S),
        ("product_code", S), ("product_quantity", L)),
    "date_times": _schema(
        ("timestamp", S), ("month", S), ("year", S), ("day", S), ("time_period", S),
        ("date_uuid", S)),
    "legacy_users": _schema(
        ("index", L), ("first_name", S), ("last_name", S), ("date_of_birth", S),
        ("company", S), ("email_address", S), ("address", S), ("country", S),
        ("country_code", S), ("phone_number", S), ("join_date", S), ("user_uuid", S)),
    "card_details": _schema(
        ("card_number", S), ("expiry_date", S), ("card_provider", S),
        ("date_payment_confirmed", S)),
    "store_details": _schema(
        ("index", L), ("address", S), ("longitude", S), ("lat", S), ("locality", S),
        ("store_code", S), ("staff_numbers", S), ("opening_date", S), ("store_type", S),
        ("latitude", S), ("country_code", S), ("continent", S)),
    "product_catalog": _schema(
        ("unnamed_0", L), ("product_name", S), ("product_price", S), ("weight", S),
        ("category", S), ("EAN", S), ("date_added", S), ("uuid", S), ("removed", S),
        ("product_code", S)),
}

SOURCE_NAMES = tuple(RAW_SCHEMAS)

# ---- clean, published tables ----
CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "dim_users": _schema(
        ("first_name", S), ("last_name", S), ("date_of_birth", T.DateType()), ("company", S),
        ("email_address", S), ("address", S), ("country", S), ("country_code", S),
        ("phone_number", S), ("join_date", T.DateType()), ("user_uuid", S)),
    "dim_card_details": _schema(
        ("card_number", S), ("expiry_date", S), ("card_provider", S),
        ("date_payment_confirmed", T.DateType())),
    "dim_store_details": _schema(
        ("store_code", S), ("store_type", S), ("staff_numbers", T.ShortType()),
        ("opening_date", T.DateType()), ("address", S), ("locality", S), ("continent", S),
        ("country_code", S), ("longitude", T.DoubleType()), ("latitude", T.DoubleType())),
    "dim_products": _schema(
        ("product_name", S), ("product_price", T.DecimalType(12, 2)), ("weight", T.DoubleType()),
        ("category", S), ("EAN", S), ("date_added", T.DateType()), ("uuid", S),
        ("product_code", S), ("currency", S), ("still_available", T.BooleanType()),
        ("weight_class", S)),
    "orders_table": _schema(
        ("level_0", L), ("date_uuid", S), ("user_uuid", S), ("card_number", S),
        ("store_code", S), ("product_code", S), ("product_quantity", T.ShortType())),
    "dim_date_times": _schema(
        ("time_period", S), ("date_uuid", S), ("date_timestamp", T.TimestampNTZType())),
}

# Which raw source feeds which published table.
SOURCE_OF: dict[str, str] = {
    "dim_users": "legacy_users",
    "dim_card_details": "card_details",
    "dim_store_details": "store_details",
    "dim_products": "product_catalog",
    "orders_table": "orders_table",
    "dim_date_times": "date_times",
}
TARGET_OF: dict[str, str] = {src: tgt for tgt, src in SOURCE_OF.items()}

# Published tables in load order: dimensions first, the fact table after them.
TARGET_NAMES = ("dim_users", "dim_card_details", "dim_store_details", "dim_products",
                "orders_table", "dim_date_times")

# Primary key of each dimension; the fact table has none.
PRIMARY_KEYS: dict[str, str | None] = {
    "dim_users": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_date_times": "date_uuid",
    "orders_table": None,
}

# Foreign keys of the fact table: fact column -> dimension table.
FOREIGN_KEYS: dict[str, str] = {
    "date_uuid": "dim_date_times",
    "user_uuid": "dim_users",
    "card_number": "dim_card_details",
    "store_code": "dim_store_details",
    "product_code": "dim_products",
}

# The raw row id a source declares unique and never NULL, if any.
UNIQUE_ROW_IDS: dict[str, str] = {"orders_table": "level_0"}
