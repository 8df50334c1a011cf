"""Sales for analysts: personal data removed, joins intact."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.plans.star import CleanStar
from tidymart.sources.warehouse import Warehouse, new_run_id

PERSONAL = ("first_name", "last_name", "date_of_birth", "company", "email_address", "address", "phone_number")


def pseudonym(column: str | Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text column under ``secret``, in hexadecimal; NULL stays NULL.

    Whoever lacks the secret cannot test guesses, so trying all card numbers leads nowhere. Query
    plans hold keys made from the secret: keep event logs as safe as the secret itself.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs 16 bytes at least")
    block = secret.ljust(64, b"\0") if len(secret) <= 64 else None
    if block is None:
        raise ValueError("the secret has more than 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    value = F.col(column) if isinstance(column, str) else column
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def publish_pseudonymised_sales(spark: SparkSession, star: CleanStar, warehouse: Warehouse,
                                secret: bytes | None = None) -> DataFrame:
    """Publish order lines, customers and cards with pseudonyms; return the order lines.

    Equal originals have equal pseudonyms in all three tables, so joins match the same rows. The same
    secret gives the same pseudonyms again; without one, a fresh random secret is used and forgotten.
    """
    secret = secret or secrets.token_bytes(32)
    customer, card = pseudonym("user_uuid", secret).alias("customer"), pseudonym("card_number", secret).alias("card")
    tables = {
        "sales_pseudonymised": star.orders.select("level_0", "date_uuid", customer, card, "store_code", "product_code",
                                                  "product_quantity"),
        "customers_pseudonymised": star.users.select(customer, *[c for c in star.users.columns
                                                                 if c not in PERSONAL and c != "user_uuid"]),
        "cards_pseudonymised": star.cards.select(card, *[c for c in star.cards.columns if c != "card_number"])}
    run_id = new_run_id()
    warehouse.publish(run_id, {name: warehouse.stage(name, table, run_id) for name, table in tables.items()})
    return warehouse.read("sales_pseudonymised")
