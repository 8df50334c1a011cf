"""Retail columns: currency, price, availability, money rounding and sales channel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymart.functions.text import keep_numeric

# Currency symbols a product price may start with: pound, euro, dollar.
CURRENCY_SYMBOLS = ("£", "€", "$")
CURRENCY_PATTERN = "^[£€$]"
# The currency assumed for a product listed without any price text.
DEFAULT_CURRENCY = "£"

PRICE_TYPE = "decimal(12,2)"
MONEY_TYPE = "decimal(38,2)"

WEB_STORE_TYPE = "Web Portal"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def currency_symbol(price: Column | str, default: str = DEFAULT_CURRENCY) -> Column:
    """First character of the price text; the default currency when there is no price."""
    return F.coalesce(F.substring(_col(price), 1, 1), F.lit(default))


def parse_price(price: Column | str) -> Column:
    """Digits and dots of the price as DECIMAL(12,2); commas vanish, NULL if not a number.

    No currency is converted: ``$1,299.00`` becomes 1299.00 dollars.
    """
    return keep_numeric(price).try_cast(PRICE_TYPE)


def availability_flag(removed: Column | str) -> Column:
    """False only when the text is ``removed`` in any case; NULL counts as available."""
    return ~F.lower(_col(removed)).eqNullSafe("removed")


def line_revenue(price: Column | str, quantity: Column | str) -> Column:
    """Exact price times quantity; NULL if either is NULL."""
    return _col(price) * _col(quantity)


def round_money(c: Column | str) -> Column:
    """Round an exact amount to cents, half away from zero, as DECIMAL(38,2)."""
    return F.round(_col(c).cast("decimal(38,6)"), 2).cast(MONEY_TYPE)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole for non-negative counts, rounded half up to 2 places, exactly.

    Integer arithmetic avoids a second rounding: cents = (20000 * part + whole) div
    (2 * whole). NULL when the whole is zero or NULL.
    """
    p = _col(part).cast("decimal(38,0)")
    w = _col(whole).cast("decimal(38,0)")
    n = p * F.lit(20000) + w
    d = w * F.lit(2)
    # n and d are whole numbers, so (n - n % d) / d is an exact integer division.
    cents = F.when(w > 0, ((n - n % d) / d).cast("decimal(38,0)"))
    return (cents / F.lit(100)).cast(MONEY_TYPE)


def sales_channel(store_type: Column | str) -> Column:
    """``Web`` for the web portal; any other store type, NULL included, is ``Offline``."""
    return F.when(_col(store_type) == WEB_STORE_TYPE, "Web").otherwise("Offline")
