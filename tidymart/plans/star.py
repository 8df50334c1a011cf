"""The clean star schema, built lazily from raw sources."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from tidymart.operators.cleaners import (clean_cards, clean_orders, clean_products,
                                         clean_stores, clean_times, clean_users)


class CleanStar:
    """The six cleaned tables of one set of raw sources.

    ``raw`` maps a source name (``orders_table``, ``legacy_users`` ...) to its DataFrame.
    Nothing runs until an action: each property is a lazy plan, so a report that needs
    two tables reads and cleans only those two.
    """

    def __init__(self, raw: Callable[[str], DataFrame], trust_row_id: bool = True):
        self._raw = raw
        self._trust_row_id = trust_row_id

    @cached_property
    def users(self) -> DataFrame:
        return clean_users(self._raw("legacy_users"))

    @cached_property
    def cards(self) -> DataFrame:
        return clean_cards(self._raw("card_details"))

    @cached_property
    def stores(self) -> DataFrame:
        return clean_stores(self._raw("store_details"))

    @cached_property
    def products(self) -> DataFrame:
        return clean_products(self._raw("product_catalog"))

    @cached_property
    def orders(self) -> DataFrame:
        return clean_orders(self._raw("orders_table"), trust_row_id=self._trust_row_id)

    @cached_property
    def times(self) -> DataFrame:
        return clean_times(self._raw("date_times"))

    def lookup(self, name: str) -> DataFrame:
        """The clean table possibly with repeated rows, for existence tests and for
        distinct values, minima and maxima: the same distinct rows as :meth:`table`
        without the shuffle that removes copies."""
        raw = self._raw
        return {
            "dim_users": lambda: clean_users(raw("legacy_users"), distinct=False),
            "dim_card_details": lambda: clean_cards(raw("card_details"), distinct=False),
            "dim_store_details": lambda: clean_stores(raw("store_details"), distinct=False),
            "dim_products": lambda: clean_products(raw("product_catalog"), distinct=False),
            "orders_table": lambda: self.orders,
            "dim_date_times": lambda: self.times,
        }[name]()

    def table(self, name: str) -> DataFrame:
        return {
            "dim_users": self.users, "dim_card_details": self.cards,
            "dim_store_details": self.stores, "dim_products": self.products,
            "orders_table": self.orders, "dim_date_times": self.times,
        }[name]


class PublishedStar(CleanStar):
    """The star schema as already published: ``table(name)`` returns the stored table."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    def lookup(self, name: str) -> DataFrame:
        return self.table(name)

    users = property(lambda self: self._read("dim_users"))
    cards = property(lambda self: self._read("dim_card_details"))
    stores = property(lambda self: self._read("dim_store_details"))
    products = property(lambda self: self._read("dim_products"))
    orders = property(lambda self: self._read("orders_table"))
    times = property(lambda self: self._read("dim_date_times"))
