"""Customer analyses on small tables with results worked out by hand."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from tidymart.plans.customers import customer_cohort_retention, customer_value_scores, linked_customer_groups


def test_cohort_retention(spark):
    # Made-up sales: ann buys in January (twice) and March, bob in January, cy in December and January.
    sales = [("ann", datetime(2020, 1, 31, 23, 59)), ("ann", datetime(2020, 1, 2)), ("ann", datetime(2020, 3, 1)),
             ("bob", datetime(2020, 1, 5)), ("cy", datetime(2019, 12, 31)), ("cy", datetime(2020, 1, 1)),
             ("stranger", datetime(2020, 1, 1)), (None, datetime(2020, 1, 1))]
    orders = spark.createDataFrame([(u, str(i)) for i, (u, _) in enumerate(sales)] + [("bob", "no such time")],
                                   "user_uuid string, date_uuid string")
    times = spark.createDataFrame([(str(i), t, "Midday") for i, (_, t) in enumerate(sales)] * 2,
                                  "date_uuid string, date_timestamp timestamp_ntz, time_period string")
    users = spark.createDataFrame([("ann",), ("ann",), ("bob",), ("cy",), (None,)], "user_uuid string")
    found = {tuple(r) for r in customer_cohort_retention(orders, times, users).collect()}
    assert found == {(date(2020, 1, 1), 0, 2, 2, 1.0), (date(2020, 1, 1), 2, 2, 1, 0.5),
                     (date(2019, 12, 1), 0, 1, 1, 1.0), (date(2019, 12, 1), 1, 1, 1, 1.0)}


def test_linked_customer_groups(spark):
    # A chain of customers d-c-b-a over shared cards, a card that many share, and one customer alone.
    lines = [("d", "1"), ("c", "1"), ("c", "2"), ("b", "2"), ("b", "3"), ("a", "3"), ("a", "3"), ("A", "own"),
             (None, "1"), ("x", None)] + [(f"m{i}", "shared") for i in range(30)]
    found = linked_customer_groups(spark.createDataFrame(lines, "user_uuid string, card_number string"))
    expected = {(u, "a", 4, 3) for u in "abcd"} | {("A", "A", 1, 1)} | {(f"m{i}", "m0", 30, 1) for i in range(30)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_customer_value_scores(spark):
    # Made-up sales: most customers buy once, at few different prices, so many values are equal.
    draw = random.Random(7)
    prices = {"a": ("£", Decimal("1.50")), "b": ("£", Decimal("20.00")), "c": ("$", Decimal("3.00")), "d": ("£", None)}
    lines = [(draw.choice(["often", None, *(f"u{i}" for i in range(60))]), draw.choice("abcd"), draw.choice([1, 1, 2, None]),
              datetime(2020, 1, 1) + timedelta(days=draw.randrange(40))) for _ in range(200)]
    orders = spark.createDataFrame([(u, p, n, str(i)) for i, (u, p, n, _) in enumerate(lines)],
                                   "user_uuid string, product_code string, product_quantity short, date_uuid string")
    times = spark.createDataFrame([(str(i), t, "Midday") for i, (*_, t) in enumerate(lines)],
                                  "date_uuid string, date_timestamp timestamp_ntz, time_period string")
    products = spark.createDataFrame([(p, c, price, p, "toys", "light", True) for p, (c, price) in prices.items()], """
        product_code string, currency string, product_price decimal(12,2), product_name string, category string,
        weight_class string, still_available boolean""")

    bought = defaultdict(list)
    for user, product, quantity, time in lines:
        currency, price = prices[product]
        if user and quantity and price:
            bought[user, currency].append((time, price * quantity))
    values = {key: (max(t for t, _ in rows), len(rows), sum(r for _, r in rows)) for key, rows in bought.items()}
    expected = set()
    for (user, currency), own in values.items():
        others = [v for (_, c), v in values.items() if c == currency]
        expected.add((user, currency, *own, *(1 + 5 * sum(o[i] < own[i] for o in others) // len(others) for i in range(3))))
    found = [tuple(r) for r in customer_value_scores(orders, times, products).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert customer_value_scores(orders.limit(0), times, products).count() == 0
