"""Recommendations against a plain computation over all customers."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

from tidymart.plans.baskets import _best_of_cells, recommend_products


def test_equals_plain_computation(spark):
    draw = random.Random(5)
    goods = [f"p{i}" for i in range(25)]
    lines = [(f"u{draw.randrange(30)}", draw.choice(goods[:20])) for _ in range(150)]
    lines += [("everything", p) for p in goods] + [("alone", "own"), (None, "p1"), ("u1", None)] + lines[:20]
    catalog = [(p, p != "p3") for p in goods[:22]] + [("p4", True), ("p5", False), (None, True)]

    baskets, buyers = defaultdict(set), defaultdict(set)
    for user, product in lines:
        if user and product:
            baskets[user].add(product)
            buyers[product].add(user)
    expected = set()
    for user, basket in baskets.items():
        scores = {}
        for product in {p for p, there in catalog if there and p} - basket:
            scores[product] = sum((Decimal(repr(len(buyers[product] & buyers[b]) / math.sqrt(
                len(buyers[product]) * len(buyers[b])))).quantize(Decimal("1e-9"), ROUND_HALF_UP)
                for b in basket if buyers[product]), Decimal(0))
        best = sorted((-s, p) for p, s in scores.items() if s > 0)[:4]
        expected |= {(user, i, p, -s) for i, (s, p) in enumerate(best, 1)}

    orders = spark.createDataFrame(lines, "user_uuid string, product_code string")
    products = spark.createDataFrame(catalog, "product_code string, still_available boolean")
    found = [tuple(r) for r in recommend_products(orders, products, k=4).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert {tuple(r) for r in recommend_products(orders, products, k=4, held=60).collect()} == expected  # in many groups
    assert recommend_products(orders.limit(0), products).count() == 0


def test_passes_on_the_best_products_only():
    goods, customers = [f"p{i:03}" for i in range(200)], 50
    names = ["a", "b", *[f"u{i}" for i in range(customers)]]
    batch = pa.RecordBatch.from_pydict({
        "cell": pa.array([0] * len(names), pa.int32()), "name": names, "codes": [goods, goods[:100], *[["a", "b", "p001"]] * customers],
        "similarity": pa.array([[5] * 200, [3] * 100, *[None] * customers], pa.list_(pa.int64()))})
    found = [r for b in _best_of_cells([batch.slice(0, 1), batch.slice(1, 20), batch.slice(21)], 3) for r in b.to_pylist()]
    assert found == [{"user_uuid": name, "best": [{"minus": -8, "product_code": p} for p in ("p000", "p002", "p003")]} for name in names[2:]]
