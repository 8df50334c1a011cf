"""Connected components against a plain union-find, on chains, stars and random links."""

from __future__ import annotations

import random

from tidymart.operators.components import connected_components


def union_find(links):
    parent: dict[int, int] = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        high, low = max(top(a), top(b)), min(top(a), top(b))
        parent[high] = low
    return {x: top(x) for x in parent if top(x) != x}


def test_components(spark):
    rng = random.Random(2)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(5000, i) for i in range(5001, 5200)]
    links += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(7, 7), (-5, 3), (3, -5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert {r["node"]: r["component"] for r in found.collect()} == union_find(links)


def test_no_links(spark):
    empty = spark.createDataFrame([], "a long, b long")
    assert connected_components(empty, "a", "b").count() == 0
