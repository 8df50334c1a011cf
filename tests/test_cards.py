"""Cards in two places at once, against a comparison of all pairs of sales."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import permutations

import pytest

from tidymart.plans.cards import impossible_card_use, signed_coordinates

# Stores made up for the test: two at the same place, one without a position, one beyond the poles.
STORES = [("london", "Local", 51.5, -0.1), ("leeds", "Local", 53.8, -1.5), ("sydney", "Outlet", -33.9, 151.2),
          ("london2", "Outlet", 51.5, -0.1), ("web", "Web Portal", 10.0, 10.0), ("lost", "Local", None, 3.0),
          ("beyond", "Local", 95.0, 3.0), ("leeds", "Local", 53.8, -1.5)]
START = datetime(1969, 12, 30)


def _km(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in x] for x in (a, b)]
    return 6371 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))


def _found(spark, lines, speed):
    orders = spark.createDataFrame([(i, c, s, str(i)) for i, (c, s, _) in enumerate(lines)],
                                   "level_0 long, card_number string, store_code string, date_uuid string")
    times = spark.createDataFrame([(str(i), t, "Midday") for i, (*_, t) in enumerate(lines)],
                                  "date_uuid string, date_timestamp timestamp_ntz, time_period string")
    stores = spark.createDataFrame(STORES, "store_code string, store_type string, latitude double, longitude double")
    return [tuple(r) for r in impossible_card_use(orders, times, stores, speed).collect()]


@pytest.mark.parametrize("speed", [1000.0, 90.0, 100000.0])
def test_equals_all_pairs(spark, speed):
    draw = random.Random(3)
    lines = [(draw.choice(["busy", "busy", "calm", None]), draw.choice(STORES)[0],
              START + timedelta(minutes=30 * draw.randrange(400))) for _ in range(250)]
    places = {name: (lat, lon) for name, kind, lat, lon in STORES if kind != "Web Portal" and lat and lat <= 90}
    expected = {}
    for (i, (card, store, time)), (j, (other, there, later)) in permutations(enumerate(lines), 2):
        if card and card == other and store in places and there in places and (time, i) < (later, j):
            km, seconds = _km(places[store], places[there]), int((later - time).total_seconds())
            if store[:6] != there[:6] and km > speed * seconds / 3600:
                expected[card, i, j, seconds] = km
    found = _found(spark, lines, speed)
    assert expected and len(found) == len(expected)
    assert {r[:4]: r[4] for r in found} == pytest.approx(expected, abs=0.001)


def test_no_sales_and_no_speed(spark):
    assert _found(spark, [("alone", "london", START)], 1000.0) == []
    with pytest.raises(ValueError):
        _found(spark, [("alone", "london", START)], 0)


def test_signs_of_coordinates(spark):
    raw = spark.createDataFrame([("-1.5", "x-2"), ("5-1", "N 3.5"), (None, "--4")], "latitude string, longitude string")
    assert [tuple(r) for r in signed_coordinates(raw).collect()] == [("-1.5", "-2"), ("51", "3.5"), (None, "-4")]
