"""Monthly forecasts per store."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tidymart.plans.forecast import forecast_store_sales
from tidymart.plans.star import CleanStar
from tidymart.sources.tables import Sources


def _tables(spark, sales):
    orders = spark.createDataFrame([(s, n, str(i)) for i, (s, _, n) in enumerate(sales)],
                                   "store_code string, product_quantity short, date_uuid string")
    times = spark.createDataFrame([(str(i), t, "Midday") for i, (_, t, _) in enumerate(sales)],
                                  "date_uuid string, date_timestamp timestamp_ntz, time_period string")
    return orders, times


def test_seasons_and_new_stores(spark):
    # Made-up sales: "old" sells 10 a month and 40 each December; "new" opens in the last month.
    sales = [("old", datetime(y, m, 28, 23), 40 if m == 12 else 10) for y in (2018, 2019, 2020) for m in range(1, 13)]
    sales += [("new", datetime(2020, 12, 1), 5), ("new", datetime(2020, 12, 1), None), (None, datetime(2021, 5, 1), 9)]
    rows = forecast_store_sales(*_tables(spark, sales)).collect()
    found = {(r.store_code, r.month): (r.units, r.forecast) for r in rows}
    assert len(rows) == len(found) == 48
    assert found["old", date(2020, 12, 1)] == (40, pytest.approx(40)) and found["old", date(2020, 3, 1)] == (10, pytest.approx(10))
    assert found["new", date(2020, 11, 1)] == (0, 0.0) and found["new", date(2020, 12, 1)] == (5, 0.0)
    units, forecast = found["new", date(2021, 12, 1)]
    assert units is None and forecast > 5
    assert forecast_store_sales(*_tables(spark, [(None, datetime(2020, 1, 1), 1)])).count() == 0
    assert {r.forecast for r in forecast_store_sales(*_tables(spark, [("s", datetime(2020, 1, 1), None)])).collect()} == {0.0}


def test_better_than_last_year_and_blind_to_it(spark, sf001):
    star = CleanStar(Sources(spark, sf001).raw)
    rows = forecast_store_sales(star.orders, star.times).collect()
    past = {(r.store_code, r.month): r for r in rows if r.units is not None}
    first = min(month for _, month in past)
    before = {(r.store_code, r.month): r.units for r in star.orders.join(star.times, "date_uuid")
              .groupBy("store_code", F.to_date(F.date_trunc("month", "date_timestamp")).alias("month"))
              .agg(F.sum("product_quantity").alias("units")).collect()}
    own = sum((r.forecast - r.units) ** 2 for r in past.values())
    repeated = sum((before.get((s, m.replace(year=m.year - 1)), 0) - r.units) ** 2 for (s, m), r in past.items())
    assert own <= repeated
    late = star.times.filter(F.col("date_timestamp") >= F.lit(first)).select("date_uuid").withColumn("late", F.lit(True))
    changed = star.orders.join(late.distinct(), "date_uuid", "left").withColumn(
        "product_quantity", F.when(F.col("late"), 70).otherwise(F.col("product_quantity")))
    again = forecast_store_sales(changed, star.times).collect()
    assert {(r.store_code, r.month): pytest.approx(r.forecast) for r in again if r.units is not None} == {
        key: r.forecast for key, r in past.items()}
