"""The ten business reports on small tables with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from tidymart import jobs


@pytest.fixture(scope="module")
def tables(spark):
    stores = [("a1", "Local", "DE", "Bonn", 3), ("a2", "Outlet", "DE", "Bonn", 4), ("b1", "Local", "GB", "Leeds", 10),
              ("w", "Web Portal", "GB", None, 100), ("u", "Mall Kiosk", "US", "Reno", None)]
    times = [("t1", datetime(2020, 1, 10)), ("t2", datetime(2020, 1, 20)), ("t3", datetime(2021, 3, 1)), ("t4", datetime(2021, 3, 3))]
    orders = [(1, "t1", "a1", "p1", 2), (2, "t2", "a2", "p2", 1), (3, "t3", "b1", "p1", 4), (4, "t4", "w", "p2", 3)]
    make = spark.createDataFrame
    return {"stores": make(stores, "store_code string, store_type string, country_code string, locality string, staff_numbers short"),
            "times": make([(*t, "Midday") for t in times], "date_uuid string, date_timestamp timestamp_ntz, time_period string"),
            "products": make([("p1", "£", "2.50"), ("p2", "$", "10.00")], "product_code string, currency string, price string")
            .selectExpr("product_code", "currency", "CAST(price AS DECIMAL(12,2)) AS product_price",
                        "'x' AS product_name", "'toys' AS category", "'Light' AS weight_class", "true AS still_available"),
            "orders": make(orders, "level_0 long, date_uuid string, store_code string, product_code string, product_quantity short")}


CASES = {
    "stores_by_country": (["stores"], [("DE", 2), ("GB", 1), ("US", 1)]),
    "top_store_country": (["stores"], [("DE", 2)]),
    "top_store_localities": (["stores"], [("Bonn", 2), ("Leeds", 1), ("Reno", 1)]),
    "top_sales_months": (["orders", "times", "products"], [("$", 30, 3), ("$", 10, 1), ("£", 10, 3), ("£", 5, 1)]),
    "store_type_share": (["orders", "stores"], [("Local", 2, 50), ("Outlet", 1, 25), ("Web Portal", 1, 25)]),
    "top_sales_year_months": (["orders", "times", "products"],
                              [("$", 30, 2021, 3), ("$", 10, 2020, 1), ("£", 10, 2021, 3), ("£", 5, 2020, 1)]),
    "staff_by_country": (["stores"], [(None, "US"), (110, "GB"), (7, "DE")]),
    "country_store_type_sales": (["orders", "times", "products", "stores"], [("£", 5, "Local", "DE"), ("$", 10, "Outlet", "DE")]),
    "avg_time_between_sales": (["times"], [(2020, 208 * 86400), (2021, 2 * 86400)]),
}


def test_report_columns(spark, sf0001):
    df = jobs.top_sales_months(spark, sf0001)
    assert df.columns == ["currency", "total_sales", "month"]
    assert dict(df.dtypes) == {"currency": "string", "total_sales": "decimal(38,2)",
                               "month": "int"}
    share = jobs.store_type_share(spark, sf0001)
    assert dict(share.dtypes)["percentage_total"] == "decimal(38,2)"
