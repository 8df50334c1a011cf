"""Forecasts of monthly sales per store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.plans.sales import units_sum, with_times
from tidymart.staging import stored

YEAR = 12


def forecast_store_sales(orders: DataFrame, times: DataFrame, years: int = 5) -> DataFrame:
    """Units per store and month: the past twelve months beside a forecast, and the next twelve.

    A forecast is the store's mean month times the season: how the calendar month compares with the
    mean month over all stores. Both come from the last ``years`` before the forecast year, so the
    forecasts of the past year know nothing of it and show how good the method is. A store's mean
    starts with its first sale; a store without earlier sales is forecast to sell nothing.

    Only the sums per store and month are kept; everything after is small.
    """
    month = F.to_date(F.date_trunc("month", "date_timestamp")).alias("month")
    monthly = stored(with_times(orders, times).filter("store_code IS NOT NULL").groupBy("store_code", month)
                     .agg(F.coalesce(units_sum(), F.lit(0)).alias("units")), "store-months")
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")

    def months_before(day: Column) -> Column:
        """Whole months from ``day`` to the last month with sales."""
        return (F.year(last) - F.year(day)) * YEAR + F.month(last) - F.month(day)

    # ``ahead`` is the number of months that the forecast must not know: 12 for the past year, 0 for the coming one.
    known = (monthly.select("store_code", "month", "units", months_before(F.col("month")).alias("age"),
                            F.explode(F.array(F.lit(YEAR), F.lit(0))).alias("ahead"))
             .withColumn("age", F.col("age") - F.col("ahead")).filter("age >= 0"))
    recent = known.filter(F.col("age") < years * YEAR)
    # A store that opened within these years is judged by the months since.
    opened = known.groupBy("store_code", "ahead").agg(F.least(F.max("age") + 1, F.lit(years * YEAR)).alias("months"))
    levels = (recent.groupBy("store_code", "ahead").agg(F.sum("units").alias("sold"))
              .join(opened, ["store_code", "ahead"]).select("store_code", "ahead", (F.col("sold") / F.col("months")).alias("level")))
    all_year = F.sum("units").over(Window.partitionBy("ahead"))
    seasons = (recent.groupBy("ahead", F.month("month").alias("calendar_month")).agg(F.sum("units").alias("units"))
               .select("ahead", "calendar_month", F.when(all_year > 0, YEAR * F.col("units") / all_year).alias("season")))

    step = F.explode(F.sequence(F.lit(1 - YEAR), F.lit(YEAR))).alias("step")
    wanted = (monthly.select("store_code").distinct().select("store_code", step)
              .select("store_code", F.add_months(last, F.col("step")).alias("month"),
                      F.when(F.col("step") <= 0, YEAR).otherwise(0).alias("ahead"))
              .withColumn("calendar_month", F.month("month")))
    expected = F.greatest(F.coalesce(F.col("level") * F.col("season"), F.lit(0.0)), F.lit(0.0))
    return (wanted.join(levels, ["store_code", "ahead"], "left").join(seasons, ["ahead", "calendar_month"], "left")
            .join(monthly, ["store_code", "month"], "left")
            .select("store_code", "month", F.when(F.col("ahead") == YEAR, F.coalesce("units", F.lit(0))).alias("units"),
                    expected.alias("forecast")))
