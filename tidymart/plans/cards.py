"""Payment cards that seem to be in two places at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.retail import WEB_STORE_TYPE
from tidymart.plans.sales import with_times

EARTH_RADIUS_KM = 6371.0


def signed_coordinates(raw_stores: DataFrame) -> DataFrame:
    """Raw store responses with coordinates reduced to digits and dots, negative if a minus sign
    stands before the first digit. Other stray characters are lost."""
    def signed(name: str) -> Column:
        digits = F.regexp_replace(name, "[^0-9.]", "")
        return F.when(F.col(name).rlike("^[^0-9]*-"), F.concat(F.lit("-"), digits)).otherwise(digits)

    return raw_stores.withColumns({name: signed(name) for name in ("latitude", "longitude")})


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula)."""
    def half(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))

    part = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def impossible_card_use(orders: DataFrame, times: DataFrame, stores: DataFrame,
                        max_speed: float = 1000.0) -> DataFrame:
    """Pairs of sales on one card whose stores lie further apart than ``max_speed`` km/h allows.

    All sales of a card are compared, not only consecutive ones. Web sales and stores without
    valid coordinates are left out.

    Half the earth's circumference bounds the time within which two sales can conflict. Sales are
    joined by card and by periods of that length, so a card that is used all the time is spread
    over as many keys as there are periods.
    """
    if not max_speed > 0:
        raise ValueError("max_speed must be positive")
    period = math.ceil(math.pi * EARTH_RADIUS_KM / max_speed * 3600) + 1
    placed = (stores.filter((F.col("store_type") != WEB_STORE_TYPE) & (F.abs("latitude") <= 90)
                            & (F.abs("longitude") <= 180))
              .select("store_code", "latitude", "longitude").distinct())
    second = F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.lit("1970-01-01")), F.col("date_timestamp"))
    used = (with_times(orders, times).join(placed, "store_code").filter("card_number IS NOT NULL")
            .select("card_number", "level_0", second.alias("second"), "latitude", "longitude")
            .withColumn("period", F.floor(F.col("second") / period)))
    # The later sale lies in the same period as the earlier one or in the next.
    a = used.withColumn("period", F.explode(F.array("period", F.col("period") + 1))).alias("a")
    b = used.alias("b")
    apart = F.col("b.second") - F.col("a.second")
    distance = distance_km(*[F.col(f"{side}.{c}") for side in "ab" for c in ("latitude", "longitude")])
    in_order = (apart > 0) | ((apart == 0) & (F.col("a.level_0") < F.col("b.level_0")))
    conflict = ((F.col("a.card_number") == F.col("b.card_number")) & (F.col("a.period") == F.col("b.period"))
                & (F.col("a.level_0") != F.col("b.level_0")) & in_order & (distance > max_speed * apart / 3600))
    return a.join(b, conflict).select(
        "a.card_number", F.col("a.level_0").alias("first_line"), F.col("b.level_0").alias("second_line"),
        apart.alias("seconds_apart"), distance.alias("distance_km")).distinct()
