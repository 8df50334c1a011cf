"""Matching the customers of two systems that share no customer id."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.functions.ids import packed_id, unpacked_id
from tidymart.operators.transforms import string_columns

# What tells people apart. Country is left out: too many share it.
DETAILS = ("first_name", "last_name", "date_of_birth", "company", "email_address", "address", "phone_number", "join_date")
# Two rows are compared if they agree in all details of one of these sets. Each set is rare enough to
# meet few strangers, and no single missing or changed detail is in all of them.
MEETING_POINTS = (("first_name", "date_of_birth"), ("last_name", "date_of_birth"), ("date_of_birth", "join_date"),
                  ("email_address", "first_name"), ("phone_number", "first_name"), ("address", "join_date"))


def _met(people: DataFrame, side: str) -> DataFrame:
    """Each different row once for each meeting point whose details it has.

    Rows come here several times, so the id is packed and 64-bit hashes stand for texts.
    """
    texts = string_columns(people)
    details = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) if c in texts else F.col(c) for c in DETAILS]
    keys = F.array(*[F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in point]),
                            F.xxhash64(F.lit(i), *point)) for i, point in enumerate(MEETING_POINTS)])
    return (people.filter("user_uuid IS NOT NULL").select(packed_id("user_uuid").alias("user_uuid"), *details).distinct()
            .select(F.struct("user_uuid", *DETAILS).alias(side), F.explode(F.array_compact(keys)).alias("key")))


def link_customers(first: DataFrame, second: DataFrame, least: int = 3) -> DataFrame:
    """(user_uuid, next_user_uuid) of customers who are the same person by their details.

    A pair agrees in ``least`` details or more, and neither side agrees as well with anybody else:
    customers whom nothing tells apart are not matched. Ids name the customers and are not compared.
    """
    agreeing = reduce(add, [F.when(F.col(f"a.{c}") == F.col(f"b.{c}"), 1).otherwise(0) for c in DETAILS])
    pairs = (_met(first, "a").join(_met(second, "b"), "key").withColumn("agreeing", agreeing)
             .filter(F.col("agreeing") >= least)
             .groupBy(F.col("a.user_uuid").alias("user_uuid"), F.col("b.user_uuid").alias("next_user_uuid"))
             .agg(F.max("agreeing").alias("agreeing")))
    for side in ("user_uuid", "next_user_uuid"):
        own = Window.partitionBy(side)
        pairs = pairs.withColumn(f"best_{side}", F.max("agreeing").over(own))
        pairs = pairs.withColumn(f"equals_{side}", F.count_if(F.col("agreeing") == F.col(f"best_{side}")).over(own))
    return pairs.filter("""agreeing = best_user_uuid AND agreeing = best_next_user_uuid
                           AND equals_user_uuid = 1 AND equals_next_user_uuid = 1""").select(
                               *[unpacked_id(c).alias(c) for c in ("user_uuid", "next_user_uuid")])
