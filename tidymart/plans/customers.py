"""Customer analyses: who comes back, who is worth most, and who is connected through shared payment cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.functions.retail import MONEY_TYPE
from tidymart.operators.components import connected_components
from tidymart.plans.sales import orders_count, revenue_sum, sales, with_times
from tidymart.staging import stored


def customer_cohort_retention(orders: DataFrame, times: DataFrame, users: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again, per later month.

    ``months_later`` counts calendar months. Each customer counts once a month, so
    repeated rows change nothing.
    """
    month = F.to_date(F.date_trunc("month", "date_timestamp")).alias("month")
    bought = (with_times(orders, times).select("user_uuid", month).distinct()
              .join(users.select("user_uuid"), "user_uuid", "left_semi"))
    bought = bought.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_uuid")))
    later = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month")).cast("int").alias("months_later")
    active = bought.groupBy("cohort_month", later).agg(F.count("*").alias("active_customers"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_customers", everyone)
            .select("cohort_month", "months_later", "cohort_customers", "active_customers",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention")))


def linked_customer_groups(orders: DataFrame) -> DataFrame:
    """Customers grouped over any number of shared cards, with the size of their group.

    Every customer of a card is linked to the card's first customer only, so a card that
    many share adds one link for each of them, not one for each pair.
    """
    used = stored(orders.select("user_uuid", "card_number").dropna().distinct(), "cards-used")
    first = used.groupBy("card_number").agg(F.min("user_uuid").alias("first_user"))
    groups = connected_components(used.join(first, "card_number"), "user_uuid", "first_user")
    placed = (used.join(groups.toDF("user_uuid", "group_id"), "user_uuid", "left")
              .withColumn("group_id", F.coalesce("group_id", "user_uuid")))
    sizes = placed.groupBy("group_id").agg(F.countDistinct("user_uuid").alias("customers"),
                                           F.countDistinct("card_number").alias("cards"))
    return (placed.select("user_uuid", "group_id").distinct().join(sizes, "group_id")
            .select("user_uuid", "group_id", "customers", "cards"))


def customer_value_scores(orders: DataFrame, times: DataFrame, products: DataFrame, levels: int = 5) -> DataFrame:
    """Scores from 1 to ``levels`` for how recently, how often and for how much customers buy.

    Customers are ranked within each currency, since amounts in different ones do not compare. A
    score tells which share of the customers has a strictly lower value, so equal values score alike.

    No currency is sorted in one task: the different values are counted in ranges, and all that is
    joined back to the customers is the smallest value of each score.
    """
    bought = sales(orders, times, products).dropna(subset=["user_uuid", "product_price", "product_quantity"])
    customers = stored(bought.groupBy("user_uuid", "currency").agg(
        F.max("date_timestamp").alias("last_sale"), orders_count(), revenue_sum()), "customer-values")
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01"))
    measures = {"recency_score": F.timestamp_diff("MICROSECOND", epoch, F.col("last_sale")),
                "frequency_score": F.col("orders"), "revenue_score": F.col("revenue")}
    measures = {name: value.cast(MONEY_TYPE) for name, value in measures.items()}

    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()]))
    ranged = stored(customers.select("currency", values.alias("v")).select("currency", "v.*")
                    .groupBy("currency", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
                    .repartitionByRange("currency", "measure", "value")
                    .withColumn("part", F.spark_partition_id()), "customer-value-counts")
    ranking = Window.partitionBy("currency", "measure")
    parts = (ranged.groupBy("currency", "measure", "part").agg(F.sum("n").alias("size"))
             .withColumns({"total": F.sum("size").over(ranking),
                           "before": F.sum("size").over(ranking.orderBy("part")) - F.col("size")}))
    upto = F.sum("n").over(Window.partitionBy("currency", "measure", "part").orderBy("value"))
    lower = F.col("before") + F.col("upto") - F.col("n")
    score = (1 + F.floor(levels * lower / F.col("total"))).cast("int")
    starts = (ranged.withColumn("upto", upto).join(parts, ["currency", "measure", "part"])
              .groupBy("currency", "measure", score.alias("score")).agg(F.min("value").alias("start"))
              .groupBy("currency").agg(F.collect_list(F.struct("measure", "score", "start")).alias("starts")))

    def scored(name: str, value: Column) -> Column:
        reached = F.filter("starts", lambda s: (s["measure"] == name) & (s["start"] <= value))
        return F.array_max(F.transform(reached, lambda s: s["score"])).alias(name)

    return customers.join(starts, "currency").select(
        "user_uuid", "currency", "last_sale", "orders", "revenue", *[scored(m, v) for m, v in measures.items()])
