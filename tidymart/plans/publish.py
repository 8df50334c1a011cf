"""Outputs built on the published star schema: report tables and the wide sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.ids import packed_id, unpacked_id
from tidymart.functions.retail import line_revenue
from tidymart.plans import reports
from tidymart.plans.star import CleanStar
from tidymart.sources.warehouse import Warehouse, new_run_id

# The ten business reports, each with its default parameters.
REPORTS = {
    "stores_by_country": lambda s: reports.stores_by_country(s.stores),
    "top_store_country": lambda s: reports.top_store_country(s.stores),
    "top_store_localities": lambda s: reports.top_store_localities(s.stores),
    "top_sales_months": lambda s: reports.top_sales_months(s.orders, s.times, s.products),
    "sales_by_channel": lambda s: reports.sales_by_channel(s.orders, s.stores),
    "store_type_share": lambda s: reports.store_type_share(s.orders, s.stores),
    "top_sales_year_months": lambda s: reports.top_sales_year_months(s.orders, s.times,
                                                                     s.products),
    "staff_by_country": lambda s: reports.staff_by_country(s.stores),
    "country_store_type_sales": lambda s: reports.country_store_type_sales(
        s.orders, s.times, s.products, s.stores),
    "avg_time_between_sales": lambda s: reports.avg_time_between_sales(s.times),
}


def publish_reports(spark: SparkSession, star: CleanStar, warehouse: Warehouse) -> DataFrame:
    """Write each report as its own table (replacing earlier ones) and count its rows."""
    run_id = new_run_id()
    paths, rows = {}, []
    for name, build in REPORTS.items():
        path = warehouse.stage(name, build(star).coalesce(1), run_id)
        paths[name] = path
        rows.append((name, spark.read.parquet(path).count()))
    warehouse.publish(run_id, paths)
    return spark.createDataFrame(rows, "report_name string, rows bigint")


WIDE_COLUMNS = ["level_0", "date_timestamp", "time_period", "year", "month", "user_uuid",
                "user_country_code", "card_number", "card_provider", "store_code", "store_type",
                "store_country_code", "product_code", "category", "currency", "product_price",
                "product_quantity", "revenue"]


def _without_times(star: CleanStar) -> DataFrame:
    """Each sale with the columns of four dimensions. ``user_uuid`` and ``card_number`` are still packed,
    so that less moves between tasks."""
    return (star.orders.withColumns({c: packed_id(c) for c in ("date_uuid", "user_uuid", "card_number")})
            .join(star.users.select(packed_id("user_uuid").alias("user_uuid"),
                                    F.col("country_code").alias("user_country_code")),
                  "user_uuid", "inner")
            .join(star.cards.select(packed_id("card_number").alias("card_number"), "card_provider"), "card_number", "inner")
            .join(star.stores.select("store_code", "store_type",
                                     F.col("country_code").alias("store_country_code")),
                  "store_code", "inner")
            .join(star.products.select("product_code", "category", "currency",
                                       "product_price"), "product_code", "inner")
            .withColumn("date_uuid", unpacked_id("date_uuid")))


def sales_wide(star: CleanStar, columns: list[str] = WIDE_COLUMNS) -> DataFrame:
    """One row per sale with the columns of all five dimensions it joins to."""
    return _with_times(_without_times(star), star.times, columns)


def _with_times(sales: DataFrame, times: DataFrame, columns: list[str]) -> DataFrame:
    joined = (sales.join(times.select("date_uuid", "date_timestamp", "time_period"), "date_uuid", "inner")
              .withColumns({c: unpacked_id(c) for c in ("user_uuid", "card_number")}))
    return joined.select(
        *[F.year("date_timestamp").cast("int").alias(c) if c == "year"
          else F.month("date_timestamp").cast("int").alias(c) if c == "month"
          else line_revenue("product_price", "product_quantity").alias(c) if c == "revenue"
          else F.col(c) for c in columns])


def build_sales_wide_table(spark: SparkSession, star: CleanStar, warehouse: Warehouse,
                           name: str = "sales_wide") -> DataFrame:
    """Write the wide sales table partitioned by year and month, publish it, return it.

    A rebalance hint lets adaptive execution split a busy month over several writers
    and merge quiet ones, instead of one task per month.
    """
    run_id = new_run_id()
    wide = sales_wide(star).hint("rebalance", "year", "month")
    path = warehouse.stage(name, wide, run_id, partition_by=["year", "month"])
    warehouse.publish(run_id, {name: path})
    return spark.read.parquet(path).select(*WIDE_COLUMNS)


def publish_bucketed_sales(spark: SparkSession, star: CleanStar, warehouse: Warehouse, name: str,
                           buckets: int | None = None) -> tuple[str, str]:
    """Write the wide sales table and the sale times in matching buckets; return both table names.

    Rows with the same ``date_uuid`` lie in the same bucket of both tables, so joining them on it
    moves no rows between tasks. The tables are views of the session's catalog named after ``name``.
    Each run writes to fresh folders and then points the views at them, so a rerun replaces both
    tables and readers of the earlier ones are not disturbed.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run_id = new_run_id()

    def write(kind: str, table: DataFrame) -> tuple[str, str]:
        view = f"{name}_{kind}"
        stored = f"{view}_{run_id.replace('-', '_').lower()}"
        (table.write.bucketBy(buckets, "date_uuid").sortBy("date_uuid").option("compression", "zstd")
         .option("path", warehouse.table_path(f"{kind}_bucketed", run_id)).saveAsTable(stored))
        return view, stored

    # Dealt out as the buckets are, each task writes one file. The sales meet the sale times in
    # their buckets, so the finished rows are not dealt out once more.
    times = write("sale_times", star.times.withColumn("bucket", F.pmod(F.hash("date_uuid"), F.lit(buckets)))
                  .withColumn("date_uuid", packed_id("date_uuid")).repartitionById(buckets, "bucket")
                  .withColumn("date_uuid", unpacked_id("date_uuid")).drop("bucket"))
    sales = write("sales_wide", _with_times(_without_times(star).repartition(buckets, "date_uuid"), spark.table(times[1]),
                                            ["level_0", "date_uuid", *WIDE_COLUMNS[1:]]))
    names = [sales, times]
    for view, stored in names:
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {stored}")
    return names[0][0], names[1][0]


# Reference SQL (DuckDB) of the wide sales table, over cleaners.CLEAN_TABLES_SQL.
SALES_WIDE_SQL = """
SELECT o.level_0, dt.date_timestamp, dt.time_period,
       CAST(year(dt.date_timestamp) AS INTEGER) AS year,
       CAST(month(dt.date_timestamp) AS INTEGER) AS month,
       o.user_uuid, u.country_code AS user_country_code, o.card_number, c.card_provider,
       o.store_code, s.store_type, s.country_code AS store_country_code, o.product_code,
       p.category, p.currency, p.product_price, o.product_quantity,
       p.product_price * o.product_quantity AS revenue
FROM orders_table_clean o
JOIN dim_date_times dt ON dt.date_uuid = o.date_uuid
JOIN dim_users u ON u.user_uuid = o.user_uuid
JOIN dim_card_details c ON c.card_number = o.card_number
JOIN dim_store_details s ON s.store_code = o.store_code
JOIN dim_products p ON p.product_code = o.product_code"""
