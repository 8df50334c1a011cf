"""Streaming versions of the load and of three running reports.

Each job reads new files of a source as they land, cleans them with the same rules
as the batch load, and keeps its progress in a checkpoint folder, so a restart
neither loses nor repeats rows:

* loads append to a file sink, which commits each micro-batch exactly once;
* running totals keep their aggregates in checkpointed state and write the complete,
  small result after every micro-batch into a folder of its own (no group is ever
  closed, so late rows still count).
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidymart.functions.retail import sales_channel
from tidymart.operators.cleaners import _clean_columns, clean_times
from tidymart.operators.transforms import drop_columns, drop_empty_rows, nullify_tokens
from tidymart.functions.retail import round_money
from tidymart.plans.sales import orders_count, sales, units_sum, with_stores
from tidymart.schemas import RAW_SCHEMAS, UNIQUE_ROW_IDS


def read_stream(spark: SparkSession, folder: str, source: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of one raw source in ``folder``.

    By default these are ``<source>.parquet``, a file or a folder of part files, and later
    files or folders named ``<source>-<anything>.parquet``.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[source])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{glob or source + '{,-*}.parquet'}")


def clean_order_stream(raw: DataFrame, trust_row_id: bool = True) -> DataFrame:
    """The fact-table cleaning rules on a stream.

    Row-wise steps run per micro-batch; removing repeated rows is a stateful
    de-duplication across all batches, so a row delivered again (say, in a re-sent
    file) is dropped. The source declares ``level_0`` unique, so two rows with the same
    ``level_0`` are the same row: with ``trust_row_id`` the state keeps only that id
    (8 bytes a row) instead of whole rows.
    """
    row_id = UNIQUE_ROW_IDS.get("orders_table")
    df = raw.transform(drop_columns, ["first_name", "last_name", "col_1", "1", "index"])
    df = df.transform(nullify_tokens)
    df = df.dropDuplicates([row_id]) if trust_row_id and row_id in df.columns else \
        df.dropDuplicates()
    df = (df.transform(drop_empty_rows)
             .withColumn("product_quantity", F.col("product_quantity").try_cast("smallint")))
    return _clean_columns(df, "orders_table")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_load(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append a cleaned stream to ``target`` until the available input is processed."""
    run_to_end(stream.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start(target))


def maintain_totals(totals: DataFrame, result: str, checkpoint: str) -> None:
    """Keep the current totals under ``result``: after every micro-batch the complete
    totals go to a new ``epoch=<batch id>/attempt=<time>`` folder (a replayed batch
    adds an attempt rather than writing over one), so a reader never meets a
    half-written result and nothing is removed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a new attempt folder instead of over the old one.
        attempt = f"t{time.time_ns():020d}"
        batch.repartition(1).write.parquet(f"{result}/epoch={batch_id}/attempt={attempt}")

    run_to_end(totals.writeStream.outputMode("complete").foreachBatch(write)
               .option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def read_totals(spark: SparkSession, result: str) -> DataFrame:
    """The newest complete totals written by :func:`maintain_totals`."""
    epochs = spark.read.parquet(result)
    newest = epochs.agg(F.max(F.struct("epoch", "attempt"))).first()[0]
    return (epochs.filter((F.col("epoch") == newest["epoch"])
                          & (F.col("attempt") == newest["attempt"]))
            .drop("epoch", "attempt"))


def stream_key(*parts: str) -> str:
    """A folder name that keeps the progress of different inputs apart."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


# ---- the five jobs, on explicit folders ----

def orders_load(spark: SparkSession, folder: str, target: str, checkpoint: str,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    append_load(clean_order_stream(read_stream(spark, folder, "orders_table", glob,
                                               max_files_per_trigger)), target, checkpoint)
    return spark.read.parquet(target)


def sale_times_load(spark: SparkSession, folder: str, target: str, checkpoint: str,
                    glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    append_load(clean_times(read_stream(spark, folder, "date_times", glob,
                                        max_files_per_trigger)), target, checkpoint)
    return spark.read.parquet(target)


def channel_totals(spark: SparkSession, folder: str, stores: DataFrame, result: str,
                   checkpoint: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    orders = clean_order_stream(read_stream(spark, folder, "orders_table", glob,
                                            max_files_per_trigger))
    totals = (with_stores(orders, stores, ["store_code", "store_type"])
              .groupBy(sales_channel("store_type").alias("location"))
              .agg(F.count(F.lit(1)).alias("number_of_sales"),
                   units_sum("product_quantity_count")))
    maintain_totals(totals, result, checkpoint)
    return read_totals(spark, result).select("number_of_sales", "product_quantity_count",
                                             "location")


def monthly_revenue(spark: SparkSession, folder: str, times: DataFrame, products: DataFrame,
                    result: str, checkpoint: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    orders = clean_order_stream(read_stream(spark, folder, "orders_table", glob,
                                            max_files_per_trigger))
    totals = (sales(orders, times, products)
              .groupBy(F.year("date_timestamp").cast("int").alias("year"),
                       F.month("date_timestamp").cast("int").alias("month"), "currency")
              .agg(orders_count(), units_sum(), F.sum("revenue").alias("revenue_exact")))
    maintain_totals(totals, result, checkpoint)
    return read_totals(spark, result).select(
        "year", "month", "currency", "orders", "units",
        round_money("revenue_exact").alias("revenue"))


def sales_per_hour(spark: SparkSession, folder: str, result: str, checkpoint: str,
                   glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    times = clean_times(read_stream(spark, folder, "date_times", glob, max_files_per_trigger))
    totals = (times.groupBy(F.window("date_timestamp", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("sales"))
              .select(F.col("w.start").alias("window_start"), "sales"))
    maintain_totals(totals, result, checkpoint)
    return read_totals(spark, result)
