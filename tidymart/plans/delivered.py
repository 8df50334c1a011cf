"""Load dimensions from sources in the formats they are delivered in, each checked where it lives.

Every source is read once, in its own format, and kept unchanged as a table. That read is its
check: it gives the row count, or shows that the source is missing. What could be read is then
cleaned and published; a broken source does not stop the others.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.plans.load import clean_table, in_parallel
from tidymart.schemas import RAW_SCHEMAS, TARGET_OF
from tidymart.sources.warehouse import Warehouse, new_run_id
from tidymart.staging import stored

log = logging.getLogger(__name__)


@dataclass
class Delivery:
    """One source in one format; ``read`` gives its rows, with at least the raw columns."""

    source_name: str
    source_format: str
    read: Callable[[], DataFrame]


def _received(delivery: Delivery) -> DataFrame | None:
    """The source as a stored table with its raw types, or None if Spark cannot read it."""
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[delivery.source_name].fields]
    try:
        return stored(delivery.read().select(*columns), f"delivered-{delivery.source_format}")
    except (PySparkException, Py4JJavaError) as error:
        log.warning("%s as %s cannot be read: %s", delivery.source_name, delivery.source_format, error)
        return None


def load_delivered(spark: SparkSession, deliveries: Iterable[Delivery], warehouse: Warehouse) -> DataFrame:
    """Check, clean and publish all deliveries; one row for each with its counts and status.

    Of a source that comes in several formats, the first that can be read is published.
    """
    deliveries = list(deliveries)
    received = in_parallel(_received, deliveries)
    run_id = new_run_id()
    paths: dict[str, str] = {}
    rows = []
    for delivery, raw in zip(deliveries, received):
        if raw is None:
            rows.append((delivery.source_name, delivery.source_format, None, "missing", None))
            continue
        target = TARGET_OF[delivery.source_name]
        path = warehouse.stage(target, clean_table(target, raw), run_id)
        paths.setdefault(target, path)
        count = raw.count()
        rows.append((delivery.source_name, delivery.source_format, count, "ok" if count else "empty",
                     spark.read.parquet(path).count()))
    if paths:
        warehouse.publish(run_id, paths)
    return spark.createDataFrame(
        rows, "source_name string, source_format string, row_count bigint, status string, rows_loaded bigint")
