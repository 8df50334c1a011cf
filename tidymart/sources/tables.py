"""Reading the six raw sources from a folder of files, with their declared schemas."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from tidymart.schemas import RAW_SCHEMAS

# Spark's error conditions for files that cannot be read.
READ_FAILURES = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER")


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, source_dir: str, name: str,
                fmt: str = "parquet") -> DataFrame:
    """One raw source with its declared schema, so nothing is inferred at read time.

    Parquet scans prune columns and push filters down, so a job reading two columns of
    a wide source reads only those two.
    """
    reader = spark.read.schema(RAW_SCHEMAS[name])
    if fmt == "parquet":
        return reader.parquet(source_path(source_dir, name, fmt))
    return reader.format(fmt).load(source_path(source_dir, name, fmt))


class Sources:
    """Lazy access to the raw sources under one folder: ``Sources(spark, d).raw("orders_table")``."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name, self.fmt)


def check_sources(spark: SparkSession, source_dir: str, names=None,
                  fmt: str = "parquet") -> DataFrame:
    """Per source: its row count and ``ok`` (rows), ``empty`` (none) or ``missing`` (unreadable).

    Runs one count per source. A missing path fails analysis and a damaged file the count;
    any other error is raised.
    """
    rows = []
    for name in names or RAW_SCHEMAS:
        try:
            count = read_source(spark, source_dir, name, fmt).count()
            rows.append((name, count, "ok" if count else "empty"))
        except AnalysisException:
            rows.append((name, None, "missing"))
        except (PySparkException, Py4JJavaError) as error:
            if not any(sign in str(error) for sign in READ_FAILURES):
                raise
            rows.append((name, None, "missing"))
    return spark.createDataFrame(rows, "source_name string, row_count bigint, status string")
