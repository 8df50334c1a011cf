"""Intermediate tables on the shared checkpoint storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidymart.session import ensure_checkpoint_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: several consumers see the same rows, also after an executor is
    lost, and nothing above is computed twice. The shuffle files behind the table are freed
    as soon as it is written.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)
