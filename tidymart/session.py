"""Session helpers: a configured SparkSession and the shared folders a job writes to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings a job of this library wants on any cluster: adaptive execution re-plans
# joins and shuffle sizes from runtime statistics, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "spark.tidymart.warehouse"


def build_session(master: str | None = None, app_name: str = "tidymart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so spark-submit decides. When no
    ``spark.checkpoint.dir`` is configured (a local run), a fresh folder under the
    system temporary directory is used in local mode only; on a cluster an unset
    ``spark.checkpoint.dir`` is an error, since executors need a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder on shared storage "
                "that every executor can reach")
        configured = tempfile.mkdtemp(prefix="tidymart-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Folder that holds published tables: ``spark.tidymart.warehouse``, else
    ``<spark.sql.warehouse.dir>/tidymart``."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "tidymart") if "://" not in base else base.rstrip("/") + "/tidymart"
