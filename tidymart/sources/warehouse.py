"""A folder of published tables with all-or-nothing publication.

Layout under the warehouse root::

    <table>/run=<run_id>/attempt=<a>/          one run's copy of a table
    _runs/run=<run_id>/table=<t>/attempt=<a>/  a marker: a run finished staging a table
    _manifests/run=<run_id>/                   the table -> folder map a run published

A run stages every table into fresh ``run=<run_id>`` folders, checks them, and only
then writes its manifest. Readers follow the newest manifest, so they see either the
previous complete set of tables or the new one, never a mix, and a run that stops
part way leaves nothing visible. A restart can pick up the stopped run's finished
tables from its markers. Every write goes to a new folder, so nothing is ever written
over or removed; old runs stay on disk until the owner expires them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType()),
])
MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("published_by", T.StringType()),
])


def _attempt() -> str:
    """Sortable by time, unique across attempts."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent runs."""
    now = time.time()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now * 1000) % 1000:03d}-" \
        + uuid.uuid4().hex[:8]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths ----
    def table_path(self, name: str, run_id: str) -> str:
        """A fresh folder for one attempt at writing a table of a run: nothing is ever
        written over, so a retried or resumed run never removes earlier output."""
        return f"{self.root}/{name}/run={run_id}/attempt={_attempt()}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def _read_or_none(self, path: str, schema: T.StructType) -> DataFrame | None:
        full = T.StructType(list(schema.fields) + [T.StructField("run", T.StringType())])
        if not self._exists(path):
            return None
        try:
            df = self.spark.read.schema(full).parquet(path)
            df.schema
            return df
        except Exception:  # no such folder yet
            return None

    # ---- staging ----
    def stage(self, name: str, df: DataFrame, run_id: str,
              partition_by: list[str] | None = None) -> str:
        """Write one table of a run into a fresh folder and return that folder."""
        path = self.table_path(name, run_id)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def mark_staged(self, run_id: str, name: str, path: str, rows_before: int | None,
                    rows_after: int | None) -> None:
        """Record that a run finished staging one table (one folder per table, so tables
        staged at the same time never write into the same folder)."""
        marker = self.spark.createDataFrame([(name, path, rows_before, rows_after)], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/_runs/run={run_id}/table={name}/attempt={_attempt()}")

    def _markers(self, path: str) -> DataFrame | None:
        if not self._exists(path):
            return None
        try:
            return self.spark.read.parquet(path)
        except Exception:  # a folder with no finished marker yet
            return None

    def staged(self, run_id: str) -> dict[str, tuple[str, int | None, int | None]]:
        """Tables a run finished staging: name -> (path, rows_before, rows_after)."""
        df = self._markers(f"{self.root}/_runs/run={run_id}")
        if df is None:
            return {}
        return {r.table_name: (r.path, r.rows_before, r.rows_after)
                for r in df.select(*MARKER_SCHEMA.fieldNames()).collect()}

    def unfinished_run(self) -> str | None:
        """The newest run that staged something but never published, if any."""
        runs = self._markers(f"{self.root}/_runs")
        if runs is None:
            return None
        published = self._read_or_none(f"{self.root}/_manifests", MANIFEST_SCHEMA)
        started = {str(r.run) for r in runs.select("run").distinct().collect()}
        done = set() if published is None else {
            r.published_by for r in published.select("published_by").distinct().collect()}
        newest_published = max(done) if done else ""
        pending = sorted(r for r in started - done if r > newest_published)
        return pending[-1] if pending else None

    # ---- publication ----
    def current(self) -> dict[str, str]:
        """Published table name -> folder, each from the newest manifest that names it."""
        df = self._read_or_none(f"{self.root}/_manifests", MANIFEST_SCHEMA)
        if df is None:
            return {}
        newest = df.groupBy("table_name").agg(F.max_by("path", "run").alias("path"))
        return {r.table_name: r.path for r in newest.collect()}

    def publish(self, run_id: str, tables: dict[str, str]) -> dict[str, str]:
        """Make ``tables`` current in one step, keeping every other published table as it is.

        A manifest names its own tables only and lies in a folder named for the time of
        publication. Loads that run side by side keep each other's tables, and a write
        that was cut short does not stand in the way of the next.
        """
        rows = [(name, path, run_id) for name, path in sorted(tables.items())]
        published = f"t{time.time_ns():020d}-{run_id}"
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.root}/_manifests/run={published}"))
        return self.current()

    def read(self, name: str) -> DataFrame:
        paths = self.current()
        if name not in paths:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return self.spark.read.parquet(paths[name])

    def version(self, name: str, run_id: str) -> DataFrame:
        """A table as the run ``run_id`` published it, whatever was published since."""
        published = self._read_or_none(f"{self.root}/_manifests", MANIFEST_SCHEMA)
        found = [] if published is None else published.filter(
            (F.col("table_name") == name) & (F.col("published_by") == run_id)).select("path").collect()
        if not found:
            raise KeyError(f"run {run_id} has not published {name!r} under {self.root}")
        return self.spark.read.parquet(found[0][0])

    def has(self, name: str) -> bool:
        return name in self.current()
