"""The load: six raw sources cleaned, checked and published as a star schema.

For each chosen table: read the source (or its raw snapshot), clean it, and stage it
in a fresh folder. Then, from the staged copies (not by recomputing), count their rows, check
the primary keys, the fact table's foreign keys and the text widths, and publish all chosen
tables in one manifest, each with its findings beside it: ``<table>_key_violations`` and
``<table>_widths``. Counts come from finished files, so a stage that runs again after a lost
executor cannot change them. The result is an audit table, one row per loaded table.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart.operators import quality
from tidymart.operators.cleaners import CLEANERS, with_clean_tables
from tidymart.schemas import (CLEAN_SCHEMAS, FOREIGN_KEYS, PRIMARY_KEYS, RAW_SCHEMAS, SOURCE_OF,
                              TARGET_NAMES, TARGET_OF, UNIQUE_ROW_IDS)
from tidymart.sources.warehouse import Warehouse, new_run_id

log = logging.getLogger(__name__)

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()), T.StructField("loss_percent", T.DoubleType()),
    T.StructField("status", T.StringType()), T.StructField("bad_key_rows", T.LongType()),
    T.StructField("orphan_rows", T.LongType()),
])

# Row-loss thresholds, in percent: above WARN is a warning, above zero information.
LOSS_WARN_PERCENT = 10.0

RAW_SUFFIX = "_raw"
WIDTHS_SUFFIX = "_widths"
VIOLATIONS_SUFFIX = "_key_violations"


def loss_status(rows_before, rows_after):
    """(loss_percent, status) of one table; loss is NULL and status ``empty`` with no input."""
    if not rows_before:
        return None, "empty"
    loss = 100.0 - 100.0 * rows_after / rows_before
    if loss > LOSS_WARN_PERCENT:
        return loss, "warning"
    if loss > 0:
        return loss, "info"
    return loss, "ok"


def clean_table(target: str, raw: DataFrame) -> DataFrame:
    if target == "orders_table":
        return CLEANERS[target](raw, trust_row_id=UNIQUE_ROW_IDS.get("orders_table") in raw.columns)
    return CLEANERS[target](raw)


def _stage_one(wh: Warehouse, run_id: str, target: str, raw: DataFrame) -> tuple[str, int, int]:
    path = wh.stage(target, clean_table(target, raw), run_id)
    rows_before, rows_after = raw.count(), wh.spark.read.parquet(path).count()
    wh.mark_staged(run_id, target, path, rows_before, rows_after)
    return path, rows_before, rows_after


def in_parallel(fn, items):
    """Run independent Spark jobs side by side (Spark schedules jobs from several threads)."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(fn, items))


def bad_key_rows(df: DataFrame, key: str | None) -> DataFrame:
    """One row: cleaned rows whose key is NULL or shared with another row."""
    if key is None:
        return df.sparkSession.createDataFrame([(0,)], "bad_key_rows bigint")
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.filter(F.col(key).isNull() | (F.col("n") > 1))
    return bad.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bad_key_rows"))


def load_tables(spark: SparkSession, read_raw, warehouse: Warehouse, targets=TARGET_NAMES,
                resume: bool = False, require_keys: bool = False) -> DataFrame:
    """Load the chosen targets; return their audit rows.

    ``read_raw(source_name)`` gives a raw source. With ``resume``, the newest run that
    stopped before publishing is continued: tables it finished staging are reused and
    the rest are staged again, so the outcome equals one uninterrupted run. With
    ``require_keys``, a NULL or repeated primary key stops the run before publishing.
    """
    targets = [t for t in TARGET_NAMES if t in set(targets)]
    if not targets:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    run_id = (warehouse.unfinished_run() if resume else None) or new_run_id()
    done = warehouse.staged(run_id)
    for target in targets:
        if target in done:
            log.info("reusing %s staged by run %s", target, run_id)
    todo = [t for t in targets if t not in done]
    fresh = in_parallel(lambda t: _stage_one(warehouse, run_id, t, read_raw(SOURCE_OF[t])), todo)
    staged: dict[str, tuple[str, int, int]] = {**done, **dict(zip(todo, fresh))}

    # Checks read the staged copies.
    tables = {t: spark.read.schema(CLEAN_SCHEMAS[t]).parquet(staged[t][0]) for t in targets}
    findings: dict[str, str] = {}

    def check(target: str) -> int:
        """Stage what the checks find in one table; the rows whose key is NULL or shared."""
        widths = f"{target}{WIDTHS_SUFFIX}"
        findings[widths] = warehouse.stage(widths, quality.column_max_lengths(tables[target], target), run_id)
        if PRIMARY_KEYS[target] is None:
            return 0
        name = f"{target}{VIOLATIONS_SUFFIX}"
        findings[name] = warehouse.stage(
            name, quality.key_violations(tables[target], PRIMARY_KEYS[target], target), run_id)
        return spark.read.parquet(findings[name]).agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]

    bad = dict(zip(targets, in_parallel(check, targets)))
    if require_keys and any(bad[t] for t in targets if PRIMARY_KEYS[t]):
        raise ValueError(f"primary key violations in staged run {run_id}: {bad}")
    orphans = None
    if "orders_table" in tables:
        published = warehouse.current()
        dims = {}
        for col, dim in FOREIGN_KEYS.items():
            if dim in tables:
                dims[col] = tables[dim]
            elif dim in published:
                dims[col] = spark.read.parquet(published[dim])
        if len(dims) == len(FOREIGN_KEYS):
            row_id = UNIQUE_ROW_IDS.get("orders_table")
            orphans = quality.orphan_row_count(
                tables["orders_table"], dims, row_id or "level_0",
                row_id_unique=row_id in tables["orders_table"].columns).first()[0]

    warehouse.publish(run_id, {t: staged[t][0] for t in targets} | findings)
    rows = []
    for t in targets:
        _, before, after = staged[t]
        loss, status = loss_status(before, after)
        if status == "warning":
            log.warning("%s lost %.2f%% of its rows in cleaning", t, loss)
        elif status == "info":
            log.info("%s lost %.2f%% of its rows in cleaning", t, loss)
        rows.append((t, before, after, loss, status, bad[t],
                     orphans if t == "orders_table" else None))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def snapshot_sources(spark: SparkSession, read_raw, warehouse: Warehouse,
                     targets=TARGET_NAMES) -> DataFrame:
    """Store every chosen source unchanged as ``<target>_raw`` and report its row count."""
    run_id = new_run_id()
    paths, rows = {}, []
    for target in [t for t in TARGET_NAMES if t in set(targets)]:
        name = target + RAW_SUFFIX
        paths[name] = warehouse.stage(name, read_raw(SOURCE_OF[target]), run_id)
        rows.append((name, spark.read.parquet(paths[name]).count()))
    warehouse.publish(run_id, paths)
    return spark.createDataFrame(rows, "table_name string, raw_rows bigint")


def snapshot_reader(warehouse: Warehouse):
    """A ``read_raw`` that reads the published raw snapshots instead of the sources."""
    def read(source: str) -> DataFrame:
        return warehouse.read(TARGET_OF[source] + RAW_SUFFIX).select(
            *[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[source].fields])
    return read


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the audit of a full load, over the raw sources.
# ---------------------------------------------------------------------------

def _audit_sql() -> str:
    clean_name = {t: ("orders_table_clean" if t == "orders_table" else t) for t in TARGET_NAMES}
    parts = []
    for t in TARGET_NAMES:
        key = PRIMARY_KEYS[t]
        bad = (f"(SELECT coalesce(sum(n), 0) FROM (SELECT {key}, count(*) AS n FROM {t} "
               f"GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1))") if key else "0"
        orphan = "NULL"
        if t == "orders_table":
            cond = " OR ".join(
                f"(o.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{c} = o.{c}))"
                for c, d in FOREIGN_KEYS.items())
            orphan = f"(SELECT count(*) FROM orders_table_clean o WHERE {cond})"
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {SOURCE_OF[t]}) AS rows_before, "
            f"(SELECT count(*) FROM {clean_name[t]}) AS rows_after, {bad} AS bad_key_rows, "
            f"{orphan} AS orphan_rows")
    body = " UNION ALL ".join(parts)
    return with_clean_tables(f"""
SELECT table_name, rows_before, rows_after,
       CASE WHEN rows_before > 0 THEN 100.0 - 100.0 * rows_after / rows_before END AS loss_percent,
       CASE WHEN rows_before = 0 THEN 'empty'
            WHEN 100.0 - 100.0 * rows_after / rows_before > 10 THEN 'warning'
            WHEN 100.0 - 100.0 * rows_after / rows_before > 0 THEN 'info' ELSE 'ok' END AS status,
       CAST(bad_key_rows AS BIGINT) AS bad_key_rows, CAST(orphan_rows AS BIGINT) AS orphan_rows
FROM ({body}) a""")


LOAD_AUDIT_SQL = _audit_sql()

SNAPSHOT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}{RAW_SUFFIX}' AS table_name, count(*) AS raw_rows FROM {s}"
    for t, s in SOURCE_OF.items())
