"""Streaming jobs: files arrive in several batches, the job restarts, nothing is lost or doubled."""

from __future__ import annotations

import os
import tempfile

from tests.oracle import assert_same
from tidymart import jobs
from tidymart.operators.cleaners import with_clean_tables
from tidymart.plans import analyses
from tidymart.plans.star import CleanStar
from tidymart.sources.tables import Sources
from tidymart.streaming import loads


def _split(spark, source_dir: str, source: str, parts: int, landing: str) -> list[str]:
    """Write the source as ``parts`` files into a scratch folder, returned in arrival order."""
    raw = Sources(spark, source_dir).raw(source)
    staging = os.path.join(landing, "_parts_" + source)
    raw.repartition(parts).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return [os.path.join(staging, f) for f in files]


def _arrive(files, landing, source, start):
    for i, f in enumerate(files):
        os.link(f, os.path.join(landing, f"{source}-{start + i:03d}.parquet"))


def test_sale_times_and_hourly_counts_survive_restart(spark, odd):
    landing = tempfile.mkdtemp(prefix="tidymart-landing-")
    out = tempfile.mkdtemp(prefix="tidymart-stream-")
    files = _split(spark, odd, "date_times", 3, landing)
    _arrive(files[:1], landing, "date_times", 0)
    loads.sale_times_load(spark, landing, f"{out}/times", f"{out}/ck_t")
    loads.sales_per_hour(spark, landing, f"{out}/hours", f"{out}/ck_h")
    _arrive(files[1:], landing, "date_times", 1)
    times = loads.sale_times_load(spark, landing, f"{out}/times", f"{out}/ck_t")
    hours = loads.sales_per_hour(spark, landing, f"{out}/hours", f"{out}/ck_h")
    assert_same(times, odd, with_clean_tables("SELECT * FROM dim_date_times"))
    assert_same(hours, odd, with_clean_tables(analyses.SALES_PER_HOUR_SQL))


def test_monthly_revenue_stream(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="tidymart-landing-")
    out = tempfile.mkdtemp(prefix="tidymart-stream-")
    _arrive(_split(spark, sf0001, "orders_table", 2, landing), landing, "orders_table", 0)
    star = CleanStar(Sources(spark, sf0001).raw)
    got = loads.monthly_revenue(spark, landing, star.times, star.products, f"{out}/m",
                                f"{out}/ck", max_files_per_trigger=1)
    assert_same(got, sf0001, with_clean_tables(analyses.MONTHLY_REVENUE_BY_CURRENCY_SQL))
