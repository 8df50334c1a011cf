"""Data-quality jobs against reference SQL, plus hand-built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidymart import jobs
from tidymart.operators import quality

CASES = {
    "primary_key_violations": jobs.PRIMARY_KEY_VIOLATIONS_SQL,
    "orphan_order_keys": jobs.ORPHAN_ORDER_KEYS_SQL,
    "column_max_lengths": jobs.COLUMN_MAX_LENGTHS_SQL,
    "numeric_profile": jobs.NUMERIC_PROFILE_SQL,
    "find_bad_integers": jobs.FIND_BAD_INTEGERS_SQL,
    "find_bad_dates": jobs.FIND_BAD_DATES_SQL,
    "invalid_uuid_values": jobs.INVALID_UUID_VALUES_SQL,
    "phone_rejects": jobs.PHONE_REJECTS_SQL,
    "null_token_census": jobs.NULL_TOKEN_CENSUS_SQL,
    "duplicate_raw_rows": jobs.DUPLICATE_RAW_ROWS_SQL,
    "empty_columns_and_rows": jobs.EMPTY_COLUMNS_AND_ROWS_SQL,
    "check_sources": jobs.CHECK_SOURCES_SQL,
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_quality_job_matches_reference_sql(spark, request, which, name):
    source_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, source_dir), source_dir, CASES[name], digits=6)


def test_check_sources_reports_missing(spark, tmp_path):
    rows = {r.source_name: (r.row_count, r.status)
            for r in jobs.check_sources(spark, str(tmp_path)).collect()}
    assert rows["orders_table"] == (None, "missing")
    assert len(rows) == 6


def test_check_sources_reports_damaged_files(spark, tmp_path):
    (tmp_path / "orders_table.parquet").write_bytes(b"damaged on purpose for this test")
    spark.createDataFrame([("06",)], "month string").write.parquet(str(tmp_path / "date_times.parquet"))
    rows = {r.source_name: (r.row_count, r.status)
            for r in jobs.check_sources(spark, str(tmp_path)).collect()}
    assert rows["orders_table"] == (None, "missing") and rows["date_times"] == (1, "ok")


def test_quartiles_over_many_ranges(spark):
    import numpy as np

    values = np.random.default_rng(5).normal(size=3001).round(2)
    rows = [(float(v), i) for i, v in enumerate(values)] + [(7.0, 5000)] * 1500
    df = spark.createDataFrame(rows, "x double, id long").repartition(6)
    found = {r.column_name: (r.q25, r.q50, r.q75) for r in quality.quartiles(df, ["x", "id"]).collect()}
    for i, name in enumerate(["x", "id"]):
        assert found[name] == pytest.approx(np.percentile([r[i] for r in rows], [25, 50, 75]), abs=1e-9)


def test_key_violations_null_and_repeats(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    got = {(r.key_value, r.row_count) for r in quality.key_violations(df, "k", "t").collect()}
    assert got == {("a", 2), (None, 1)}


def test_weight_parse_failures_hand_built(spark):
    df = spark.createDataFrame(
        [("16oz",), ("16oz",), ("1KG",), ("0x5kg",), ("NULL",), (None,), ("2 x 3kg",), ("77g .",)],
        "weight string")
    got = {(r.weight, r.row_count) for r in quality.weight_parse_failures(df).collect()}
    assert got == {("16oz", 2), ("1KG", 1), ("0x5kg", 1)}


def test_numeric_profile_median_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    r = quality.numeric_profile(df, "t", ["x"]).first()
    assert (r.non_null, r.q50, r.q25, r.min, r.max) == (4, 2.5, 1.75, 1.0, 4.0)
    empty = quality.numeric_profile(df.filter(F.lit(False)), "t", ["x"]).first()
    assert empty.non_null == 0 and empty.mean is None and empty.q50 is None
