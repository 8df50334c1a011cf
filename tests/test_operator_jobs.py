"""Each operator job against its reference SQL on the odd tables (nulls, repeats, junk)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidymart import operator_jobs


@pytest.mark.parametrize("name", sorted(operator_jobs.OPERATOR_SQL))
def test_operator_job_matches_reference_sql(spark, odd, name):
    df = getattr(operator_jobs, name)(spark, odd)
    assert_same(df, odd, operator_jobs.OPERATOR_SQL[name], ordered=(name == "preview_rows"))


def test_drop_empty_columns_removes_only_empty_ones(spark, odd):
    kept = operator_jobs.drop_empty_columns(spark, odd).columns
    assert "level_0" in kept and "product_code" in kept
    assert set(kept) <= {"level_0", "index", "first_name", "last_name", "col_1", "date_uuid",
                         "user_uuid", "card_number", "store_code", "product_code",
                         "product_quantity"}


def test_profile_table_covers_every_column(spark, sf0001):
    rows = operator_jobs.profile_table(spark, sf0001).collect()
    by = {(r.table_name, r.column_name): r for r in rows}
    assert len(rows) == 46
    q = by[("orders_table", "product_quantity")]
    assert q.data_type == "smallint" and q.non_null > 0 and q.min >= 0 and q.q50 is not None
    assert by[("dim_users", "email_address")].mean is None
