"""Report tables, the wide sales table and the export layout."""

from __future__ import annotations

import tempfile

from tests.oracle import assert_same
from tidymart.operators.cleaners import with_clean_tables
from tidymart.plans import publish
from tidymart.plans.star import CleanStar
from tidymart.sources.tables import Sources
from tidymart.sources.warehouse import Warehouse


def test_wide_table_matches_reference_sql(spark, odd):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidymart-wh-"))
    star = CleanStar(Sources(spark, odd).raw)
    wide = publish.build_sales_wide_table(spark, star, wh)
    assert wide.columns == publish.WIDE_COLUMNS
    assert_same(wide, odd, with_clean_tables(publish.SALES_WIDE_SQL))


def test_published_reports_equal_the_reports(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidymart-wh-"))
    star = CleanStar(Sources(spark, sf0001).raw)
    counts = {r.report_name: r.rows for r in publish.publish_reports(spark, star, wh).collect()}
    assert set(counts) == set(publish.REPORTS)
    for name, build in publish.REPORTS.items():
        expected = build(star)
        stored = wh.read(name)
        assert counts[name] == expected.count() == stored.count()
        assert stored.exceptAll(expected).count() == 0
