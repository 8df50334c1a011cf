"""Analyses against reference SQL, and the approximate ones against exact answers."""

from __future__ import annotations

import bisect

import pytest

from tests.oracle import assert_same, duck, rows_of_spark
from tidymart import jobs
from tidymart.operators.cleaners import with_clean_tables
from tidymart.plans import analyses as an

EXACT = {
    "monthly_revenue_by_currency": (an.MONTHLY_REVENUE_BY_CURRENCY_SQL, False),
    "revenue_by_store": (an.REVENUE_BY_STORE_SQL, False),
    "revenue_by_country_year": (an.REVENUE_BY_COUNTRY_YEAR_SQL, False),
    "top_products_by_revenue": (an.TOP_PRODUCTS_BY_REVENUE_SQL, False),
    "revenue_by_weight_class": (an.REVENUE_BY_WEIGHT_CLASS_SQL, False),
    "revenue_by_category": (an.REVENUE_BY_CATEGORY_SQL, False),
    "yearly_sales_growth": (an.YEARLY_SALES_GROWTH_SQL, False),
    "top_localities_by_revenue": (an.TOP_LOCALITIES_BY_REVENUE_SQL, False),
    "revenue_per_staff_by_store": (an.REVENUE_PER_STAFF_BY_STORE_SQL, False),
    "sales_by_user_country": (an.SALES_BY_USER_COUNTRY_SQL, False),
    "store_rank_within_country": (an.STORE_RANK_WITHIN_COUNTRY_SQL, False),
    "store_type_share_by_country": (an.STORE_TYPE_SHARE_BY_COUNTRY_SQL, False),
    "product_mix_by_channel": (an.PRODUCT_MIX_BY_CHANNEL_SQL, False),
    "average_basket_by_store_type": (an.AVERAGE_BASKET_BY_STORE_TYPE_SQL, False),
    "card_provider_share": (an.CARD_PROVIDER_SHARE_SQL, False),
    "orders_on_expired_cards": (an.ORDERS_ON_EXPIRED_CARDS_SQL, False),
    "card_reuse_across_users": (an.CARD_REUSE_ACROSS_USERS_SQL, False),
    "removed_product_sales": (an.REMOVED_PRODUCT_SALES_SQL, False),
    "users_without_orders": (an.USERS_WITHOUT_ORDERS_SQL, False),
    "products_never_sold": (an.PRODUCTS_NEVER_SOLD_SQL, False),
    "stores_without_sales": (an.STORES_WITHOUT_SALES_SQL, False),
    "sales_by_time_period": (an.SALES_BY_TIME_PERIOD_SQL, False),
    "sales_by_weekday_hour": (an.SALES_BY_WEEKDAY_HOUR_SQL, False),
    "sales_heatmap_month_time_period": (an.SALES_HEATMAP_MONTH_TIME_PERIOD_SQL, False),
    "daily_sales_series": (an.DAILY_SALES_SERIES_SQL, False),
    "time_to_next_sale": (an.TIME_TO_NEXT_SALE_SQL, False),
    "longest_gaps_between_sales": (an.LONGEST_GAPS_BETWEEN_SALES_SQL, True),
    "avg_gap_by_store": (an.AVG_GAP_BY_STORE_SQL, False),
    "user_order_summary": (an.USER_ORDER_SUMMARY_SQL, False),
    "purchase_frequency": (an.PURCHASE_FREQUENCY_SQL, False),
    "first_purchase_lag": (an.FIRST_PURCHASE_LAG_SQL, False),
    "users_by_country_join_year": (an.USERS_BY_COUNTRY_JOIN_YEAR_SQL, False),
    "approx_top_products": (an.APPROX_TOP_PRODUCTS_SQL, False),
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", list(EXACT))
def test_analysis_matches_reference_sql(spark, request, which, name):
    source_dir = request.getfixturevalue(which)
    sql, ordered = EXACT[name]
    assert_same(getattr(jobs, name)(spark, source_dir), source_dir, with_clean_tables(sql),
                ordered=ordered, digits=4)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_users_within_bound(spark, request, which):
    source_dir = request.getfixturevalue(which)
    got = {(r[0], r[1]): r[2] for r in rows_of_spark(jobs.approx_distinct_users_by_month(spark, source_dir))}
    want = {(r[0], r[1]): r[2] for r in duck(source_dir).sql(
        with_clean_tables(an.EXACT_DISTINCT_USERS_BY_MONTH_SQL)).fetchall()}
    assert got.keys() == want.keys()
    for k, exact in want.items():
        assert abs(got[k] - exact) <= max(0.05 * exact, 1), (k, got[k], exact)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_price_quantiles_within_rank_error(spark, request, which):
    source_dir = request.getfixturevalue(which)
    prices: dict[str, list[float]] = {}
    for cur, price in duck(source_dir).sql(with_clean_tables(an.EXACT_PRICE_RANKS_SQL)).fetchall():
        prices.setdefault(cur, []).append(float(price))
    rows = jobs.approx_price_quantiles(spark, source_dir).collect()
    assert {r.currency for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r.currency])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = bisect.bisect_left(values, float(got))
            hi = bisect.bisect_right(values, float(got))
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (r.currency, q, got)
