"""Business questions and KPI sheets against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tallyspark.plans import business as b
from tests.compare import check_query

CASES = [
    (b.category_performance_view, b.CATEGORY_PERFORMANCE_VIEW_SQL, True),
    (b.sales_by_category, b.SALES_BY_CATEGORY_SQL, True),
    (b.sales_by_region, b.SALES_BY_REGION_SQL, True),
    (b.profit_by_region, b.PROFIT_BY_REGION_SQL, True),
    (b.frequent_customers, b.FREQUENT_CUSTOMERS_SQL, True),
    (b.orders_with_category_average, b.ORDERS_WITH_CATEGORY_AVERAGE_SQL, False),
    (b.top_customers, b.TOP_CUSTOMERS_SQL, True),
    (b.top_products_per_category, b.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    (b.month_over_month, b.MONTH_OVER_MONTH_SQL, True),
    (b.top_products, b.TOP_PRODUCTS_SQL, True),
    (b.monthly_sales, b.MONTHLY_SALES_SQL, True),
    (b.segment_spend, b.SEGMENT_SPEND_SQL, True),
    (b.payment_share, b.PAYMENT_SHARE_SQL, False),
    (b.discount_by_category, b.DISCOUNT_BY_CATEGORY_SQL, False),
    (b.repeat_vs_one_time, b.REPEAT_VS_ONE_TIME_SQL, True),
    (b.sales_by_weekday, b.SALES_BY_WEEKDAY_SQL, True),
    (b.ship_mode_by_region, b.SHIP_MODE_BY_REGION_SQL, False),
    (b.above_average_orders, b.ABOVE_AVERAGE_ORDERS_SQL, True),
    (b.large_orders, b.LARGE_ORDERS_SQL, True),
    (b.category_order_stats, b.CATEGORY_ORDER_STATS_SQL, True),
    (b.kpi_summary, b.KPI_SUMMARY_SQL, True),
    (b.kpi_by_category, b.KPI_BY_CATEGORY_SQL, True),
    (b.kpi_by_region, b.KPI_BY_REGION_SQL, True),
    (b.kpi_by_month, b.KPI_BY_MONTH_SQL, True),
    (b.region_category_pivot, b.REGION_CATEGORY_PIVOT_SQL, True),
    (b.region_category_crosstab, b.REGION_CATEGORY_CROSSTAB_SQL, True),
    (b.filter_values, b.FILTER_VALUES_SQL, True),
    (b.key_insights, b.KEY_INSIGHTS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql, ordered):
    check_query(spark, query, sql, sf_small, ordered=ordered)


@pytest.mark.parametrize("query,sql,ordered", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql, ordered):
    check_query(spark, query, sql, odd_dir, ordered=False)


def test_south_high_value_orders(spark, sf_small):
    rows = b.south_high_value_orders(spark, sf_small).collect()
    assert len(rows) == 5
    assert all(r["region"] == "South" and r["net_sales"] > 5000 for r in rows)
    assert len({(r["order_id"], r["batch_id"]) for r in rows}) == 5


def test_order_preview(spark, sf_small):
    rows = b.order_preview(spark, sf_small).collect()
    assert len(rows) == 5
    assert [c for c in rows[0].asDict()] == ["order_id", "category", "net_sales"]

