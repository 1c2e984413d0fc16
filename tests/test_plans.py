"""Physical plan shape: pushdown, pruning, no Python in relational queries, bounded windows."""

from __future__ import annotations

import pytest

from tallyspark.plans import business, quality, reporting, statistics


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


RELATIONAL = [business.sales_by_category, business.top_customers, business.month_over_month,
              business.top_products_per_category, business.region_category_pivot, business.key_insights,
              reporting.dashboard_cube, reporting.dashboard_slice, quality.export_batch_audit,
              quality.customer_lookup_enrichment, statistics.rolling_trend, statistics.sample_orders_fraction]


@pytest.mark.parametrize("query", RELATIONAL, ids=[q.__name__ for q in RELATIONAL])
def test_no_python_in_relational_plans(spark, sf_small, query):
    text = formatted(query(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_filters_reach_the_scan(spark, sf_small):
    text = formatted(business.south_high_value_orders(spark, sf_small))
    assert "PushedFilters: [IsNotNull(region), IsNotNull(net_sales), EqualTo(region,South)" in text
    assert "TakeOrderedAndProject" in text


def test_columns_are_pruned(spark, sf_small):
    text = formatted(business.sales_by_category(spark, sf_small))
    assert "ReadSchema: struct<category:string,net_sales:decimal(12,2)>" in text
    assert "HashAggregate" in text


def test_windows_run_over_aggregates(spark, sf_small):
    """The printed tree lists the window above (before) the aggregate that feeds it."""
    text = formatted(business.top_products_per_category(spark, sf_small))
    window_at = text.index("Window")
    aggregate_at = text.index("HashAggregate")
    assert aggregate_at > window_at
