"""Dashboard selections, the cube, labels and the KPI report job."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.formatting import format_inr
from tallyspark.operators import dashboard
from tallyspark.plans import reporting as r
from tests.compare import check_query

CASES = [(r.weekly_kpi_report, r.WEEKLY_KPI_REPORT_SQL), (r.dashboard_records, r.DASHBOARD_RECORDS_SQL),
         (r.dashboard_slice, r.DASHBOARD_SLICE_SQL), (r.dashboard_cube, r.DASHBOARD_CUBE_SQL),
         (r.formatted_kpi_summary, r.FORMATTED_KPI_SUMMARY_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    check_query(spark, query, sql, sf_small)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_query(spark, query, sql, odd_dir)


def test_inr_labels(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["99999", "99999.6", "100000", "-25000000", "0.4"]],
                               "s decimal(22,2)")
    got = [row[0] for row in df.select(format_inr("s")).collect()]
    assert got == ["₹99,999", "₹1,00,000", "₹1.00L", "₹-2.50Cr", "₹0"]


def test_empty_selection_is_zero(spark, sf_small):
    from tallyspark.plans.clean_table import clean_orders
    rows = dashboard.slice_figures(clean_orders(spark, sf_small), region="Nowhere").collect()
    assert len(rows) == 1
    t = rows[0]
    assert (t["breakdown"], t["sales"], t["rows"], t["avg_order"]) == ("total", 0, 0, 0.0)


def test_cube_total_equals_global(spark, sf_small):
    from tallyspark.plans.clean_table import clean_orders
    clean = clean_orders(spark, sf_small)
    cube = r.dashboard_cube(spark, sf_small)
    top = cube.where((F.col("region") == "ALL") & (F.col("category") == "ALL") & (F.col("order_month") == "ALL")).first()
    g = clean.agg(F.sum("net_sales"), F.count(F.lit(1))).first()
    assert top["sales"] == g[0] and top["rows"] == g[1]


def test_pair_grid_sample(spark, sf_small):
    rows = r.pair_grid_sample(spark, sf_small)
    pts = rows.where("kind = 'point'")
    assert pts.select("idx").distinct().count() == 500
    assert pts.select("panel_x", "panel_y").distinct().count() == 12
    dens = rows.where("kind = 'density'")
    assert dens.groupBy("panel_x").count().where("count = 200").count() == 4
