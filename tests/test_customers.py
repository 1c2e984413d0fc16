"""Customer and forecast jobs against reference SQL, and what their models may and may not know."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.quality import repair_amounts
from tallyspark.operators.ranking import rank_with_running_total
from tallyspark.plans import customers, forecasts, quality
from tests.compare import check_query

CASES = [
    (customers.product_affinity, customers.PRODUCT_AFFINITY_SQL),
    (customers.customer_retention_cohorts, customers.CUSTOMER_RETENTION_COHORTS_SQL),
    (forecasts.sales_forecast_backtest, forecasts.SALES_FORECAST_BACKTEST_SQL),
    (forecasts.monthly_sales_restatements, forecasts.MONTHLY_SALES_RESTATEMENTS_SQL),
    (forecasts.sales_change_drivers, forecasts.SALES_CHANGE_DRIVERS_SQL),
    (customers.customer_value_classes, customers.CUSTOMER_VALUE_CLASSES_SQL),
    (customers.product_recommendations, customers.PRODUCT_RECOMMENDATIONS_SQL),
    (quality.order_amount_repair, quality.ORDER_AMOUNT_REPAIR_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[query.__name__ for query, _ in CASES])
def test_matches_reference_sql(spark, request, query, sql, folder):
    check_query(spark, query, sql, request.getfixturevalue(folder))


def test_pairs_of_a_basket_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(customers, "BASKET_BLOCK", 3)
    bought = spark.createDataFrame([("many", f"p{i}") for i in range(20)] + [("few", "p0"), ("few", "p1")],
                                   "customer_id string, product_name string")
    pairs = {(r[0], r[1]): r[2] for r in customers._pairs_in_baskets(bought).collect()}
    assert len(pairs) == 20 * 19 and pairs["p0", "p1"] == pairs["p1", "p0"] == 2 and pairs["p1", "p2"] == 1


def test_recommendations_deal_out_baskets_once(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(customers, "BASKET_ROWS", 100)
    plan = customers.product_recommendations(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1


def test_returning_customers_rank_higher(spark, sf_small):
    rows = customers.customer_return_prediction(spark, sf_small).collect()
    ranked = sorted((r["probability"], r["returned"]) for r in rows)
    returned = sum(r["returned"] for r in rows)
    above = below = 0
    for _, came in ranked:
        above += below if came else 0
        below += not came
    assert above / (returned * (len(rows) - returned)) >= 0.7
    assert all(0 <= p <= 1 for p, _ in ranked)


def test_later_orders_leave_the_probability_alone(spark, sf_small, monkeypatch):
    clean = customers.clean_orders(spark, sf_small)
    found = []
    for orders in (clean, clean.where(F.col("order_date") <= F.lit(date(2024, 9, 30)))):
        monkeypatch.setattr(customers, "clean_orders", lambda *_, orders=orders: orders)
        found.append({r["customer_id"]: r["probability"] for r in customers.customer_return_prediction(spark, "").collect()})
    assert found[0].keys() == found[1].keys()
    assert all(abs(p - found[1][c]) < 1e-6 for c, p in found[0].items())


def test_without_an_earlier_season_everyone_gets_the_same(spark, sf_small):
    rows = customers.customer_return_prediction(spark, sf_small, date(2022, 9, 30), date(2022, 12, 31)).collect()
    assert {r["probability"] for r in rows} == {0.5}


def test_season_beats_the_flat_forecast(spark, sf_small):
    rows = forecasts.seasonal_sales_forecast(spark, sf_small).collect()
    season, flat = (sum(abs(r[name] - float(r["actual"])) for r in rows) for name in ("forecast", "baseline"))
    assert season < 0.8 * flat and {r["order_month"] for r in rows} == {"2024-10", "2024-11", "2024-12"}


def _orders(spark, rows):
    return spark.createDataFrame([("North", c, date(y, m, 5), Decimal(s)) for c, y, m, s in rows],
                                 "region string, category string, order_date date, net_sales decimal(12,2)")


def test_seasonal_forecast_of_short_and_young_series(spark, monkeypatch):
    year = [("old", 2023 + (m > 12), (m - 1) % 12 + 1, 300 if m in (11, 12) else 100) for m in range(10, 22)]
    young = [("young", 2024, 8, 10), ("young", 2024, 9, 10)]

    def forecast(rows):
        monkeypatch.setattr(forecasts, "clean_orders", lambda *_: _orders(spark, rows))
        return {(r["category"], r["order_month"]): r for r in forecasts.seasonal_sales_forecast(spark, "").collect()}

    found = forecast(year + young + [("young", 2024, 11, 77), ("new", 2024, 10, 5)])
    assert set(found) == {(c, f"2024-{m}") for c in ("old", "young") for m in (10, 11, 12)}
    assert found["old", "2024-11"]["forecast"] > 2.5 * found["old", "2024-10"]["forecast"]
    assert found["young", "2024-11"]["actual"] == 77 and found["young", "2024-10"]["actual"] == 0
    assert found["young", "2024-11"]["baseline"] == 10 and 20 < found["young", "2024-11"]["forecast"] < 35
    earlier = forecast(year + young)
    assert all(row["forecast"] == found[key]["forecast"] for key, row in earlier.items())
    assert {r["forecast"] for r in forecast(young).values()} == {10.0}


def test_repaired_amounts(spark):
    # Amounts made up for the test: quantity, price, percent, gross, discount, net, and what they become.
    cases = [
        ((2, None, None, 30, 3, 27), (2, 15, 10, 27, "unit_price,discount_percent")),
        ((2, None, 10, 30, 3, 99), (2, None, 10, 27, "net_sales")),
        ((3, None, 10, 10, 1, 9), (3, None, 10, 9, "")),
        ((50, 15, 10, 30, 3, 27), (2, 15, 10, 27, "quantity")),
        ((50, 7, 10, 30, 3, 27), (50, 7, 10, 27, "")),
        ((0, None, None, 0, 0, 0), (0, None, None, 0, "")),
        ((1, 0, None, 10, 20, 5), (1, 0, None, -10, "net_sales")),
        ((None, 15, 10, 30, 3, 27), (None, 15, 10, 27, "")),
    ]
    schema = ("order_id string, batch_id bigint, quantity bigint, unit_price decimal(12,2), discount_percent decimal(5,2), "
              "gross_sales decimal(12,2), discount_amount decimal(12,2), net_sales decimal(12,2)")
    rows = [(str(i), 1, case[0], *(None if v is None else Decimal(v) for v in case[1:])) for i, (case, _) in enumerate(cases)]
    repaired = repair_amounts(spark.createDataFrame(rows, schema)).collect()
    for row in repaired:
        got = row["quantity"], row["unit_price"], row["discount_percent"], row["net_sales"], row["repaired"]
        assert got == cases[int(row["order_id"])][1]


def test_ranks_over_many_ranges(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7 - 2).cast("decimal(22,2)").alias("value"))
    ranked = sorted(rank_with_running_total(rows, [F.desc("value"), F.asc("id")], "value").collect(), key=lambda r: r["position"])
    total = 0
    for place, (row, expected) in enumerate(zip(ranked, sorted(((-(i % 7 - 2), i) for i in range(1000))), strict=True), 1):
        total -= expected[0]
        assert (row["position"], row["id"], row["running_total"]) == (place, expected[1], total)


def test_customers_without_sales_are_all_in_the_last_class(spark, monkeypatch):
    monkeypatch.setattr(customers, "clean_orders", lambda *_: spark.createDataFrame(
        [("a", Decimal(5)), ("b", Decimal(-5))], "customer_id string, net_sales decimal(12,2)"))
    rows = customers.customer_value_classes(spark, "").collect()
    assert sorted((r["spend_rank"], r["customer_id"], r["cumulative_share"], r["value_class"]) for r in rows) == [
        (1, "a", None, "C"), (2, "b", None, "C")]


def test_customers_of_several_categories_count_once_overall(spark, monkeypatch):
    rows = [("2024-01", "Toys", "a", 10), ("2024-01", "Books", "a", 10), ("2024-02", "Toys", "a", 10),
            ("2024-02", "Toys", "b", 10), ("2024-02", "Books", "b", 20)]
    orders = spark.createDataFrame(rows, "order_month string, category string, customer_id string, net_sales int")
    monkeypatch.setattr(forecasts, "clean_orders", lambda *_: orders)
    drivers = forecasts.sales_change_drivers(spark, "")
    found = {row["category"]: (row["sales_factor"], row["customers_factor"]) for row in drivers.collect()}
    assert found == {"ALL": (2.0, 2.0), "Toys": (2.0, 2.0), "Books": (2.0, 1.0)}
    assert "Expand" not in drivers._jdf.queryExecution().optimizedPlan().toString()
