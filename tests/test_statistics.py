"""Profiles, distributions, trends, tests and samples."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import distributions as dist
from tallyspark.operators import inference, profiling, quantiles, timeseries
from tallyspark.operators.quantiles import exact_quantiles
from tallyspark.plans import statistics as s
from tallyspark.plans.clean_table import clean_orders
from tests.compare import check_query

CASES = [
    (s.describe_measures, s.DESCRIBE_MEASURES_SQL),
    (s.moments_summary, s.MOMENTS_SUMMARY_SQL),
    (s.correlation_matrix, s.CORRELATION_MATRIX_SQL),
    (s.net_sales_histogram, s.NET_SALES_HISTOGRAM_SQL),
    (s.quantity_histogram, s.QUANTITY_HISTOGRAM_SQL),
    (s.net_sales_density, s.NET_SALES_DENSITY_SQL),
    (s.net_sales_box_stats, s.NET_SALES_BOX_STATS_SQL),
    (s.rolling_trend, s.ROLLING_TREND_SQL),
    (s.trailing_moving_average, s.TRAILING_MOVING_AVERAGE_SQL),
    (s.moving_average_forecast, s.MOVING_AVERAGE_FORECAST_SQL),
    (s.sales_forecast_report, s.SALES_FORECAST_REPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_small, query, sql):
    check_query(spark, query, sql, sf_small, places=8)


@pytest.mark.parametrize("query,sql", CASES[:7], ids=IDS[:7])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_query(spark, query, sql, odd_dir, places=8)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(8, 1, 5001), 2)
    groups = rng.integers(0, 3, len(values))
    df = spark.createDataFrame([(int(g), Decimal(str(v))) for g, v in zip(groups, values)], "g int, v decimal(12,2)")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["p"]): float(r["value"]) for r in
           exact_quantiles(df, "v", probs, by=["g"], decimal_type=None, accuracy=100).collect()}
    for g in range(3):
        want = np.quantile(values[groups == g], probs)
        for p, w in zip(probs, want):
            assert got[(g, p)] == pytest.approx(w, rel=1e-12)


def test_describe_and_skew_edge_case(spark):
    # four made-up amounts with a known quartile, median and adjusted skew
    df = spark.createDataFrame([(Decimal("1.01"),), (Decimal("2.02"),), (Decimal("4.03"),), (Decimal("10.00"),)],
                               "x decimal(12,2)")
    d = profiling.describe(df, ["x"]).first()
    assert d["q25"] == pytest.approx(1.7675) and d["median"] == pytest.approx(3.025)
    m = profiling.moments(df, ["x"]).first()
    assert m["skew"] == pytest.approx(1.461029, abs=1e-6)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None and got[("b", "b")] == 1.0


def test_quantile_brackets_hold_their_ranks_in_one_pass(spark, monkeypatch):
    passes = []
    pick = quantiles._pick
    monkeypatch.setattr(quantiles, "_pick", lambda *a, **k: passes.append(1) or pick(*a, **k))
    sizes = {0: 20_000, 1: 23_457, 2: 31_112, 3: 38_003}
    df = spark.range(max(sizes.values())).select(F.explode(F.array(*map(F.lit, sizes))).alias("g"), F.col("id").alias("v"))
    df = df.where(" or ".join(f"g = {g} and v < {n}" for g, n in sizes.items()))
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    assert got == {(g, p): pytest.approx(p * (n - 1)) for g, n in sizes.items() for p in (0.25, 0.5, 0.75)}
    assert len(passes) == 1


def test_correlation_uses_the_rows_where_both_are_present(spark):
    rows = [(1.0, 2.0, 4.0), (2.0, None, 1.0), (3.0, 1.0, None), (4.0, 5.0, 2.0), (None, 9.0, 8.0), (6.0, 4.0, 7.0)]
    df = spark.createDataFrame(rows + rows[:2], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            both = [(r[i], r[j]) for r in rows + rows[:2] if r[i] is not None and r[j] is not None]
            assert got[(a, b)] == pytest.approx(np.corrcoef(*zip(*both))[0, 1]), (a, b)
    nothing = profiling.correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert len(nothing) == 4 and all(r["r"] is None for r in nothing)


def test_correlation_takes_one_deviation_per_column_without_nulls(spark):
    columns = [f"c{i}" for i in range(6)]
    df = spark.range(20).select(*[((F.col("id") * (i + 2)) % 7).alias(c) for i, c in enumerate(columns)])
    plan = profiling.correlation_matrix(df, columns)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_stddev_samp") == len(columns)


def test_quantity_bins_edge_case(spark):
    df = spark.createDataFrame([(q,) for q in [1, 5, 6, 7, 8]], "quantity long")
    rows = [r["rows"] for r in dist.edge_histogram(df, "quantity", list(range(1, 8))).collect()]
    assert rows == [1, 0, 0, 0, 1, 2]


def test_series_edge_case(spark):
    series = spark.createDataFrame([(dt.date(2024, 1, 1), 10.0), (dt.date(2024, 2, 1), 20.0),
                                    (dt.date(2024, 4, 1), 60.0)], "month date, observed double")
    trend = [r["trend"] for r in timeseries.centred_trend(series).collect()]
    assert trend == [15.0, 30.0, 40.0]
    ma = [r["moving_average"] for r in timeseries.trailing_average(series).collect()]
    assert ma == [None, None, 30.0]
    fc = timeseries.flat_forecast(series).collect()
    assert [r["month"] for r in fc] == [dt.date(2024, 5, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1)]
    assert all(r["forecast"] == 30.0 for r in fc)


@pytest.mark.parametrize("values", [[2.0, None, 4.0, 9.0], [3.0], [None], []])
def test_confidence_interval_reads_its_rows_once(spark, values):
    seen = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([(v,) for v in values], 2).map(lambda r: seen.add(1) or r)
    got = inference.mean_confidence_interval(spark.createDataFrame(rows, "v double"), "v").first()
    present = [v for v in values if v is not None]
    assert seen.value == len(values)
    assert got["n"] == len(present) and got["mean"] == (sum(present) / len(present) if present else None)
    if len(present) > 1:
        half = 4.302653 * np.std(present, ddof=1) / math.sqrt(len(present))
        assert (got["lower"], got["upper"]) == pytest.approx((got["mean"] - half, got["mean"] + half), rel=1e-5)
    else:
        assert got["lower"] is None and got["upper"] is None


def test_welch_known_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 2.0), ("b", 4.0), ("b", 6.0)],
                               "g string, v double")
    r = inference.welch_t_test(df, "v", "g", "a", "b").first()
    assert r["t"] == pytest.approx(-1.549193, abs=1e-6)
    assert r["dof"] == pytest.approx(2.941176, abs=1e-6)


def test_t_tail_matches_table(spark):
    from tallyspark.functions.stats import student_t_two_sided_p
    from pyspark.sql import functions as F
    p = spark.range(1).select(student_t_two_sided_p(F.lit(2.0), F.lit(10.0)).alias("p")).first()["p"]
    assert p == pytest.approx(0.073388, abs=1e-6)


def test_chi_square_known_values(spark):
    rows = [("r1", "a")] * 10 + [("r1", "c")] * 5 + [("r2", "b")] * 10 + [("r2", "c")] * 5
    df = spark.createDataFrame(rows, "region string, category string")
    r = inference.chi_square_test(df, "region", "category").first()
    assert r["statistic"] == pytest.approx(20.0) and r["dof"] == 2
    assert r["p_value"] == pytest.approx(math.exp(-10), rel=1e-9)


def test_confidence_interval_known_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "v double")
    r = inference.mean_confidence_interval(df, "v").first()
    assert r["mean"] == 2.0 and r["upper"] - 2.0 == pytest.approx(2.484138, abs=1e-6)


def test_confidence_interval_on_orders(spark, sf_small):
    r = s.net_sales_confidence_interval(spark, sf_small).first()
    assert r["lower"] < r["mean"] < r["upper"]


def test_statistical_tests_report(spark, sf_small):
    rows = {r["test"]: r for r in s.statistical_tests_report(spark, sf_small).collect()}
    assert set(rows) == {"welch_ship_mode", "chi_square_region_category", "mean_ci_net_sales"}
    assert 0 <= rows["welch_ship_mode"]["p_value"] <= 1
    assert rows["mean_ci_net_sales"]["lower"] < rows["mean_ci_net_sales"]["upper"]


def test_letter_values_match_numpy(spark, sf_small):
    clean = clean_orders(spark, sf_small)
    got = {(r["customer_segment"], r["depth"]): (r["lower"], r["upper"])
           for r in s.letter_values_by_segment(spark, sf_small).collect()}
    pdf = clean.select("customer_segment", "net_sales").toPandas()
    for seg, grp in pdf.groupby("customer_segment"):
        v = grp["net_sales"].astype(float).to_numpy()
        k = max(1, int(math.floor(math.log2(len(v)))) - 3)
        assert (seg, k + 1) in got and (seg, k + 2) not in got
        assert got[(seg, 1)][0] == pytest.approx(np.quantile(v, 0.5))
        for j in range(2, k + 2):
            lo, hi = got[(seg, j)]
            assert lo == pytest.approx(np.quantile(v, 2.0 ** -j)) and hi == pytest.approx(np.quantile(v, 1 - 2.0 ** -j))


def test_samples_are_seeded_and_sized(spark, sf_small):
    clean = clean_orders(spark, sf_small)
    n = clean.count()
    a = s.sample_orders_exact(spark, sf_small).collect()
    b = s.sample_orders_exact(spark, sf_small).collect()
    assert len(a) == min(800, n) and sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len({(r["order_id"], r["batch_id"]) for r in a}) == len(a)
    frac = s.sample_orders_fraction(spark, sf_small).count()
    assert abs(frac - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9)
    split = s.train_test_split(spark, sf_small)
    tests = split.where("split = 'test'").count()
    assert split.count() == n and abs(tests - 0.2 * n) <= 5 * math.sqrt(0.16 * n)


def test_samples_scan_only_the_columns_they_need(spark, sf_small):
    for sample, width in [(s.sample_orders_exact, 5), (s.sample_orders_fraction, 4)]:
        plan = sample(spark, sf_small)._jdf.queryExecution().sparkPlan().toString()
        assert len(plan.split("ReadSchema: struct<")[1].split(">")[0].split(":")) - 1 <= width


def test_approximations_within_bounds(spark, sf_small):
    from pyspark.sql import functions as F
    clean = clean_orders(spark, sf_small)
    values = sorted(float(r[0]) for r in clean.select("net_sales").collect())
    n = len(values)
    for r in s.approx_net_sales_quantiles(spark, sf_small).collect():
        v, p = float(r["value"]), r["p"]
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n
    exact = {r[0]: r[1] for r in clean.where(F.col("order_month").isNotNull()).groupBy("order_month")
             .agg(F.count_distinct("customer_id")).collect()}
    for r in s.approx_monthly_customers(spark, sf_small).collect():
        assert abs(r["customers"] - exact[r["order_month"]]) <= 0.05 * exact[r["order_month"]]


def test_exact_quantiles_recover_from_missed_brackets(spark, monkeypatch):
    from tallyspark.operators import quantiles as q
    original = q._bracket_targets

    def wrong_brackets(base, by, probs, accuracy):
        # brackets deliberately placed above every value, so each one misses its rank
        return original(base, by, probs, accuracy).withColumn("_L", F.lit(10 ** 6)).withColumn("_H", F.lit(10 ** 7))

    monkeypatch.setattr(q, "_bracket_targets", wrong_brackets)
    values = [float(v) for v in range(1, 102)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9]).collect()}
    assert got == {0.1: 11.0, 0.5: 51.0, 0.9: 91.0}


def test_binned_density_is_close_to_exact(spark, sf_small):
    clean = clean_orders(spark, sf_small)
    exact = [r["density"] for r in dist.gaussian_kde(clean, "net_sales_capped").collect()]
    binned = [r["density"] for r in dist.gaussian_kde(clean, "net_sales_capped", bin_width=1.0).collect()]
    assert max(abs(a - b) for a, b in zip(exact, binned)) <= 1e-3 * max(exact)


def test_box_whiskers_reach_values_on_the_fence(spark):
    from tallyspark.operators.distributions import box_stats

    values = ["5537.89", "5537.89", "9000", "12907.33", "23961.49"]
    df = spark.createDataFrame([(v,) for v in values], "v string").selectExpr("cast(v as decimal(18,5)) v")
    row = box_stats(df, "v").first()
    assert (row["q1"], row["q3"]) == (5537.89, 12907.33)
    assert (row["whisker_high"], row["outliers"]) == (23961.49, 0)


def test_student_t_quantile_from_few_to_very_many_rows(spark):
    from tallyspark.functions.stats import student_t_quantile

    for dof, expected in [(1, 12.7062), (5, 2.570582), (30, 2.042272), (1e12, 1.959964), (1e14, 1.959964)]:
        assert abs(student_t_quantile(spark, 0.975, dof) - expected) < 1e-4 * (dof < 5) + 1e-6


def test_many_groups_have_the_same_exact_medians_as_few(spark, monkeypatch):
    import numpy as np

    from tallyspark.operators import quantiles

    draw = np.random.default_rng(3)
    rows = [(group, float(x)) for group in range(40) for x in draw.normal(size=1 + group % 6).round(2)]
    values = spark.createDataFrame(rows, "team int, value double")
    probs = [0.1, 0.5, 0.75]
    expected = {(group, p): float(np.quantile([x for g, x in rows if g == group], p)) for group in range(40) for p in probs}
    for limit in (quantiles.MAX_LOCAL_TARGETS, 1):
        monkeypatch.setattr(quantiles, "MAX_LOCAL_TARGETS", limit)
        found = {(r["team"], r["p"]): r["value"] for r in quantiles.exact_quantiles(values, "value", probs, ["team"]).collect()}
        assert found == pytest.approx(expected)
