"""Profiles, distributions, trends, tests and samples of the clean sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import distributions as dist
from tallyspark.operators import inference, profiling, sampling, timeseries
from tallyspark.plans.clean_table import clean_orders
from tallyspark.plans.sql import over_clean
from tallyspark.schema import ORDER_MEASURES

MOMENT_MEASURES = ["net_sales", "profit", "quantity", "discount_percent"]
APPROX_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def describe_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the numeric order measures."""
    return profiling.describe(clean_orders(spark, source_dir), ORDER_MEASURES)


def _describe_sql() -> str:
    parts = []
    for m in ORDER_MEASURES:
        v = f"CAST({m} AS DOUBLE)"
        parts.append(
            f"SELECT '{m}' AS measure, count({m}) AS count, CAST(sum({m}) AS DOUBLE) / count({m}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q25, "
            f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q75, max({v}) AS max "
            f"FROM clean_sales")
    return over_clean(" UNION ALL ".join(parts))


DESCRIBE_MEASURES_SQL = _describe_sql()


def moments_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, median, sample std and adjusted skewness of four measures."""
    return profiling.moments(clean_orders(spark, source_dir), MOMENT_MEASURES)


def _moments_sql() -> str:
    parts = []
    for m in MOMENT_MEASURES:
        v = f"CAST({m} AS DOUBLE)"
        parts.append(
            f"SELECT '{m}' AS measure, CAST(sum({m}) AS DOUBLE) / count({m}) AS mean, "
            f"quantile_cont({v}, 0.5) AS median, stddev_samp({v}) AS std, "
            f"CASE WHEN count({m}) >= 3 AND stddev_pop({v}) > 0 THEN skewness({v}) END AS skew FROM clean_sales")
    return over_clean(" UNION ALL ".join(parts))


MOMENTS_SUMMARY_SQL = _moments_sql()


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations of every pair of order measures (unrated orders count as 0)."""
    return profiling.correlation_matrix(clean_orders(spark, source_dir), ORDER_MEASURES)


def _correlation_sql() -> str:
    parts = []
    for a in ORDER_MEASURES:
        for b in ORDER_MEASURES:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            r = (f"CASE WHEN stddev_samp({xa}) FILTER (WHERE {both}) > 0 AND "
                 f"stddev_samp({xb}) FILTER (WHERE {both}) > 0 THEN "
                 + ("1.0" if a == b else f"corr({xa}, {xb})") + " END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM clean_sales")
    return over_clean(" UNION ALL ".join(parts))


CORRELATION_MATRIX_SQL = _correlation_sql()


def net_sales_histogram(spark: SparkSession, source_dir: str, bins: int = 40) -> DataFrame:
    """Forty equal-width bins of capped net sales."""
    return dist.equal_width_histogram(clean_orders(spark, source_dir), "net_sales_capped", bins)


NET_SALES_HISTOGRAM_SQL = over_clean("""
, b AS (SELECT CASE WHEN min(net_sales_capped) = max(net_sales_capped) THEN min(net_sales_capped) - 0.5
                   ELSE min(net_sales_capped) END AS lo,
               CASE WHEN min(net_sales_capped) = max(net_sales_capped) THEN max(net_sales_capped) + 0.5
                   ELSE max(net_sales_capped) END AS hi FROM clean_sales),
idx AS (SELECT least(39, CAST(((net_sales_capped - lo) * 100000 * 40) AS HUGEINT)
                          // CAST(((hi - lo) * 100000) AS HUGEINT)) AS bin
        FROM clean_sales, b WHERE net_sales_capped IS NOT NULL),
counts AS (SELECT bin, count(*) AS n FROM idx GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, CAST(lo + g.bin * (hi - lo) * 0.025 AS DOUBLE) AS bin_start,
       CAST(lo + (g.bin + 1) * (hi - lo) * 0.025 AS DOUBLE) AS bin_end,
       coalesce(counts.n, 0) AS rows
FROM (SELECT range AS bin FROM range(40)) g CROSS JOIN b LEFT JOIN counts ON counts.bin = g.bin
ORDER BY 1""")


def quantity_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order quantities in unit bins from 1 to 7 (the last bin closed)."""
    return dist.edge_histogram(clean_orders(spark, source_dir), "quantity", list(range(1, 8)))


QUANTITY_HISTOGRAM_SQL = over_clean("""
SELECT g.s AS bin_start, g.s + 1 AS bin_end,
       count(c.quantity) AS rows
FROM (SELECT range AS s FROM range(1, 7)) g
LEFT JOIN clean_sales c ON (c.quantity >= g.s AND c.quantity < g.s + 1) OR (g.s = 6 AND c.quantity = 7)
GROUP BY g.s ORDER BY 1""")


def net_sales_density(spark: SparkSession, source_dir: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density of capped net sales on a 200-point grid."""
    return dist.gaussian_kde(clean_orders(spark, source_dir), "net_sales_capped", grid)


NET_SALES_DENSITY_SQL = over_clean("""
, v AS (SELECT CAST(net_sales_capped AS DOUBLE) AS x FROM clean_sales WHERE net_sales_capped IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT range AS i, lo + range * (hi - lo) / 199 AS gx FROM range(200), s),
d AS (SELECT g.i, g.gx, sum(exp(-pow(g.gx - v.x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
      FROM g, v, s GROUP BY g.i, g.gx, n, h)
SELECT CAST(i AS INTEGER) AS grid_index, gx AS x, density, density * n * (hi - lo) / 40 AS scaled
FROM d, s ORDER BY 1""")


def net_sales_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of capped net sales."""
    return dist.box_stats(clean_orders(spark, source_dir), "net_sales_capped")


NET_SALES_BOX_STATS_SQL = over_clean("""
, v AS (SELECT CAST(net_sales_capped AS DOUBLE) AS x FROM clean_sales WHERE net_sales_capped IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v),
w AS (SELECT min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS wl,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS wh FROM v, q)
SELECT q1, med AS median, q3, q3 - q1 AS iqr, wl AS whisker_low, wh AS whisker_high,
       (SELECT count(*) FROM v WHERE x < wl OR x > wh) AS outliers
FROM q, w""")


def letter_values_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Letter-value quantiles of net sales per customer segment."""
    return dist.letter_values(clean_orders(spark, source_dir), "net_sales", "customer_segment")


def rolling_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net sales, centred three-month trend and residual."""
    return timeseries.centred_trend(timeseries.monthly_series(clean_orders(spark, source_dir)))


_MONTHLY_SQL = """
, monthly AS (
    SELECT CAST(order_month || '-01' AS DATE) AS month, CAST(sum(net_sales) AS DOUBLE) AS observed
    FROM clean_sales WHERE order_month IS NOT NULL GROUP BY order_month)"""

ROLLING_TREND_SQL = over_clean(_MONTHLY_SQL + """
SELECT month, observed, avg(observed) OVER w AS trend, observed - avg(observed) OVER w AS residual
FROM monthly WINDOW w AS (ORDER BY month ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) ORDER BY month""")


def trailing_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing three-month moving average of monthly net sales."""
    return timeseries.trailing_average(timeseries.monthly_series(clean_orders(spark, source_dir)))


TRAILING_MOVING_AVERAGE_SQL = over_clean(_MONTHLY_SQL + """
SELECT month, observed, CASE WHEN count(observed) OVER w = 3 THEN avg(observed) OVER w END AS moving_average
FROM monthly WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) ORDER BY month""")


def moving_average_forecast(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """The last trailing three-month average, repeated for the next three months."""
    return timeseries.flat_forecast(timeseries.monthly_series(clean_orders(spark, source_dir)), horizon)


MOVING_AVERAGE_FORECAST_SQL = over_clean(_MONTHLY_SQL + """
, ma AS (SELECT month, CASE WHEN count(observed) OVER w = 3 THEN avg(observed) OVER w END AS m
         FROM monthly WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT CAST(date_add((SELECT max(month) FROM monthly), INTERVAL (h.range) MONTH) AS DATE) AS month,
       (SELECT m FROM ma ORDER BY month DESC LIMIT 1) AS forecast
FROM range(1, 4) h ORDER BY 1""")


def sales_forecast_report(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """Observed months with trend, residual and moving average, then the flat forecast."""
    return timeseries.forecast_report(timeseries.monthly_series(clean_orders(spark, source_dir)), horizon)


SALES_FORECAST_REPORT_SQL = over_clean(_MONTHLY_SQL + """
, obs AS (
    SELECT month, observed, avg(observed) OVER c AS trend, observed - avg(observed) OVER c AS residual,
           CASE WHEN count(observed) OVER t = 3 THEN avg(observed) OVER t END AS moving_average
    FROM monthly
    WINDOW c AS (ORDER BY month ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING),
           t AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT month, observed, trend, residual, moving_average, CAST(NULL AS DOUBLE) AS forecast FROM obs
UNION ALL
SELECT CAST(date_add((SELECT max(month) FROM obs), INTERVAL (h.range) MONTH) AS DATE), NULL, NULL, NULL, NULL,
       (SELECT moving_average FROM obs ORDER BY month DESC LIMIT 1)
FROM range(1, 4) h ORDER BY 1""")


def welch_t_test_ship_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Welch t-test of net sales, Express against Standard shipping."""
    return inference.welch_t_test(clean_orders(spark, source_dir), "net_sales", "ship_mode", "Express", "Standard")


def chi_square_region_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chi-square test of independence of region and category."""
    return inference.chi_square_test(clean_orders(spark, source_dir), "region", "category")


def net_sales_confidence_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """95% confidence interval of mean net sales per row."""
    return inference.mean_confidence_interval(clean_orders(spark, source_dir), "net_sales")


def statistical_tests_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Welch, chi-square and mean-interval results in one table."""
    clean = clean_orders(spark, source_dir)
    welch = inference.welch_t_test(clean, "net_sales", "ship_mode", "Express", "Standard").select(
        F.lit("welch_ship_mode").alias("test"), F.col("t").alias("statistic"), F.col("dof").cast("double"),
        "p_value", "significant", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    chi = inference.chi_square_test(clean, "region", "category").select(
        F.lit("chi_square_region_category").alias("test"), "statistic", F.col("dof").cast("double"),
        "p_value", "significant", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    ci = inference.mean_confidence_interval(clean, "net_sales").select(
        F.lit("mean_ci_net_sales").alias("test"), F.col("mean").alias("statistic"),
        (F.col("n") - 1).cast("double").alias("dof"), F.lit(None).cast("double").alias("p_value"),
        F.lit(None).cast("boolean").alias("significant"), "lower", "upper")
    return welch.unionByName(chi).unionByName(ci)


def sample_orders_exact(spark: SparkSession, source_dir: str, n: int = 800, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly 800 clean rows for the price against sales scatter."""
    clean = clean_orders(spark, source_dir)
    return sampling.sample_exact(clean, n, seed, key=["order_id", "batch_id"]).select(
        "order_id", "batch_id", "unit_price", "net_sales", "quantity")


def sample_orders_fraction(spark: SparkSession, source_dir: str, frac: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of a fraction of clean rows."""
    clean = clean_orders(spark, source_dir)
    return sampling.sample_fraction(clean, frac, seed, key=["order_id", "batch_id"]).select(
        "order_id", "batch_id", "customer_id", "net_sales")


def train_test_split(spark: SparkSession, source_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the clean rows; correcting a value never moves an order to the other side."""
    clean = clean_orders(spark, source_dir)
    return sampling.split_label(clean, test, seed, key=["order_id", "batch_id"]).select("order_id", "batch_id", "split")


def approx_net_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentiles of net sales from a sketch, with rank error below 1% of the rows."""
    return dist.approx_quantiles(clean_orders(spark, source_dir), "net_sales", APPROX_PROBABILITIES, 0.001)


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month, with exact row counts."""
    return dist.approx_distinct_by(clean_orders(spark, source_dir), "order_month", "customer_id", 0.01)
