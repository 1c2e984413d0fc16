"""The weekly KPI report job, dashboard exports and display figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators import aggregates as agg
from tallyspark.operators import dashboard, sampling
from tallyspark.operators.distributions import gaussian_kde
from tallyspark.plans.business import report_time
from tallyspark.plans.clean_table import clean_orders
from tallyspark.plans.sql import over_clean
from tallyspark.session import new_work_dir
from tallyspark.sources.exchange import read_exchange_csv, write_exchange_csv
from tallyspark.sources.sinks import read_report, write_json_lines, write_report

DASHBOARD_RECORD_SCHEMA = T.StructType([
    T.StructField("m", T.StringType()), T.StructField("r", T.StringType()),
    T.StructField("c", T.StringType()), T.StructField("s", T.DoubleType())])


def kpi_sheets(clean: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The five report sheets, by sheet name."""
    return {
        "Summary": agg.kpi_summary(clean, as_of),
        "By_Category": agg.kpi_by(clean, "category"),
        "By_Region": agg.kpi_by(clean, "region"),
        "By_Month": agg.kpi_by_month(clean),
        "Top_10_Products": agg.top_products(clean, 10),
    }


def weekly_kpi_report(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Clean the export, save it, write every KPI sheet as its own dataset, and
    return the category, region, month and top-product sheets in long form.

    The cleaning job runs unless this session already cleaned the same,
    unchanged export (its written table is then reused).
    """
    clean = clean_orders(spark, source_dir)
    folder = report_dir or os.path.join(new_work_dir(spark, "kpi-report"), "report")
    paths = write_report(kpi_sheets(clean, report_time(spark, source_dir)), folder)
    sheets = read_report(spark, paths)
    null_sum = F.lit(None).cast("decimal(22,2)")
    parts = [
        sheets["By_Category"].select(F.lit("By_Category").alias("sheet"), F.col("category").alias("label"),
                                     "total_sales", "total_profit", "orders"),
        sheets["By_Region"].select(F.lit("By_Region").alias("sheet"), F.col("region").alias("label"),
                                   "total_sales", "total_profit", "orders"),
        sheets["By_Month"].select(F.lit("By_Month").alias("sheet"), F.col("order_month").alias("label"),
                                  "total_sales", null_sum.alias("total_profit"), "orders"),
        sheets["Top_10_Products"].select(F.lit("Top_10_Products").alias("sheet"), F.col("product_name").alias("label"),
                                         "total_sales", null_sum.alias("total_profit"),
                                         F.lit(None).cast("long").alias("orders")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WEEKLY_KPI_REPORT_SQL = over_clean("""
SELECT 'By_Category' AS sheet, category AS label, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit, count(order_id) AS orders FROM clean_sales GROUP BY category
UNION ALL
SELECT 'By_Region', region, CAST(sum(net_sales) AS DECIMAL(22,2)), CAST(sum(profit) AS DECIMAL(22,2)), count(order_id)
FROM clean_sales GROUP BY region
UNION ALL
SELECT 'By_Month', order_month, CAST(sum(net_sales) AS DECIMAL(22,2)), NULL, count(order_id)
FROM clean_sales WHERE order_month IS NOT NULL GROUP BY order_month
UNION ALL
SELECT * FROM (SELECT 'Top_10_Products', product_name, CAST(sum(net_sales) AS DECIMAL(22,2)) AS s, NULL, NULL
               FROM clean_sales GROUP BY product_name ORDER BY s DESC, product_name LIMIT 10)""")


def dashboard_records(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the slim dashboard records as JSON lines and return what was written."""
    folder = out_dir or os.path.join(new_work_dir(spark, "dashboard"), "records")
    write_json_lines(dashboard.records(clean_orders(spark, source_dir)), folder)
    return spark.read.schema(DASHBOARD_RECORD_SCHEMA).json(folder)


DASHBOARD_RECORDS_SQL = over_clean(
    "SELECT order_month AS m, region AS r, category AS c, CAST(net_sales AS DOUBLE) AS s FROM clean_sales")


def dashboard_slice(spark: SparkSession, source_dir: str, region: str = dashboard.ALL,
                    category: str = dashboard.ALL) -> DataFrame:
    """Totals and monthly, category and regional sums for one filter selection."""
    return dashboard.slice_figures(clean_orders(spark, source_dir), region, category)


DASHBOARD_SLICE_SQL = over_clean("""
SELECT 'total' AS breakdown, 'ALL' AS label, CAST(coalesce(sum(net_sales), 0) AS DECIMAL(22,2)) AS sales,
       count(*) AS rows, CASE WHEN count(*) > 0 THEN CAST(sum(net_sales) / count(*) AS DOUBLE) ELSE 0 END AS avg_order,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(22,2)) AS profit,
       CAST(coalesce(sum(net_sales), 0) * 0.2032 AS DOUBLE) AS estimated_profit
FROM clean_sales
UNION ALL
SELECT CASE GROUPING(order_month, category, region) WHEN 3 THEN 'month' WHEN 5 THEN 'category' ELSE 'region' END,
       CASE GROUPING(order_month, category, region) WHEN 3 THEN order_month WHEN 5 THEN category ELSE region END,
       CAST(sum(net_sales) AS DECIMAL(22,2)), count(*), CAST(sum(net_sales) / count(*) AS DOUBLE),
       CAST(sum(profit) AS DECIMAL(22,2)), CAST(sum(net_sales) * 0.2032 AS DOUBLE)
FROM clean_sales GROUP BY GROUPING SETS ((order_month), (category), (region))""")


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every region, category and month selection precomputed, with rupee labels."""
    return dashboard.cube_figures(clean_orders(spark, source_dir))


DASHBOARD_CUBE_SQL = over_clean("""
, c AS (
    SELECT CASE WHEN GROUPING(region) = 1 THEN 'ALL' ELSE region END AS region,
           CASE WHEN GROUPING(category) = 1 THEN 'ALL' ELSE category END AS category,
           CASE WHEN GROUPING(order_month) = 1 THEN 'ALL' ELSE order_month END AS order_month,
           CAST(sum(net_sales) AS DECIMAL(22,2)) AS sales, CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
           count(*) AS rows
    FROM clean_sales GROUP BY CUBE (region, category, order_month)),
w AS (SELECT *, CAST(abs(round(sales, 0)) AS BIGINT) AS whole FROM c)
SELECT region, category, order_month, sales, profit, rows,
       '₹' || CASE
           WHEN abs(sales) >= 10000000 THEN printf('%.2f', round(sales * 0.0000001, 2)) || 'Cr'
           WHEN abs(sales) >= 100000 THEN printf('%.2f', round(sales * 0.00001, 2)) || 'L'
           ELSE (CASE WHEN round(sales, 0) < 0 THEN '-' ELSE '' END) || CASE
               WHEN whole >= 100000 THEN CAST(whole // 100000 AS VARCHAR) || ','
                    || lpad(CAST((whole // 1000) % 100 AS VARCHAR), 2, '0') || ','
                    || lpad(CAST(whole % 1000 AS VARCHAR), 3, '0')
               WHEN whole >= 1000 THEN CAST(whole // 1000 AS VARCHAR) || ',' || lpad(CAST(whole % 1000 AS VARCHAR), 3, '0')
               ELSE CAST(whole AS VARCHAR) END
       END AS sales_label
FROM w""")


def formatted_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rupee and count display text for the headline KPIs."""
    return dashboard.formatted_summary(clean_orders(spark, source_dir))


FORMATTED_KPI_SUMMARY_SQL = over_clean("""
SELECT '₹' || format('{:,}', CAST(round_even(sum(net_sales), 0) AS HUGEINT)) AS sales_text,
       '₹' || format('{:,}', CAST(round_even(sum(profit), 0) AS HUGEINT)) AS profit_text,
       '₹' || format('{:,}', CAST(round_even(CAST(sum(net_sales) AS DECIMAL(38,10)) / count(*), 0) AS HUGEINT))
           AS avg_order_text,
       format('{:,}', count(DISTINCT order_id)) AS orders_text,
       format('{:,}', count(DISTINCT customer_id)) AS customers_text
FROM clean_sales""")

PAIR_GRID_MEASURES = ["quantity", "unit_price", "discount_percent", "net_sales"]


def pair_grid_sample(spark: SparkSession, source_dir: str, n: int = 500, seed: int = 42,
                     grid: int = 200, cut: float = 3.0) -> DataFrame:
    """Points of a seeded 500-row sample for every pair of four measures, and on the
    diagonal each measure's kernel density over the sample.

    Columns: ``panel_x``, ``panel_y``, ``kind`` (``point`` or ``density``), ``idx``
    (sample row or grid index), ``x`` and ``y`` (the density on the diagonal).
    """
    clean = clean_orders(spark, source_dir)
    sample = (sampling.sample_exact(clean, n, seed, key=["order_id", "batch_id"])
              .select(F.monotonically_increasing_id().alias("_row"),
                      *[F.col(m).cast("double").alias(m) for m in PAIR_GRID_MEASURES]))
    path = os.path.join(new_work_dir(spark, "pair-grid"), "sample")
    sample.coalesce(1).write.mode("overwrite").parquet(path)
    sample = spark.read.parquet(path)
    # The sample has at most n rows, so numbering it in one window is bounded.
    order = F.row_number().over(Window.orderBy("_row")) - 1
    pts = sample.select(order.cast("int").alias("idx"), *PAIR_GRID_MEASURES)
    points = [pts.select(F.lit(a).alias("panel_x"), F.lit(b).alias("panel_y"), F.lit("point").alias("kind"),
                         "idx", F.col(a).alias("x"), F.col(b).alias("y"))
              for a in PAIR_GRID_MEASURES for b in PAIR_GRID_MEASURES if a != b]
    dens = [gaussian_kde(sample, m, grid, cut=cut).select(
                F.lit(m).alias("panel_x"), F.lit(m).alias("panel_y"), F.lit("density").alias("kind"),
                F.col("grid_index").alias("idx"), "x", F.col("density").alias("y"))
            for m in PAIR_GRID_MEASURES]
    out = points[0]
    for p in points[1:] + dens:
        out = out.unionByName(p)
    return out


def clean_csv_exchange(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Hand the clean sales table over as CSV files at ``path``, replacing earlier ones, and read them back."""
    clean = clean_orders(spark, source_dir)
    path = path or os.path.join(new_work_dir(spark, "csv-exchange"), "clean")
    write_exchange_csv(clean, path)
    return read_exchange_csv(spark, path, clean.schema)
