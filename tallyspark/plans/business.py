"""Business questions and KPI sheets over the clean sales table.

Each function takes a session and the folder holding the tables, reads the
session's clean sales table (cleaning the export on first use) and returns
the answer as a DataFrame.  The ``*_SQL`` constants state the same answers
in DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.numeric import exact_mean, money_sum
from tallyspark.operators import aggregates as agg
from tallyspark.operators.cleaning import outside_fences
from tallyspark.plans.clean_table import clean_orders, clean_orders_table
from tallyspark.plans.sql import half_up_mean, half_up_ratio, over_clean
from tallyspark.sources.sinks import replace_catalog_table

CATEGORY_VIEW = "v_category_performance"

_CATEGORY_VIEW_SQL = f"""
CREATE OR REPLACE TEMPORARY VIEW {CATEGORY_VIEW} AS
SELECT category,
       count(*) AS total_orders,
       CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales,
       CAST(round(sum(net_sales) / count(*), 2) AS DOUBLE) AS avg_order_value,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit
FROM sales
GROUP BY category
"""


def category_performance_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the clean rows as ``sales``, create the category view if absent, read it."""
    replace_catalog_table(clean_orders(spark, source_dir), "sales")
    if not spark.catalog.tableExists(CATEGORY_VIEW):
        spark.sql(_CATEGORY_VIEW_SQL)
    return spark.sql(f"SELECT * FROM {CATEGORY_VIEW} ORDER BY total_sales DESC, category")


CATEGORY_PERFORMANCE_VIEW_SQL = over_clean(f"""
SELECT category, count(*) AS total_orders, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales,
       {half_up_mean('net_sales')} AS avg_order_value, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit
FROM clean_sales GROUP BY category ORDER BY total_sales DESC""")


def order_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Five clean rows (order id, category, net sales) as a first look."""
    return agg.preview(clean_orders(spark, source_dir), ["order_id", "category", "net_sales"], n,
                       order_by=["order_id", "batch_id"])


def south_high_value_orders(spark: SparkSession, source_dir: str, region: str = "South",
                            min_net: float = 5000, n: int = 5) -> DataFrame:
    """Five rows of one region with net sales above a threshold."""
    return agg.region_high_value_orders(clean_orders(spark, source_dir), region, min_net, n)


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total net sales per category, largest first."""
    return agg.sales_by_category(clean_orders(spark, source_dir))


SALES_BY_CATEGORY_SQL = over_clean("""
SELECT category, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales
FROM clean_sales GROUP BY category ORDER BY total_sales DESC""")


def sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total net sales per region, largest first."""
    return agg.sales_by_region(clean_orders(spark, source_dir))


SALES_BY_REGION_SQL = over_clean("""
SELECT region, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales
FROM clean_sales GROUP BY region ORDER BY total_sales DESC""")


def profit_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total profit per region, largest first; losses included."""
    return agg.profit_by_region(clean_orders(spark, source_dir))


PROFIT_BY_REGION_SQL = over_clean("""
SELECT region, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit
FROM clean_sales GROUP BY region ORDER BY total_profit DESC""")


def frequent_customers(spark: SparkSession, source_dir: str, more_than: int = 8, n: int = 10) -> DataFrame:
    """Customers with more than 8 rows, the 10 with the largest spend."""
    return agg.frequent_customers(clean_orders(spark, source_dir), more_than, n)


FREQUENT_CUSTOMERS_SQL = over_clean("""
SELECT customer_id, count(*) AS order_count, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_spend
FROM clean_sales GROUP BY customer_id HAVING count(*) > 8
ORDER BY total_spend DESC, customer_id LIMIT 10""")


def orders_with_category_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean row next to the unrounded mean net sales of its category."""
    return agg.orders_with_category_average(clean_orders(spark, source_dir))


ORDERS_WITH_CATEGORY_AVERAGE_SQL = over_clean("""
, category_mean AS (
    SELECT category, CAST(sum(net_sales) AS DOUBLE) / count(*) AS avg_category_sales
    FROM clean_sales GROUP BY category)
SELECT s.order_id, s.batch_id, s.category, s.net_sales, m.avg_category_sales
FROM clean_sales s JOIN category_mean m ON s.category = m.category""")


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The 10 customers with the largest spend, with their row counts."""
    return agg.top_customers(clean_orders(spark, source_dir), n)


TOP_CUSTOMERS_SQL = over_clean("""
SELECT customer_id, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_spend, count(*) AS orders
FROM clean_sales GROUP BY customer_id ORDER BY total_spend DESC, customer_id LIMIT 10""")


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    """The top two products by net sales in each category, competition-ranked with ties."""
    return agg.top_products_per_category(clean_orders(spark, source_dir), k)


TOP_PRODUCTS_PER_CATEGORY_SQL = over_clean("""
, totals AS (
    SELECT category, product_name, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales
    FROM clean_sales GROUP BY category, product_name),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER)
              AS rank_in_category
    FROM totals)
SELECT * FROM ranked WHERE rank_in_category <= 2 ORDER BY category, rank_in_category""")


def month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded monthly net sales, the previous present month's value and the change."""
    return agg.month_over_month(clean_orders(spark, source_dir))


MONTH_OVER_MONTH_SQL = over_clean("""
, monthly AS (
    SELECT order_month, CAST(sum(net_sales) AS DECIMAL(22,2)) AS monthly_sales
    FROM clean_sales WHERE order_month IS NOT NULL GROUP BY order_month)
SELECT order_month, monthly_sales,
       lag(monthly_sales) OVER (ORDER BY order_month) AS prev_month_sales,
       CAST(monthly_sales - lag(monthly_sales) OVER (ORDER BY order_month) AS DECIMAL(23,2)) AS mom_change
FROM monthly ORDER BY order_month""")


def top_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n products with the largest net sales (5 by default)."""
    return agg.top_products(clean_orders(spark, source_dir), n)


TOP_PRODUCTS_SQL = over_clean("""
SELECT product_name, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales
FROM clean_sales GROUP BY product_name ORDER BY total_sales DESC, product_name LIMIT 5""")


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per month present, in month order."""
    return agg.monthly_sales(clean_orders(spark, source_dir))


MONTHLY_SALES_SQL = over_clean("""
SELECT order_month, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales
FROM clean_sales WHERE order_month IS NOT NULL GROUP BY order_month ORDER BY order_month""")


def segment_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers, net sales and average order value per customer segment."""
    return agg.segment_spend(clean_orders(spark, source_dir))


SEGMENT_SPEND_SQL = over_clean(f"""
SELECT customer_segment, count(DISTINCT customer_id) AS customers,
       CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales, {half_up_mean('net_sales')} AS avg_order_value
FROM clean_sales GROUP BY customer_segment ORDER BY total_sales DESC""")


def payment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per payment method and their percent of all rows."""
    return agg.payment_share(clean_orders(spark, source_dir))


PAYMENT_SHARE_SQL = over_clean(f"""
SELECT payment_method, count(*) AS order_count,
       {half_up_ratio('100 * count(*)', '(SELECT count(*) FROM clean_sales)', 1)} AS pct_of_orders
FROM clean_sales GROUP BY payment_method ORDER BY order_count DESC""")


def discount_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean discount percent per category, filled zeros included."""
    return agg.discount_by_category(clean_orders(spark, source_dir))


DISCOUNT_BY_CATEGORY_SQL = over_clean(f"""
SELECT category, {half_up_mean('discount_percent')} AS avg_discount_pct
FROM clean_sales GROUP BY category ORDER BY avg_discount_pct DESC""")


def repeat_vs_one_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-time against repeat customers: how many, and their spend."""
    return agg.repeat_vs_one_time(clean_orders(spark, source_dir))


REPEAT_VS_ONE_TIME_SQL = over_clean("""
, per_customer AS (
    SELECT customer_id, count(*) AS order_count, sum(net_sales) AS total_spend
    FROM clean_sales GROUP BY customer_id)
SELECT CASE WHEN order_count = 1 THEN 'One-time' ELSE 'Repeat' END AS customer_type,
       count(*) AS customers, CAST(sum(total_spend) AS DECIMAL(22,2)) AS total_spend
FROM per_customer GROUP BY 1 ORDER BY 1""")


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales and rows per weekday, best day first."""
    return agg.sales_by_weekday(clean_orders(spark, source_dir))


SALES_BY_WEEKDAY_SQL = over_clean("""
SELECT order_weekday, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales, count(*) AS orders
FROM clean_sales WHERE order_weekday IS NOT NULL GROUP BY order_weekday ORDER BY total_sales DESC""")


def ship_mode_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per region and ship mode."""
    return agg.ship_mode_by_region(clean_orders(spark, source_dir))


SHIP_MODE_BY_REGION_SQL = over_clean("""
SELECT region, ship_mode, count(*) AS orders
FROM clean_sales GROUP BY region, ship_mode ORDER BY region, orders DESC""")


def above_average_orders(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The 10 largest rows whose net sales exceed the mean over all rows."""
    return agg.above_average_orders(clean_orders(spark, source_dir), n)


ABOVE_AVERAGE_ORDERS_SQL = over_clean("""
SELECT order_id, batch_id, customer_id, category, net_sales FROM clean_sales
WHERE CAST(net_sales AS DECIMAL(38,2)) * (SELECT count(*) FROM clean_sales) > (SELECT sum(net_sales) FROM clean_sales)
ORDER BY net_sales DESC, order_id, batch_id LIMIT 10""")


def large_orders(spark: SparkSession, source_dir: str, min_net: float = 5000, n: int = 10) -> DataFrame:
    """The 10 largest rows with net sales above 5000."""
    return agg.large_orders(clean_orders(spark, source_dir), min_net, n)


LARGE_ORDERS_SQL = over_clean("""
SELECT order_id, batch_id, customer_id, category, net_sales FROM clean_sales
WHERE net_sales > 5000 ORDER BY net_sales DESC, order_id, batch_id LIMIT 10""")


def category_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, net sales and average order value per category."""
    return agg.category_order_stats(clean_orders(spark, source_dir))


CATEGORY_ORDER_STATS_SQL = over_clean(f"""
SELECT category, count(*) AS orders, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales,
       {half_up_mean('net_sales')} AS avg_order_value
FROM clean_sales GROUP BY category ORDER BY total_sales DESC""")


def report_time(spark: SparkSession, source_dir: str):
    """Default report time: the time of the latest export in the table."""
    return clean_orders(spark, source_dir).agg(F.max("exported_at")).first()[0]


def kpi_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Headline KPIs as of ``as_of`` (default: the latest export's time)."""
    clean = clean_orders(spark, source_dir)
    return agg.kpi_summary(clean, as_of if as_of is not None else report_time(spark, source_dir))


KPI_SUMMARY_SQL = over_clean(f"""
SELECT CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       {half_up_mean('net_sales')} AS avg_order_value, {half_up_mean('discount_percent')} AS avg_discount,
       strftime(max(exported_at), '%Y-%m-%d %H:%M:%S') AS report_generated
FROM clean_sales""")


def kpi_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sheet: net sales, profit and rows with an order id per category."""
    return agg.kpi_by(clean_orders(spark, source_dir), "category")


KPI_BY_CATEGORY_SQL = over_clean("""
SELECT category, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit, count(order_id) AS orders
FROM clean_sales GROUP BY category ORDER BY total_sales DESC""")


def kpi_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sheet: net sales, profit and rows with an order id per region."""
    return agg.kpi_by(clean_orders(spark, source_dir), "region")


KPI_BY_REGION_SQL = over_clean("""
SELECT region, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit, count(order_id) AS orders
FROM clean_sales GROUP BY region ORDER BY total_sales DESC""")


def kpi_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sheet: net sales and rows per month, in month order."""
    return agg.kpi_by_month(clean_orders(spark, source_dir))


KPI_BY_MONTH_SQL = over_clean("""
SELECT order_month, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales, count(order_id) AS orders
FROM clean_sales WHERE order_month IS NOT NULL GROUP BY order_month ORDER BY order_month""")


def region_category_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summed net sales for every region and category pair, null where none."""
    return agg.region_category_pivot(clean_orders(spark, source_dir))


REGION_CATEGORY_PIVOT_SQL = over_clean("""
, regions AS (SELECT DISTINCT region FROM clean_sales WHERE region IS NOT NULL),
categories AS (SELECT DISTINCT category FROM clean_sales WHERE category IS NOT NULL),
cells AS (SELECT region, category, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales
          FROM clean_sales GROUP BY region, category)
SELECT r.region, c.category, cells.total_sales
FROM regions r CROSS JOIN categories c
LEFT JOIN cells ON cells.region = r.region AND cells.category = c.category
ORDER BY 1, 2""")


def region_category_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts for every region and category pair, 0 where none."""
    return agg.region_category_crosstab(clean_orders(spark, source_dir))


REGION_CATEGORY_CROSSTAB_SQL = over_clean("""
, regions AS (SELECT DISTINCT region FROM clean_sales WHERE region IS NOT NULL),
categories AS (SELECT DISTINCT category FROM clean_sales WHERE category IS NOT NULL),
cells AS (SELECT region, category, count(*) AS n FROM clean_sales GROUP BY region, category)
SELECT r.region, c.category, coalesce(cells.n, 0) AS rows
FROM regions r CROSS JOIN categories c
LEFT JOIN cells ON cells.region = r.region AND cells.category = c.category
ORDER BY 1, 2""")


def filter_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct regions and categories offered as dashboard filters."""
    return agg.filter_values(clean_orders(spark, source_dir))


FILTER_VALUES_SQL = over_clean("""
SELECT * FROM (
    SELECT DISTINCT 'region' AS dimension, region AS value FROM clean_sales WHERE region IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'category', category FROM clean_sales WHERE category IS NOT NULL)
ORDER BY dimension, value""")


def key_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top category and its share, top region, best month, mean discount, outlier count."""
    run = clean_orders_table(spark, source_dir)
    df = run.table
    cat = agg.arg_max_total(df, "category").select(
        F.col("category").alias("top_category"), F.col("total").alias("_top_cat_sales"))
    reg = agg.arg_max_total(df, "region").select(
        F.col("region").alias("top_region"), F.col("total").alias("top_region_sales"))
    mon = agg.arg_max_total(df, "order_month").select(
        F.col("order_month").alias("best_month"), F.col("total").alias("best_month_sales"))
    overall = df.agg(
        money_sum("net_sales").alias("_all_sales"),
        exact_mean("discount_percent").cast("double").alias("avg_discount"),
        (F.count_if(outside_fences("net_sales", run.stats.bounds))
         if run.stats.bounds.lower is not None else F.lit(0)).cast("long").alias("outlier_count"))
    one_row = (F.broadcast(cat).crossJoin(F.broadcast(reg)).crossJoin(F.broadcast(mon))
               .crossJoin(F.broadcast(overall)))
    share = (F.col("_top_cat_sales") * 100 / F.col("_all_sales")).cast("double")
    return one_row.select("top_category", share.alias("top_category_share_pct"), "top_region",
                          "top_region_sales", "best_month", "best_month_sales", "avg_discount",
                          "outlier_count")


KEY_INSIGHTS_SQL = over_clean("""
, cat AS (SELECT category, sum(net_sales) AS s FROM clean_sales WHERE category IS NOT NULL
          GROUP BY 1 ORDER BY s DESC, category LIMIT 1),
reg AS (SELECT region, sum(net_sales) AS s FROM clean_sales WHERE region IS NOT NULL
        GROUP BY 1 ORDER BY s DESC, region LIMIT 1),
mon AS (SELECT order_month, sum(net_sales) AS s FROM clean_sales WHERE order_month IS NOT NULL
        GROUP BY 1 ORDER BY s DESC, order_month LIMIT 1),
overall AS (
    SELECT sum(net_sales) AS s, avg(CAST(discount_percent AS DOUBLE)) AS avg_discount,
           count(*) FILTER (WHERE net_sales < (SELECT lower_fence FROM fences)
                             OR net_sales > (SELECT upper_fence FROM fences)) AS outlier_count
    FROM clean_sales)
SELECT cat.category AS top_category, CAST(cat.s * 100 / overall.s AS DOUBLE) AS top_category_share_pct,
       reg.region AS top_region, CAST(reg.s AS DECIMAL(22,2)) AS top_region_sales,
       mon.order_month AS best_month, CAST(mon.s AS DECIMAL(22,2)) AS best_month_sales,
       overall.avg_discount, overall.outlier_count
FROM cat, reg, mon, overall""")


def run_sql(spark: SparkSession, source_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement over the clean rows registered as ``sales``."""
    replace_catalog_table(clean_orders(spark, source_dir), "sales")
    return spark.sql(statement)
