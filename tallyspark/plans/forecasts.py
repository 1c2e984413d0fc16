"""Seasonal forecasts, how far forecasts missed, how long monthly figures keep moving, and what moved them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import money_sum
from tallyspark.plans.clean_table import clean_orders
from tallyspark.plans.sql import over_clean
from tallyspark.schema import MONEY_SUM


def sales_forecast_backtest(spark: SparkSession, source_dir: str, months: int = 3, horizons: int = 3) -> DataFrame:
    """Past errors of the moving-average forecast, overall and per category, one to three months ahead.

    Averages take the present months of a series; forecasts meet actual sales by
    calendar month.
    """
    dated = clean_orders(spark, source_dir).where("order_month is not null")
    sales = dated.rollup("order_month", "category").agg(F.sum("net_sales").alias("actual")).where("order_month is not null")
    sales = sales.select(F.coalesce("category", F.lit("ALL")).alias("category"), "actual",
                         (F.substring("order_month", 1, 4).cast("int") * 12 + F.substring("order_month", 6, 2).cast("int"))
                         .alias("month"))
    last = Window.partitionBy("category").orderBy("month").rowsBetween(1 - months, 0)
    forecast = (F.sum("actual").over(last).cast("double") / months).alias("forecast")
    forecasts = sales.select("category", "month", forecast, F.count("*").over(last).alias("known")).where(
        F.col("known") == months)
    ahead = forecasts.select("category", "forecast", "month", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"))
    pairs = ahead.withColumn("month", F.col("month") + F.col("horizon")).join(sales, ["category", "month"])
    error = F.col("forecast") - F.col("actual").cast("double")
    share = F.when(F.col("actual") != 0, 100 * F.abs(error) / F.abs(F.col("actual").cast("double")))
    return pairs.groupBy("category", "horizon").agg(
        F.count("*").alias("forecasts"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(share).alias("mean_absolute_error_pct"))


SALES_FORECAST_BACKTEST_SQL = over_clean("""
, sales AS (
    SELECT category, CAST(order_month || '-01' AS DATE) AS month, CAST(sum(net_sales) AS DOUBLE) AS actual
    FROM (SELECT category, order_month, net_sales FROM clean_sales
          UNION ALL SELECT 'ALL', order_month, net_sales FROM clean_sales)
    WHERE order_month IS NOT NULL GROUP BY ALL),
forecasts AS (
    SELECT category, month, (actual + lag(actual) OVER w + lag(actual, 2) OVER w) / 3 AS forecast
    FROM sales WINDOW w AS (PARTITION BY category ORDER BY month))
SELECT f.category, CAST(horizon AS INTEGER) AS horizon, count(*) AS forecasts, avg(forecast - actual) AS mean_error,
       avg(abs(forecast - actual)) AS mean_absolute_error,
       avg(100 * abs(forecast - actual) / nullif(abs(actual), 0)) AS mean_absolute_error_pct
FROM forecasts f CROSS JOIN range(1, 4) h(horizon)
JOIN sales s ON s.category = f.category AND s.month = f.month + to_months(CAST(horizon AS INTEGER))
WHERE forecast IS NOT NULL GROUP BY ALL""")


def monthly_sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's reported net sales grew with every export that held rows of it."""
    dated = clean_orders(spark, source_dir).where("order_month is not null")
    added = dated.groupBy("order_month", "batch_id").agg(
        F.count("*").alias("added_rows"), money_sum("net_sales").alias("added_sales"))
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    final = F.sum("added_sales").over(month).cast("double")
    reported = F.sum("added_sales").over(so_far).cast(MONEY_SUM)
    return added.withColumn("reported_sales", reported).withColumn(
        "share_of_final", F.try_divide(F.col("reported_sales").cast("double"), final))


MONTHLY_SALES_RESTATEMENTS_SQL = over_clean("""
, added AS (
    SELECT order_month, batch_id, count(*) AS added_rows, CAST(sum(net_sales) AS DECIMAL(22,2)) AS added_sales
    FROM clean_sales WHERE order_month IS NOT NULL GROUP BY ALL)
SELECT order_month, batch_id, added_rows, added_sales,
       CAST(sum(added_sales) OVER (PARTITION BY order_month ORDER BY batch_id) AS DECIMAL(22,2)) AS reported_sales,
       CAST(sum(added_sales) OVER (PARTITION BY order_month ORDER BY batch_id) AS DOUBLE)
           / nullif(CAST(sum(added_sales) OVER (PARTITION BY order_month) AS DOUBLE), 0) AS share_of_final
FROM added""")


def sales_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in sales as customers x orders per customer x sales per order, overall and per category."""
    dated = clean_orders(spark, source_dir).where("order_month is not null")
    # One row per customer, month and category first, so a customer with very many orders weighs no more than others.
    active = dated.groupBy("order_month", "category", "customer_id").agg(
        F.count("*").alias("orders"), F.sum("net_sales").alias("sales"))
    overall = active.groupBy("order_month", "customer_id").agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
    totals = [F.count("customer_id").alias("customers"), F.sum("orders").alias("orders"),
              F.sum("sales").cast("double").alias("sales")]
    months = active.groupBy("order_month", "category").agg(*totals).unionByName(
        overall.groupBy("order_month").agg(*totals), allowMissingColumns=True)
    months = months.select(F.coalesce("category", F.lit("ALL")).alias("category"), "order_month", "sales", "customers",
                           (F.col("orders") / F.col("customers")).alias("frequency"),
                           (F.col("sales") / F.col("orders")).alias("order_value"))
    order = Window.partitionBy("category").orderBy("order_month")

    def change(name: str) -> Column:
        return F.try_divide(F.col(name), F.lag(name).over(order)).alias(f"{name}_factor")

    return months.select(
        "category", "order_month", F.lag("order_month").over(order).alias("prev_month"),
        *map(change, ["sales", "customers", "frequency", "order_value"])).where("prev_month is not null")


SALES_CHANGE_DRIVERS_SQL = over_clean("""
, months AS (
    SELECT category, order_month, count(DISTINCT customer_id) AS customers, count(*) AS orders,
           CAST(sum(net_sales) AS DOUBLE) AS sales
    FROM (SELECT category, order_month, customer_id, net_sales FROM clean_sales
          UNION ALL SELECT 'ALL', order_month, customer_id, net_sales FROM clean_sales)
    WHERE order_month IS NOT NULL GROUP BY ALL)
SELECT category, order_month, lag(order_month) OVER w AS prev_month, sales / nullif(lag(sales) OVER w, 0) AS sales_factor,
       customers / lag(customers) OVER w AS customers_factor,
       (orders / customers) / lag(orders / customers) OVER w AS frequency_factor,
       (sales / orders) / nullif(lag(sales / orders) OVER w, 0) AS order_value_factor
FROM months WINDOW w AS (PARTITION BY category ORDER BY order_month) QUALIFY prev_month IS NOT NULL""")


def seasonal_sales_forecast(spark: SparkSession, source_dir: str, cutoff: date = date(2024, 9, 30),
                            horizon: int = 3) -> DataFrame:
    """Monthly sales per region and category after a month's end, by season, beside the flat moving average.

    All series share one season: each calendar month's part of the sales of whole
    years up to the cutoff.  A series continues at the level of its last year; one
    that began within that year is judged by the months since.  Without a whole
    year of history the forecast is the flat average.
    """
    series = ["region", "category"]
    last = cutoff.year * 12 + cutoff.month
    months = clean_orders(spark, source_dir).where("order_date is not null").groupBy(
        *series, (F.year("order_date") * 12 + F.month("order_date")).alias("month")).agg(money_sum("net_sales").alias("sales"))
    known = months.where(F.col("month") <= last)
    age = F.lit(last) - F.col("month")

    # Twelve rows at most: a calendar month's part of all sales in whole years before the cutoff.
    years = F.floor((F.lit(last + 1) - F.min("month").over(Window.partitionBy())) / 12)
    season = known.groupBy("month").agg(F.sum("sales").alias("sales")).withColumn("years", years).where(
        age < 12 * F.col("years")).groupBy((F.col("month") % 12).alias("season")).agg(F.sum("sales").alias("sales"))
    season = season.select("season", F.try_divide(
        F.col("sales").cast("double"), F.sum("sales").over(Window.partitionBy()).cast("double")).alias("part"))

    newest = Window.partitionBy(*series).orderBy(F.desc("month"))
    recent = known.withColumns({"place": F.row_number().over(newest), "first": F.min("month").over(Window.partitionBy(*series))})
    levels = recent.groupBy(*series, "first").agg(
        F.avg(F.when(F.col("place") <= 3, F.col("sales").cast("double"))).alias("baseline"),
        F.coalesce(F.sum(F.when(age < 12, F.col("sales"))).cast("double"), F.lit(0.0)).alias("year_sales"))
    past = levels.select(*series, F.explode(F.sequence(F.greatest("first", F.lit(last - 11)), F.lit(last))).alias("month"))
    covered = past.withColumn("season", F.col("month") % 12).join(F.broadcast(season), "season").groupBy(*series).agg(
        F.sum("part").alias("covered"))

    ahead = levels.withColumn("month", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))))
    ahead = ahead.withColumn("season", F.col("month") % 12).join(F.broadcast(season), "season", "left").join(
        covered, series, "left").join(months, [*series, "month"], "left")
    forecast = F.try_divide(F.col("year_sales") * F.col("part"), F.col("covered"))
    first_day = F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), ((F.col("month") - 1) % 12 + 1).cast("int"), F.lit(1))
    return ahead.select(
        *series, F.date_format(first_day, "yyyy-MM").alias("order_month"),
        F.coalesce("sales", F.lit(0)).cast(MONEY_SUM).alias("actual"), "baseline",
        F.coalesce(forecast, "baseline").alias("forecast"))
