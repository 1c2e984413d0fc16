"""Business aggregates over the clean sales table.

Every aggregate groups first and sorts the (small) grouped result, so Spark
runs a partial aggregation on each map task before the shuffle: a hot key
such as the bulk reseller contributes one partial row per task, not its
millions of order rows.  Money sums are exact decimals; means are exact
decimal quotients rounded half up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import exact_mean, money_sum, rounded_mean
from tallyspark.operators.joins import join_small


def _sorted(df: DataFrame, *keys) -> DataFrame:
    return df.orderBy(*keys)


def sales_by(df: DataFrame, key: str, measure: str = "net_sales", name: str = "total_sales") -> DataFrame:
    """Exact sum of ``measure`` per ``key``, largest first (ties by key)."""
    return _sorted(df.groupBy(key).agg(money_sum(measure).alias(name)),
                   F.col(name).desc(), F.col(key).asc())


def sales_by_category(df: DataFrame) -> DataFrame:
    return sales_by(df, "category")


def sales_by_region(df: DataFrame) -> DataFrame:
    return sales_by(df, "region")


def profit_by_region(df: DataFrame) -> DataFrame:
    return sales_by(df, "region", "profit", "total_profit")


def category_order_stats(df: DataFrame) -> DataFrame:
    """Rows, net sales and average order value (2 places, half up) per category."""
    out = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("net_sales").alias("total_sales"),
        rounded_mean("net_sales").alias("avg_order_value"))
    return _sorted(out, F.col("total_sales").desc(), F.col("category"))


def category_performance(df: DataFrame) -> DataFrame:
    """Rows, sales, average order and profit per category, by sales descending."""
    out = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("net_sales").alias("total_sales"),
        rounded_mean("net_sales").alias("avg_order_value"),
        money_sum("profit").alias("total_profit"))
    return _sorted(out, F.col("total_sales").desc(), F.col("category"))


def monthly_sales(df: DataFrame) -> DataFrame:
    """Net sales per month present, in month order; rows without a date are left out."""
    return (df.where(F.col("order_month").isNotNull())
              .groupBy("order_month").agg(money_sum("net_sales").alias("total_sales"))
              .orderBy("order_month"))


def segment_spend(df: DataFrame) -> DataFrame:
    """Distinct customers, sales and average order value per customer segment."""
    out = df.groupBy("customer_segment").agg(
        F.count_distinct("customer_id").alias("customers"),
        money_sum("net_sales").alias("total_sales"),
        rounded_mean("net_sales").alias("avg_order_value"))
    return _sorted(out, F.col("total_sales").desc(), F.col("customer_segment"))


def payment_share(df: DataFrame) -> DataFrame:
    """Rows per payment method and their percent of all rows (1 place, half up).

    The total comes from a window over the grouped rows, one per method.
    """
    counts = df.groupBy("payment_method").agg(F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    pct = F.round((F.col("order_count") * 100).cast("decimal(38,0)") / total, 1).cast("double")
    return _sorted(counts.select("payment_method", "order_count", pct.alias("pct_of_orders")),
                   F.col("order_count").desc(), F.col("payment_method"))


def discount_by_category(df: DataFrame) -> DataFrame:
    """Unweighted mean discount percent per category (filled zeros included)."""
    out = df.groupBy("category").agg(rounded_mean("discount_percent").alias("avg_discount_pct"))
    return _sorted(out, F.col("avg_discount_pct").desc(), F.col("category"))


def customer_totals(df: DataFrame) -> DataFrame:
    """Rows and exact spend per customer."""
    return df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum("net_sales").alias("total_spend"))


def repeat_vs_one_time(df: DataFrame) -> DataFrame:
    """Customers with one row are one-time buyers, all others repeat buyers."""
    kind = F.when(F.col("order_count") == 1, "One-time").otherwise("Repeat")
    return (customer_totals(df)
            .groupBy(kind.alias("customer_type"))
            .agg(F.count(F.lit(1)).alias("customers"), money_sum("total_spend").alias("total_spend"))
            .orderBy("customer_type"))


def sales_by_weekday(df: DataFrame) -> DataFrame:
    out = (df.where(F.col("order_weekday").isNotNull())
             .groupBy("order_weekday")
             .agg(money_sum("net_sales").alias("total_sales"), F.count(F.lit(1)).alias("orders")))
    return _sorted(out, F.col("total_sales").desc(), F.col("order_weekday"))


def ship_mode_by_region(df: DataFrame) -> DataFrame:
    out = df.groupBy("region", "ship_mode").agg(F.count(F.lit(1)).alias("orders"))
    return _sorted(out, F.col("region").asc(), F.col("orders").desc(), F.col("ship_mode"))


def kpi_by(df: DataFrame, key: str) -> DataFrame:
    """Report sheet per ``key``: sales, profit and rows with an order id."""
    out = df.groupBy(key).agg(
        money_sum("net_sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
        F.count("order_id").alias("orders"))
    return _sorted(out, F.col("total_sales").desc(), F.col(key))


def kpi_by_month(df: DataFrame) -> DataFrame:
    return (df.where(F.col("order_month").isNotNull())
              .groupBy("order_month")
              .agg(money_sum("net_sales").alias("total_sales"), F.count("order_id").alias("orders"))
              .orderBy("order_month"))


def kpi_summary(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The headline KPI row.  ``as_of`` is the report time (now when not given)."""
    stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return df.agg(
        money_sum("net_sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        rounded_mean("net_sales").alias("avg_order_value"),
        rounded_mean("discount_percent").alias("avg_discount"),
    ).withColumn("report_generated", F.date_format(stamp, "yyyy-MM-dd HH:mm:ss"))


def top_by_sum(df: DataFrame, key: str, n: int, measure: str = "net_sales",
               name: str = "total_sales") -> DataFrame:
    """The ``n`` keys with the largest exact sum, ties by key ascending.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows).
    """
    return (df.groupBy(key).agg(money_sum(measure).alias(name))
              .orderBy(F.col(name).desc(), F.col(key).asc()).limit(n))


def top_products(df: DataFrame, n: int = 5) -> DataFrame:
    return top_by_sum(df, "product_name", n)


def top_customers(df: DataFrame, n: int = 10) -> DataFrame:
    """Customers with the largest spend, with their row counts."""
    return (df.groupBy("customer_id")
              .agg(money_sum("net_sales").alias("total_spend"), F.count(F.lit(1)).alias("orders"))
              .orderBy(F.col("total_spend").desc(), F.col("customer_id")).limit(n))


def frequent_customers(df: DataFrame, more_than: int = 8, n: int = 10) -> DataFrame:
    """Customers with more than ``more_than`` rows, top ``n`` by spend."""
    return (customer_totals(df)
            .where(F.col("order_count") > more_than)
            .select("customer_id", "order_count", "total_spend")
            .orderBy(F.col("total_spend").desc(), F.col("customer_id")).limit(n))


def with_group_mean(df: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """Attach the unrounded mean of ``measure`` over each ``key`` group to every row.

    The means are aggregated first (one row per group) and joined back; a
    window over each whole group would put every row of a large group in
    one task.
    """
    means = df.groupBy(key).agg(exact_mean(measure).cast("double").alias(name))
    return join_small(df, means, key, "inner")


def orders_with_category_average(df: DataFrame) -> DataFrame:
    return with_group_mean(df, "category", "net_sales", "avg_category_sales").select(
        "order_id", "batch_id", "category", "net_sales", "avg_category_sales")


def top_products_per_category(df: DataFrame, k: int = 2) -> DataFrame:
    """Products ranked by sales within each category (competition rank), rank <= k.

    Ranking runs on the per-product totals, so each window partition holds
    one category's products, not its order rows.
    """
    totals = df.groupBy("category", "product_name").agg(money_sum("net_sales").alias("total_sales"))
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc())
    return (totals.withColumn("rank_in_category", F.rank().over(w).cast("int"))
                  .where(F.col("rank_in_category") <= k)
                  .orderBy("category", "rank_in_category", "product_name"))


def month_over_month(df: DataFrame) -> DataFrame:
    """Rounded monthly sales with the previous present month and the change."""
    monthly = (df.where(F.col("order_month").isNotNull())
                 .groupBy("order_month")
                 .agg(F.round(money_sum("net_sales"), 2).cast("decimal(22,2)").alias("monthly_sales")))
    prev = F.lag("monthly_sales").over(Window.orderBy("order_month"))
    return (monthly.withColumn("prev_month_sales", prev)
                   .withColumn("mom_change", (F.col("monthly_sales") - F.col("prev_month_sales"))
                               .cast("decimal(23,2)"))
                   .orderBy("order_month"))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def above_average_orders(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest rows whose net sales exceed the mean over all rows.

    The mean is a one-row aggregate joined to every row, which Spark
    broadcasts; the rest is a distributed top-k.
    """
    mean = df.agg(exact_mean("net_sales").alias("_mean"))
    return (df.crossJoin(F.broadcast(mean))
              .where(F.col("net_sales") > F.col("_mean"))
              .select("order_id", "batch_id", "customer_id", "category", "net_sales")
              .orderBy(F.col("net_sales").desc(), "order_id", "batch_id").limit(n))


def large_orders(df: DataFrame, min_net: float = 5000, n: int = 10) -> DataFrame:
    return (df.where(F.col("net_sales") > F.lit(min_net))
              .select("order_id", "batch_id", "customer_id", "category", "net_sales")
              .orderBy(F.col("net_sales").desc(), "order_id", "batch_id").limit(n))


def region_high_value_orders(df: DataFrame, region: str = "South", min_net: float = 5000,
                             n: int = 5) -> DataFrame:
    """``n`` rows of one region with net sales above ``min_net``."""
    return (df.where((F.col("region") == region) & (F.col("net_sales") > F.lit(min_net)))
              .select("order_id", "batch_id", "region", "net_sales", "category", "customer_id")
              .orderBy("order_id", "batch_id").limit(n))


def preview(df: DataFrame, cols: list[str], n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows by a stable key (a distributed top-k, not a full sort)."""
    return df.orderBy(*(order_by or cols)).select(*cols).limit(n)


def long_matrix(df: DataFrame, row: str, col: str, cell: DataFrame, value: str, fill) -> DataFrame:
    """Every (row, col) pair of values occurring anywhere, with the cell value or ``fill``.

    Built with ``pivot`` over the small set of column labels and unpivoted back.
    """
    labels = [r[0] for r in df.select(col).distinct().orderBy(col).collect() if r[0] is not None]
    if not labels:
        return cell.limit(0).select(row, col, value)
    wide = cell.groupBy(row).pivot(col, labels).agg(F.first(value))
    ids = [row]
    stacked = wide.unpivot(ids, [wide[label] for label in labels], col, value)
    if fill is not None:
        stacked = stacked.withColumn(value, F.coalesce(F.col(value), F.lit(fill)))
    return stacked.where(F.col(row).isNotNull()).select(row, col, F.col(value).cast(cell.schema[value].dataType).alias(value))


def region_category_pivot(df: DataFrame) -> DataFrame:
    """Summed net sales for every region and category pair; null where no row has both."""
    cell = df.groupBy("region", "category").agg(money_sum("net_sales").alias("total_sales"))
    return long_matrix(df, "region", "category", cell, "total_sales", None).orderBy("region", "category")


def region_category_crosstab(df: DataFrame) -> DataFrame:
    """Row counts for every region and category pair; 0 where no row has both."""
    cell = df.groupBy("region", "category").agg(F.count(F.lit(1)).alias("rows"))
    return long_matrix(df, "region", "category", cell, "rows", 0).orderBy("region", "category")


def filter_values(df: DataFrame, dims: tuple[str, ...] = ("region", "category")) -> DataFrame:
    """Sorted distinct values of each dimension, as (dimension, value) rows."""
    parts = [df.select(F.lit(d).alias("dimension"), F.col(d).alias("value")).distinct() for d in dims]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).orderBy("dimension", "value")


def arg_max_total(df: DataFrame, key: str, measure: str = "net_sales") -> DataFrame:
    """The key with the largest exact sum (smallest key on ties), with that sum."""
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(money_sum(measure).alias("total"))
    return totals.orderBy(F.col("total").desc(), F.col(key)).limit(1)
