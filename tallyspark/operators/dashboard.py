"""Dashboard aggregates: one selection's figures, or every selection at once.

A browser dashboard re-sums every order row whenever a filter changes.  Here
a selection is one grouping-sets aggregation (a single shuffle feeding the
month, category and region breakdowns), and the whole cube of selections is
one ``cube`` aggregation whose output grows with the dimensions, not the rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.formatting import format_count, format_inr, format_rupees_thousands
from tallyspark.functions.numeric import exact_mean, money_sum

ALL = "ALL"
# Fixed profit-to-sales ratio the dashboard shows as an estimated profit.
ESTIMATED_MARGIN = Decimal("0.2032")


def records(df: DataFrame) -> DataFrame:
    """Slim records: month ``m``, region ``r``, category ``c`` and net sales ``s``."""
    return df.select(F.col("order_month").alias("m"), F.col("region").alias("r"),
                     F.col("category").alias("c"), F.col("net_sales").cast("double").alias("s"))


def select_slice(df: DataFrame, region: str = ALL, category: str = ALL) -> DataFrame:
    """Rows matching the selection; ``ALL`` switches a filter off."""
    cond = F.lit(True)
    if region != ALL:
        cond = cond & (F.col("region") == region)
    if category != ALL:
        cond = cond & (F.col("category") == category)
    return df.where(cond)


def _measures():
    return [money_sum("net_sales").alias("sales"), F.count(F.lit(1)).alias("rows"),
            money_sum("profit").alias("profit")]


def slice_figures(df: DataFrame, region: str = ALL, category: str = ALL,
                  margin: Decimal = ESTIMATED_MARGIN) -> DataFrame:
    """Totals and month, category and region breakdowns of one selection."""
    sel = select_slice(df, region, category)
    total = sel.agg(*_measures()).select(
        F.lit("total").alias("breakdown"), F.lit(ALL).alias("label"),
        F.coalesce("sales", F.lit(0).cast("decimal(22,2)")).alias("sales"), "rows",
        F.coalesce("profit", F.lit(0).cast("decimal(22,2)")).alias("profit"))
    dims = ["order_month", "category", "region"]
    parts = (sel.groupingSets([[d] for d in dims], *dims)
                .agg(*_measures(), F.grouping_id().alias("_gid")))
    names = {0b011: ("month", "order_month"), 0b101: ("category", "category"), 0b110: ("region", "region")}
    breakdown = F.lit(None).cast("string")
    label = F.lit(None).cast("string")
    for gid, (name, col) in names.items():
        breakdown = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(breakdown)
        label = F.when(F.col("_gid") == gid, F.col(col)).otherwise(label)
    groups = parts.select(breakdown.alias("breakdown"), label.alias("label"), "sales", "rows", "profit")
    out = total.unionByName(groups)
    return out.select(
        "breakdown", "label", "sales", "rows",
        F.when(F.col("rows") > 0, (F.col("sales") / F.col("rows")).cast("double")).otherwise(0.0).alias("avg_order"),
        "profit", (F.col("sales") * F.lit(margin)).cast("double").alias("estimated_profit"))


def cube_figures(df: DataFrame) -> DataFrame:
    """Sales, profit and rows for every region x category x month selection, with rupee labels.

    ``ALL`` marks a dimension summed over; a null month is the group of rows
    without a date.
    """
    dims = ["region", "category", "order_month"]
    cube = df.cube(*dims).agg(money_sum("net_sales").alias("sales"), money_sum("profit").alias("profit"),
                              F.count(F.lit(1)).alias("rows"),
                              *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    return cube.select(
        *[F.when(F.col(f"_g_{d}") == 1, F.lit(ALL)).otherwise(F.col(d)).alias(d) for d in dims],
        "sales", "profit", "rows", format_inr("sales").alias("sales_label"))


def formatted_summary(df: DataFrame) -> DataFrame:
    """Display text for the headline KPIs."""
    stats = df.agg(money_sum("net_sales").alias("s"), money_sum("profit").alias("p"),
                   exact_mean("net_sales").alias("a"), F.count_distinct("order_id").alias("o"),
                   F.count_distinct("customer_id").alias("c"))
    return stats.select(format_rupees_thousands("s").alias("sales_text"),
                        format_rupees_thousands("p").alias("profit_text"),
                        format_rupees_thousands("a").alias("avg_order_text"),
                        format_count("o").alias("orders_text"), format_count("c").alias("customers_text"))
