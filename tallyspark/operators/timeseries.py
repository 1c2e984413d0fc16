"""Monthly series, trends, moving averages and a flat forecast.

The series has one row per month present, so its windows run over a table
whose size is the number of months, never the number of orders; frames count
rows, so a missing month is skipped rather than treated as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import following_month_starts, month_start
from tallyspark.functions.numeric import money_sum


def monthly_series(df: DataFrame, month: str = "order_month", measure: str = "net_sales") -> DataFrame:
    """``(month date, observed double)``: the sum per month present, null months left out."""
    return (df.where(F.col(month).isNotNull())
              .groupBy(month).agg(money_sum(measure).alias("_sum"))
              .select(month_start(month).alias("month"), F.col("_sum").cast("double").alias("observed")))


def _ordered(lo: int, hi: int):
    return Window.orderBy("month").rowsBetween(lo, hi)


def centred_trend(series: DataFrame, window: int = 3) -> DataFrame:
    """Centred rolling mean over ``window`` rows (fewer at the ends) and the residual."""
    half = window // 2
    trend = F.avg("observed").over(_ordered(-half, half))
    return (series.withColumn("trend", trend)
                  .withColumn("residual", F.col("observed") - F.col("trend"))
                  .orderBy("month"))


def trailing_average(series: DataFrame, window: int = 3) -> DataFrame:
    """Mean of the last ``window`` rows, null until that many exist."""
    frame = _ordered(-(window - 1), 0)
    ma = F.when(F.count("observed").over(frame) == window, F.avg("observed").over(frame))
    return series.withColumn("moving_average", ma).orderBy("month")


def flat_forecast(series: DataFrame, horizon: int = 3, window: int = 3) -> DataFrame:
    """The last trailing average repeated for the ``horizon`` months after the last month."""
    last = trailing_average(series, window).agg(
        F.max("month").alias("_last"), F.max_by("moving_average", "month").alias("forecast"))
    return (last.where(F.col("_last").isNotNull())
                .select(F.explode(following_month_starts("_last", horizon)).alias("month"), "forecast")
                .orderBy("month"))


def forecast_report(series: DataFrame, horizon: int = 3, window: int = 3) -> DataFrame:
    """Observed months with trend, residual and trailing average, then the forecast months."""
    observed = centred_trend(trailing_average(series, window), window).select(
        "month", "observed", "trend", "residual", "moving_average", F.lit(None).cast("double").alias("forecast"))
    ahead = flat_forecast(series, horizon, window).select(
        "month", *[F.lit(None).cast("double").alias(c) for c in ("observed", "trend", "residual", "moving_average")],
        "forecast")
    return observed.unionByName(ahead).orderBy("month")
