"""Ranks and running totals over a whole table, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir


def rank_with_running_total(df: DataFrame, order: list[Column | str], value: str) -> DataFrame:
    """Add ``position`` (from 1) and ``running_total`` (of ``value``, this row included) in a given order.

    ``order`` should tell all rows apart.  The rows are dealt into ranges of that
    order and written once, so that every row keeps its range; each range is then
    numbered by itself and starts from the counts and sums of the ranges before it.
    """
    path = new_work_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    # One row per range, so never more rows than shuffle partitions.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").agg(F.count("*").alias("n"), F.sum(value).alias("total")).select(
        "_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_total_before"))
    within = Window.partitionBy("_range").orderBy(*order)
    so_far = F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = rows.withColumns({"position": F.row_number().over(within), "running_total": so_far})
    return numbered.join(F.broadcast(starts), "_range").select(
        *df.columns, (F.col("position") + F.col("_rows_before")).alias("position"),
        (F.coalesce("running_total", F.lit(0)) + F.col("_total_before")).alias("running_total"))
