"""Structured Streaming jobs over weekly export files as they land.

Export files arrive in a folder, in any order and at any time; each job reads
them as a stream with the declared schema and normalises category text and
dates exactly as the batch cleaning does.

Every micro-batch adds a folder of its own, ``epoch=N``, to the landing table:
the rows that no other epoch holds yet.  Rows equal in every column share their
export batch, so only the landed rows of the export batches at hand are looked
at, and no row is ever too late.  A micro-batch that runs again after a failure
replaces its own folder and nothing else.  Live totals are kept the same way,
as one small partial table per epoch, and added up when read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.numeric import money_sum
from tallyspark.operators.cleaning import normalize_orders
from tallyspark.schema import RAW_ORDER_COLUMNS, RAW_ORDER_SCHEMA


#: Rows of one export that are kept in one file.
FILE_ROWS = 1_000_000


def gather_exports(rows: DataFrame, largest: int) -> DataFrame:
    """The rows of each export batch together, in one part per ``FILE_ROWS`` rows of the ``largest`` batch (column ``_part``).

    Tables partitioned by export then get few files, however many tasks write them.
    """
    part = F.pmod(F.xxhash64("order_id"), F.lit(1 + largest // FILE_ROWS)).alias("_part")
    return rows.select("*", part).repartition("batch_id", "_part")


def export_stream(spark: SparkSession, input_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw export rows as a stream of the files landing under ``input_path``."""
    reader = spark.readStream.schema(RAW_ORDER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(input_path).select(*RAW_ORDER_COLUMNS)


def _landing_table(spark: SparkSession, landing_path: str) -> DataFrame:
    rows = normalize_orders(spark.createDataFrame([], RAW_ORDER_SCHEMA)).select(*RAW_ORDER_COLUMNS)
    return spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("epoch", T.LongType())])).parquet(
        landing_path)


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """All distinct normalised export rows that have landed."""
    return _landing_table(spark, landing_path).select(*RAW_ORDER_COLUMNS)


def land_new_rows(batch: DataFrame, epoch: int, landing_path: str) -> DataFrame:
    """Store the rows of a micro-batch that no other epoch of the landing table holds; returns them."""
    spark = batch.sparkSession
    sizes = {row["batch_id"]: row["count"] for row in batch.groupBy("batch_id").count().collect()}
    exports, largest = list(sizes), max(sizes.values(), default=0)
    rows = gather_exports(normalize_orders(batch).select(*RAW_ORDER_COLUMNS), largest).distinct().drop("_part")
    landed = _landing_table(spark, landing_path).where(
        (F.col("epoch") != epoch) & (F.col("batch_id").isin(exports) | F.col("batch_id").isNull()))
    if not landed.isEmpty():
        rows = gather_exports(rows.subtract(landed.select(*RAW_ORDER_COLUMNS)), largest).drop("_part")
    rows.write.mode("overwrite").partitionBy("batch_id").parquet(f"{landing_path}/epoch={epoch}")
    return _landing_table(spark, landing_path).where(F.col("epoch") == epoch).select(*RAW_ORDER_COLUMNS)


def _start(spark: SparkSession, input_path: str, landing_path: str, checkpoint_path: str,
           then: Callable[[DataFrame, int], None] | None = None, max_files_per_trigger: int | None = None,
           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    def write(batch: DataFrame, epoch: int) -> None:
        # The landing table may still be missing; an empty one has its folder only.
        (batch.sparkSession.createDataFrame([], "epoch bigint, order_id string")
              .write.mode("ignore").partitionBy("epoch").parquet(landing_path))
        new = land_new_rows(batch, epoch, landing_path)
        if then:
            then(new, epoch)

    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (export_stream(spark, input_path, max_files_per_trigger)
            .writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write).trigger(**trigger).start())


def start_landing_ingest(spark: SparkSession, input_path: str, landing_path: str, checkpoint_path: str,
                         **options) -> StreamingQuery:
    """Add each new distinct row to the landing table, which ``read_landing`` reads.

    ``options``: ``max_files_per_trigger``; ``available_now`` (stop when all
    files are read, the default) or else the trigger ``interval``.
    """
    return _start(spark, input_path, landing_path, checkpoint_path, **options)


def start_live_totals(spark: SparkSession, input_path: str, result_path: str, checkpoint_path: str,
                      key: str, measures: list[Column], **options) -> StreamingQuery:
    """Keep sums and counts per ``key`` current as export rows stream in; ``read_totals`` reads them.

    ``result_path`` gets a landing table, ``rows``, and the partial results of
    every micro-batch, ``totals``.
    """
    def add_totals(new: DataFrame, epoch: int) -> None:
        keyed = new.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
        keyed.groupBy(key).agg(*measures).write.mode("overwrite").parquet(f"{result_path}/totals/epoch={epoch}")

    return _start(spark, input_path, f"{result_path}/rows", checkpoint_path, add_totals, **options)


def read_totals(spark: SparkSession, result_path: str, key: str) -> DataFrame:
    """The live totals per ``key`` over everything that has landed."""
    parts = spark.read.parquet(f"{result_path}/totals").drop("epoch")
    return parts.groupBy(key).agg(*[
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in parts.schema if field.name != key])


def start_monthly_sales(spark: SparkSession, input_path: str, result_path: str, checkpoint_path: str,
                        **options) -> StreamingQuery:
    """Live net sales and row count per order month; rows without a date have a null month."""
    return start_live_totals(
        spark, input_path, result_path, checkpoint_path, "order_month",
        [money_sum("net_sales").alias("total_sales"), F.count(F.lit(1)).alias("rows")], **options)


def start_category_kpis(spark: SparkSession, input_path: str, result_path: str, checkpoint_path: str,
                        **options) -> StreamingQuery:
    """Live net sales, profit and row count per category."""
    return start_live_totals(
        spark, input_path, result_path, checkpoint_path, "category",
        [money_sum("net_sales").alias("total_sales"), money_sum("profit").alias("total_profit"),
         F.count(F.lit(1)).alias("orders")], **options)
