"""Streaming jobs give the batch answer however exports arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import normalize_orders
from tallyspark.schema import RAW_ORDER_COLUMNS
from tallyspark.sources.tables import read_order_export
from tallyspark.streaming import ingest
from tests.compare import assert_same_rows, rows_of


@pytest.mark.parametrize("arrivals", [[[5, 1, 3, 5]], [[5], [1], [3, 5]]], ids=["at once", "late, with restarts"])
def test_late_and_repeated_exports_count_once(spark, sf_tiny, scratch, arrivals):
    """Exports land newest first; one of them lands twice."""
    raw = read_order_export(spark, sf_tiny)
    ids = [row[0] for row in raw.select("batch_id").distinct().orderBy("batch_id").limit(6).collect()]
    for exports in arrivals:
        for n in exports:
            raw.where(F.col("batch_id") == ids[n]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        ingest.start_landing_ingest(spark, f"{scratch}/in", f"{scratch}/landed", f"{scratch}/c1",
                                    max_files_per_trigger=1).awaitTermination()
        ingest.start_category_kpis(spark, f"{scratch}/in", f"{scratch}/kpis", f"{scratch}/c2").awaitTermination()
    expected = normalize_orders(raw.where(F.col("batch_id").isin([ids[n] for n in (1, 3, 5)]))).distinct()
    assert_same_rows(rows_of(ingest.read_landing(spark, f"{scratch}/landed")),
                     rows_of(expected.select(*RAW_ORDER_COLUMNS)))
    totals = {r["category"]: (r["total_sales"], r["orders"])
              for r in ingest.read_totals(spark, f"{scratch}/kpis", "category").collect()}
    assert totals == {r[0]: (r[1], r[2]) for r in expected.groupBy("category").agg(
        F.sum("net_sales"), F.count("*")).collect()}


def test_replayed_micro_batch_changes_nothing(spark, sf_tiny, scratch):
    rows = read_order_export(spark, sf_tiny).select(*RAW_ORDER_COLUMNS)
    spark.createDataFrame([], "epoch bigint, order_id string").write.partitionBy("epoch").parquet(f"{scratch}/landed")
    for epoch in (0, 1, 0, 1):
        ingest.land_new_rows(rows, epoch, f"{scratch}/landed")
    assert ingest.read_landing(spark, f"{scratch}/landed").count() == normalize_orders(rows).distinct().count()


def test_exports_are_gathered_in_few_parts(spark, monkeypatch):
    monkeypatch.setattr(ingest, "FILE_ROWS", 100)
    rows = spark.range(600, numPartitions=8).selectExpr("id % 3 as batch_id", "string(id div 6) as order_id")
    placed = ingest.gather_exports(rows, 200).withColumn("place", F.spark_partition_id())
    for key, parts in (("batch_id", 3), ("order_id", 1)):
        most = placed.groupBy(key).agg(F.countDistinct("_part").alias("parts")).agg(F.max("parts")).first()[0]
        assert most <= parts
    assert placed.groupBy("batch_id", "_part").agg(F.countDistinct("place").alias("n")).where("n > 1").isEmpty()
