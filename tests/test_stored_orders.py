"""Stored order tables: refreshed, merged again and read by a later session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import quality, stored_orders
from tallyspark.plans.clean_table import deduplicated_orders, run_cleaning
from tallyspark.sources.stored import read_stored, replace_stored
from tallyspark.sources.tables import read_order_export
from tests.compare import assert_same_rows, check_query, rows_of


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_history_matches_reference_sql(spark, request, folder):
    check_query(spark, stored_orders.order_version_history, stored_orders.ORDER_VERSION_HISTORY_SQL,
                request.getfixturevalue(folder))


def test_history_is_the_same_export_by_export(spark):
    from tallyspark.operators.quality import merge_versions

    rows = [("a", 1, "t1", "x"), ("a", 2, "t2", "x"), ("a", 3, "t3", None), ("a", 4, "t4", "x"), ("b", 2, "t2", "y")]
    orders = spark.createDataFrame(rows, "order_id string, batch_id int, exported_at string, ship_mode string")
    whole = sorted(map(tuple, merge_versions(None, orders).collect()))
    assert whole == [("a", 1, "t1", "t3", 1, "x"), ("a", 2, "t3", "t4", 3, None), ("a", 3, "t4", None, 4, "x"),
                     ("b", 1, "t2", None, 2, "y")]
    history = None
    for batch in (1, 2, 3, 4, 2):
        history = merge_versions(history, orders.where(F.col("batch_id") == batch))
    assert sorted(map(tuple, history.collect())) == whole


def test_orders_only_in_the_stored_table_stay(spark, sf_tiny, scratch):
    rows = deduplicated_orders(spark, sf_tiny)
    old = rows.limit(1).withColumn("order_id", F.lit("ORD-only-stored"))
    replace_stored(old, f"{scratch}/orders")
    merged = quality.latest_order_versions(spark, sf_tiny, f"{scratch}/orders")
    assert merged.where("order_id = 'ORD-only-stored'").count() == 1
    assert merged.count() == rows.select("order_id").distinct().count() + 1
    assert_same_rows(rows_of(merged), rows_of(quality.latest_order_versions(spark, sf_tiny, f"{scratch}/orders")))


def test_refresh_publishes_differences_and_keeps_an_unchanged_table(spark, sf_tiny, scratch):
    raw = read_order_export(spark, sf_tiny)
    paths = f"{scratch}/clean", f"{scratch}/changes"
    stored_orders.refresh_clean_table(spark, raw.where("batch_id <= 100"), *paths)
    before = read_stored(spark, paths[0])
    changes = stored_orders.refresh_clean_table(spark, raw, *paths)
    assert {r["change"] for r in changes.select("change").distinct().collect()} == {"added", "changed"}
    later = spark.newSession()
    expected = rows_of(run_cleaning(spark, sf_tiny).table)
    assert_same_rows(rows_of(read_stored(later, paths[0])), expected)
    kept = before.join(changes, ["order_id", "batch_id"], "left_anti").select(*before.columns)
    assert_same_rows(rows_of(kept.union(changes.drop("change"))), expected)
    assert stored_orders.refresh_clean_table(spark, raw, *paths).count() == 0
    assert read_stored(spark, paths[0]).inputFiles()[0].count("version-2") == 1


def test_only_rows_in_doubt_are_compared_in_full(spark):
    from tallyspark.operators import quality as operators

    schema = "order_id string, batch_id long, city string, ship_mode string, paid double"
    same = [(f"o{i}", 1, None, "Express", i / 2) for i in range(2000)]
    before = spark.createDataFrame([*same, ("moved", 1, "x", None, 1.0), ("gone", 1, "x", "y", 1.0), ("a", 1, "x", "y", None)], schema)
    after = spark.createDataFrame([*same, ("moved", 1, None, "x", 1.0), ("late", 1, "x", "y", 1.0), ("a", 1, "x", "y", 2.0),
                                   ("a", 2, "x", "y", None)], schema)
    key = ["order_id", "batch_id"]
    changes = operators.row_changes(before, after, key, part="batch_id")
    assert sorted((r["order_id"], r["batch_id"], r["change"]) for r in changes.collect()) == [
        ("a", 1, "changed"), ("a", 2, "added"), ("late", 1, "added"), ("moved", 1, "changed")]
    marks = operators._keys_in_doubt(before, after, key)
    assert 4 <= operators._marked(after, key, marks).count() < 20


def test_an_unfinished_version_is_not_read(spark, scratch):
    replace_stored(spark.range(3), f"{scratch}/table")
    (spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(f"{scratch}/table/version-2"))
    assert read_stored(spark, f"{scratch}/table").count() == 3
    assert read_stored(spark, f"{scratch}/none") is None
