"""Cleaning-stage profiles and export validation against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tallyspark.operators import quality
from tallyspark.plans import cleaning as c
from tallyspark.plans import quality as q
from tests.compare import check_query, rows_of

CASES = [
    (c.clean_sales_orders, c.CLEAN_SALES_ORDERS_SQL),
    (c.cleaning_audit, c.CLEANING_AUDIT_SQL),
    (c.table_profile, c.TABLE_PROFILE_SQL),
    (c.null_counts, c.NULL_COUNTS_SQL),
    (c.duplicate_count, c.DUPLICATE_COUNT_SQL),
    (c.normalize_category, c.NORMALIZE_CATEGORY_SQL),
    (c.parse_order_dates, c.PARSE_ORDER_DATES_SQL),
    (c.net_sales_iqr_bounds, c.NET_SALES_IQR_BOUNDS_SQL),
    (c.net_sales_outliers, c.NET_SALES_OUTLIERS_SQL),
    (c.ship_mode_fill_value, c.SHIP_MODE_FILL_VALUE_SQL),
    (c.category_price_medians, c.CATEGORY_PRICE_MEDIANS_SQL),
    (q.latest_order_versions, q.LATEST_ORDER_VERSIONS_SQL),
    (q.export_batch_audit, q.EXPORT_BATCH_AUDIT_SQL),
    (q.reference_conformance_check, q.REFERENCE_CONFORMANCE_CHECK_SQL),
    (q.amount_consistency_check, q.AMOUNT_CONSISTENCY_CHECK_SQL),
    (q.customer_lookup_enrichment, q.CUSTOMER_LOOKUP_ENRICHMENT_SQL),
]
IDS = [f[0].__name__ for f in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_small, query, sql):
    check_query(spark, query, sql, sf_small)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_query(spark, query, sql, odd_dir)


def test_audit_law(spark, sf_small):
    r = c.cleaning_audit(spark, sf_small).first()
    assert r["rows_in"] - r["duplicates_removed"] == r["rows_out"]
    assert (r["columns_in"], r["columns_out"]) == (20, 25)


def test_title_case_edge_cases(spark):
    raw = spark.createDataFrame([(" TOYS & GAMES ",), ("kid's e-bike 4x4",), ("\tab\t",), (None,)], "category string")
    got = {r["raw_category"]: r["category"] for r in quality.category_spellings(raw).collect()}
    assert got == {" TOYS & GAMES ": "Toys & Games", "kid's e-bike 4x4": "Kid'S E-Bike 4X4",
                   "\tab\t": "Ab", None: None}


def test_merge_is_order_free_and_idempotent(spark, sf_small):
    from tallyspark.plans.clean_table import deduplicated_orders
    rows = deduplicated_orders(spark, sf_small)
    early, late = rows.where("batch_id <= 60"), rows.where("batch_id > 60")
    empty = rows.limit(0)
    forward = quality.merge_latest(quality.merge_latest(empty, early), late)
    backward = quality.merge_latest(quality.merge_latest(empty, late), early)
    replayed = quality.merge_latest(forward, late)
    one_shot = quality.latest_versions(rows)
    want = sorted(map(tuple, rows_of(one_shot)), key=repr)
    for df in (forward, backward, replayed):
        assert sorted(map(tuple, rows_of(df)), key=repr) == want


@pytest.mark.parametrize("query,sql", [(q.export_freshness, q.EXPORT_FRESHNESS_SQL),
                                       (q.customer_signup_cohorts, q.CUSTOMER_SIGNUP_COHORTS_SQL),
                                       (q.category_price_band_drift, q.CATEGORY_PRICE_BAND_DRIFT_SQL)],
                         ids=["export_freshness", "customer_signup_cohorts", "category_price_band_drift"])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_added_queries_match_reference_sql(spark, request, folder, query, sql):
    check_query(spark, query, sql, request.getfixturevalue(folder))


def test_salted_lookup_matches_plain_join(spark):
    from tallyspark.operators.joins import lookup_join
    # made-up orders where one customer holds half of all rows
    orders = spark.createDataFrame([(f"c{0 if i % 2 else i}", i) for i in range(2000)], "customer_id string, n int")
    dim = spark.createDataFrame([(f"c{i}", i * 10) for i in range(0, 2000, 2)], "customer_id string, v int")
    want = sorted(map(tuple, orders.join(dim, "customer_id", "left").collect()))
    got = sorted(map(tuple, lookup_join(orders, dim, "customer_id", "left", salt_buckets=8, row_limit=10)
                     .select("customer_id", "n", "v").collect()))
    assert got == want


def test_only_customers_in_doubt_meet_the_whole_order_rows(spark):
    orders = spark.createDataFrame(
        [("a", "Premium"), ("b", "Regular"), ("c", "Regular"), (None, "Regular")], "customer_id string, customer_segment string")
    profiles = spark.createDataFrame([("a", "Premium"), ("b", "Premium"), ("d", "Regular")], orders.schema)
    found = {tuple(row) for row in quality._doubtful_customers(orders, profiles).collect()}
    assert found == {("b", "Premium", True), ("c", None, False)}
