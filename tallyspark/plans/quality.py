"""Export validation jobs: batch audit, reference conformance, amount checks,
the current-orders upsert and the customer and catalog lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import quality
from tallyspark.operators.cleaning import normalize_orders
from tallyspark.functions.dates import order_month
from tallyspark.plans.clean_table import clean_orders, deduplicated_orders, raw_orders
from tallyspark.plans.sql import over_clean
from tallyspark.schema import RAW_ORDER_COLUMNS
from tallyspark.session import new_work_dir
from tallyspark.sources.sinks import write_parquet
from tallyspark.sources.stored import read_stored, replace_stored
from tallyspark.sources.tables import read_city_region, read_product_catalog, read_shopper_profile


def latest_order_versions(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Upsert the export into the current-orders table stored at ``target_path``: the latest version of every order.

    Orders that only the stored table holds stay in it.  All batches are merged
    in one pass, which equals merging them one at a time in any order (the merge
    keeps the largest batch per order).
    """
    rows = deduplicated_orders(spark, source_dir)
    path = target_path or os.path.join(new_work_dir(spark, "current-orders"), "orders")
    stored = read_stored(spark, path)
    return replace_stored(quality.latest_versions(rows) if stored is None else quality.merge_latest(stored, rows), path)


LATEST_ORDER_VERSIONS_SQL = over_clean("""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC) AS rn FROM deduped)
WHERE rn = 1""")


def export_batch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export batch: row counts, repeats, unreadable dates, nulls, late and re-sent rows."""
    return quality.export_batch_audit(raw_orders(spark, source_dir))


EXPORT_BATCH_AUDIT_SQL = f"""
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d,
           batch_id > min(batch_id) OVER (PARTITION BY order_id) AS resent
    FROM order_export),
repeats AS (
    SELECT batch_id, sum(n - 1) AS repeated_rows
    FROM (SELECT batch_id, count(*) AS n FROM order_export GROUP BY {", ".join(RAW_ORDER_COLUMNS)})
    GROUP BY batch_id)
SELECT p.batch_id, max(exported_at) AS exported_at, count(*) AS rows,
       any_value(r.repeated_rows) AS repeated_rows,
       count(*) FILTER (WHERE d IS NULL) AS bad_dates,
       count(*) FILTER (WHERE city IS NULL) AS null_city,
       count(*) FILTER (WHERE unit_price IS NULL) AS null_price,
       count(*) FILTER (WHERE discount_percent IS NULL) AS null_discount,
       count(*) FILTER (WHERE ship_mode IS NULL) AS null_ship_mode,
       count(*) FILTER (WHERE customer_rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE d IS NOT NULL AND CAST(exported_at AS DATE) - d > 7) AS late_rows,
       count(*) FILTER (WHERE resent) AS resent_rows
FROM parsed p LEFT JOIN repeats r ON p.batch_id = r.batch_id
GROUP BY p.batch_id ORDER BY p.batch_id"""


def reference_conformance_check(spark: SparkSession, source_dir: str,
                                quarantine_path: str | None = None) -> DataFrame:
    """Rows that break the reference tables; the offending raw rows go to a quarantine table."""
    raw = raw_orders(spark, source_dir)
    kept = raw.withColumns({"_raw_category": F.col("category"), "_raw_order_date": F.col("order_date")})
    bad = quality.conformance_problems(normalize_orders(kept), read_product_catalog(spark, source_dir),
                                       read_city_region(spark, source_dir),
                                       read_shopper_profile(spark, source_dir))
    offending = (bad.withColumns({"category": F.col("_raw_category"), "order_date": F.col("_raw_order_date")})
                    .select(*raw.columns, "problem"))
    path = quarantine_path or os.path.join(new_work_dir(spark, "quarantine"), "orders")
    write_parquet(offending, path)
    return spark.read.parquet(path).select("order_id", "batch_id", "problem").distinct()


REFERENCE_CONFORMANCE_CHECK_SQL = over_clean("""
, n AS (SELECT DISTINCT order_id, batch_id, customer_id, customer_segment, region, city, category,
               product_name FROM normalized),
j AS (
    SELECT n.*, pc.category AS cat_category, pc.product_name IS NOT NULL AS known_product,
           cr.region AS city_region, sp.customer_segment AS profile_segment,
           sp.customer_id IS NOT NULL AS known_customer
    FROM n LEFT JOIN product_catalog pc ON n.product_name = pc.product_name
           LEFT JOIN city_region cr ON n.city = cr.city
           LEFT JOIN shopper_profile sp ON n.customer_id = sp.customer_id)
SELECT DISTINCT order_id, batch_id, problem FROM (
    SELECT order_id, batch_id, 'unknown_product' AS problem FROM j WHERE NOT known_product
    UNION ALL SELECT order_id, batch_id, 'category_mismatch' FROM j WHERE known_product AND category <> cat_category
    UNION ALL SELECT order_id, batch_id, 'region_mismatch' FROM j
        WHERE city IS NOT NULL AND city_region IS NOT NULL AND region <> city_region
    UNION ALL SELECT order_id, batch_id, 'unknown_city' FROM j WHERE city IS NOT NULL AND city_region IS NULL
    UNION ALL SELECT order_id, batch_id, 'unknown_customer' FROM j WHERE NOT known_customer
    UNION ALL SELECT order_id, batch_id, 'segment_mismatch' FROM j
        WHERE known_customer AND customer_segment <> profile_segment)""")


def amount_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows whose gross, discount or net amount does not reconcile."""
    return quality.amount_mismatches(deduplicated_orders(spark, source_dir))


AMOUNT_CONSISTENCY_CHECK_SQL = over_clean("""
SELECT DISTINCT order_id, batch_id, chk AS "check" FROM (
    SELECT order_id, batch_id, 'gross' AS chk FROM deduped
        WHERE unit_price IS NOT NULL AND discount_percent IS NOT NULL AND gross_sales <> unit_price * quantity
    UNION ALL SELECT order_id, batch_id, 'discount' FROM deduped
        WHERE unit_price IS NOT NULL AND discount_percent IS NOT NULL
          AND discount_amount <> round(gross_sales * discount_percent * 0.01, 2)
    UNION ALL SELECT order_id, batch_id, 'net' FROM deduped
        WHERE unit_price IS NOT NULL AND discount_percent IS NOT NULL
          AND net_sales <> gross_sales - discount_amount)""")


def customer_lookup_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean row with the customer's signup date and home city and the product's price band."""
    return quality.enrich_orders(clean_orders(spark, source_dir), read_shopper_profile(spark, source_dir),
                                 read_product_catalog(spark, source_dir))


CUSTOMER_LOOKUP_ENRICHMENT_SQL = over_clean("""
SELECT s.order_id, s.batch_id, s.customer_id, sp.signup_date, sp.home_city, s.product_name,
       pc.price_low, pc.price_high,
       s.unit_price >= pc.price_low AND s.unit_price <= pc.price_high AS price_in_band
FROM clean_sales s LEFT JOIN shopper_profile sp ON s.customer_id = sp.customer_id
LEFT JOIN product_catalog pc ON s.product_name = pc.product_name""")


def export_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export batch: minimum, median and maximum age in days of its dated order rows."""
    return quality.batch_freshness(raw_orders(spark, source_dir))


EXPORT_FRESHNESS_SQL = """
WITH lagged AS (
    SELECT batch_id, exported_at,
           CAST(exported_at AS DATE) - CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS lag
    FROM order_export)
SELECT batch_id, max(exported_at) AS exported_at, count(*) AS rows, count(lag) AS dated_rows,
       min(lag) AS min_lag_days, quantile_cont(lag, 0.5) AS median_lag_days, max(lag) AS max_lag_days
FROM lagged GROUP BY batch_id ORDER BY batch_id"""


def customer_signup_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup month: accounts, active accounts, their rows and spend, and rows before signup."""
    return quality.signup_cohorts(clean_orders(spark, source_dir), read_shopper_profile(spark, source_dir))


CUSTOMER_SIGNUP_COHORTS_SQL = over_clean("""
, prof AS (SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS signup_month FROM shopper_profile),
accounts AS (SELECT signup_month, count(*) AS accounts FROM prof GROUP BY signup_month),
activity AS (
    SELECT p.signup_month, count(DISTINCT s.customer_id) AS active_customers, count(*) AS orders,
           CAST(sum(s.net_sales) AS DECIMAL(22,2)) AS total_sales,
           count(*) FILTER (WHERE s.order_date < p.signup_date) AS orders_before_signup
    FROM clean_sales s JOIN prof p ON s.customer_id = p.customer_id GROUP BY p.signup_month)
SELECT a.signup_month, a.accounts, coalesce(v.active_customers, 0) AS active_customers,
       coalesce(v.orders, 0) AS orders, coalesce(v.total_sales, 0) AS total_sales,
       coalesce(v.orders_before_signup, 0) AS orders_before_signup
FROM accounts a LEFT JOIN activity v ON a.signup_month = v.signup_month ORDER BY 1""")


def category_price_band_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and category: the share of priced rows whose unit price lies outside the catalog band.

    Reads the rows before missing prices are filled, so that only real prices count.
    """
    orders = deduplicated_orders(spark, source_dir).withColumn("order_month", order_month(F.col("order_date")))
    return quality.price_band_drift(orders, read_product_catalog(spark, source_dir))


CATEGORY_PRICE_BAND_DRIFT_SQL = over_clean("""
, priced AS (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM deduped)
SELECT s.order_month, s.category, count(*) AS priced_rows,
       count(*) FILTER (WHERE s.unit_price < pc.price_low OR s.unit_price > pc.price_high) AS outside_band,
       CAST(count(*) FILTER (WHERE s.unit_price < pc.price_low OR s.unit_price > pc.price_high) AS DOUBLE)
           / count(*) AS outside_share
FROM priced s JOIN product_catalog pc ON s.product_name = pc.product_name
WHERE s.order_month IS NOT NULL AND s.unit_price IS NOT NULL
GROUP BY s.order_month, s.category ORDER BY 1, 2""")


def order_amount_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every exported order row with the amounts restored that its other amounts determine."""
    return quality.repair_amounts(deduplicated_orders(spark, source_dir))


ORDER_AMOUNT_REPAIR_SQL = over_clean("""
, repaired AS (
    SELECT *, gross_sales - discount_amount AS net,
           CASE WHEN unit_price IS NULL AND net_sales = gross_sales - discount_amount AND quantity <> 0
                     AND CAST(gross_sales * 100 AS HUGEINT) % quantity = 0
                THEN CAST(CAST(gross_sales * 100 AS HUGEINT) // quantity AS DECIMAL(20,0)) * 0.01 ELSE unit_price END AS price,
           CASE WHEN unit_price * quantity <> gross_sales AND unit_price <> 0 AND gross_sales / unit_price > 0
                     AND CAST(gross_sales * 100 AS HUGEINT) % CAST(unit_price * 100 AS HUGEINT) = 0
                THEN CAST(round(gross_sales / unit_price) AS BIGINT) ELSE quantity END AS units,
           CASE WHEN discount_percent IS NULL AND gross_sales <> 0 AND discount_amount / gross_sales BETWEEN 0 AND 1
                THEN CAST((20000 * CAST(discount_amount * 100 AS HUGEINT) + CAST(gross_sales * 100 AS HUGEINT))
                          // (2 * CAST(gross_sales * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.01 ELSE discount_percent END AS pct
    FROM deduped)
SELECT order_id, batch_id, units AS quantity, CAST(price AS DECIMAL(12,2)) AS unit_price,
       CAST(pct AS DECIMAL(5,2)) AS discount_percent, gross_sales, discount_amount, CAST(net AS DECIMAL(12,2)) AS net_sales,
       concat_ws(',', CASE WHEN units IS DISTINCT FROM quantity THEN 'quantity' END,
                 CASE WHEN price IS DISTINCT FROM unit_price THEN 'unit_price' END,
                 CASE WHEN pct IS DISTINCT FROM discount_percent THEN 'discount_percent' END,
                 CASE WHEN net IS DISTINCT FROM net_sales THEN 'net_sales' END) AS repaired
FROM repaired""")
