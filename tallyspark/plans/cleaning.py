"""The cleaning job, its audit, and the profiles and statistics behind it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators import quality
from tallyspark.operators.cleaning import most_common_value
from tallyspark.plans import clean_table
from tallyspark.plans.clean_table import (
    clean_orders_table,
    deduplicated_orders,
    raw_orders,
    run_cleaning,
)
from tallyspark.plans.sql import over_clean
from tallyspark.schema import CAPPED_MONEY, RAW_ORDER_SCHEMA
from tallyspark.sources.stored import source_files
from tallyspark.sources.tables import table_path

# Category normalisation and strict date reading in DuckDB SQL, applied to a
# column named by {col}; the same rules as the clean-sales expressions.
CATEGORY_RULE_SQL = (
    "array_to_string(list_transform(regexp_extract_all(lower(regexp_replace({col}, "
    r"'^[\s\p{{Z}}\x0b\x1c-\x1f\x85]+|[\s\p{{Z}}\x0b\x1c-\x1f\x85]+$', '', 'g')), '[^\p{{L}}]*\p{{L}}*'), "
    r"lambda w: regexp_extract(w, '^[^\p{{L}}]*') || upper(substr(regexp_extract(w, '\p{{L}}.*$'), 1, 1)) "
    r"|| substr(regexp_extract(w, '\p{{L}}.*$'), 2)), '')")
DATE_RULE_SQL = ("CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                 "THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


def clean_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the weekly cleaning job and return the clean sales table it wrote.

    Every call runs the job again (a new run replaces the session's clean
    table for this export); rows in, duplicates removed, rows capped and rows
    out are logged.
    """
    run = run_cleaning(spark, source_dir)
    src = table_path(source_dir, "order_export")
    key = (spark.sparkContext.applicationId, os.path.realpath(src), tuple(source_files(spark, src)))
    clean_table._RUNS[key] = run
    return run.table


CLEAN_SALES_ORDERS_SQL = over_clean("SELECT * FROM clean_sales")


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: rows and columns in and out, duplicates removed, outliers capped."""
    run = clean_orders_table(spark, source_dir)
    schema = T.StructType([
        T.StructField("rows_in", T.LongType()), T.StructField("columns_in", T.IntegerType()),
        T.StructField("duplicates_removed", T.LongType()), T.StructField("outliers_capped", T.LongType()),
        T.StructField("rows_out", T.LongType()), T.StructField("columns_out", T.IntegerType())])
    return spark.createDataFrame([(run.rows_in, run.columns_in, run.duplicates_removed,
                                   run.outliers_capped, run.rows_out, run.columns_out)], schema)


CLEANING_AUDIT_SQL = over_clean("""
SELECT (SELECT count(*) FROM order_export) AS rows_in, 20 AS columns_in,
       (SELECT count(*) FROM order_export) - (SELECT count(*) FROM deduped) AS duplicates_removed,
       (SELECT count(*) FROM clean_sales, fences WHERE net_sales < lower_fence OR net_sales > upper_fence)
           AS outliers_capped,
       (SELECT count(*) FROM clean_sales) AS rows_out, 25 AS columns_out""")


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and non-null count of every column of the raw export."""
    return quality.table_profile(raw_orders(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of the raw export, and in total."""
    return quality.null_counts(raw_orders(spark, source_dir))


def duplicate_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats in the raw export, before and after text normalisation."""
    raw = quality.repeated_rows(raw_orders(spark, source_dir)).select(F.col("duplicates").alias("raw_duplicates"))
    run = clean_orders_table(spark, source_dir)
    return raw.select("raw_duplicates", F.lit(run.duplicates_removed).cast("long").alias("normalised_duplicates"))


DUPLICATE_COUNT_SQL = over_clean("""
SELECT (SELECT count(*) FROM order_export) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_export))
           AS raw_duplicates,
       (SELECT count(*) FROM order_export) - (SELECT count(*) FROM deduped) AS normalised_duplicates""")


def normalize_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw category spelling and its cleaned form."""
    return quality.category_spellings(raw_orders(spark, source_dir))


NORMALIZE_CATEGORY_SQL = (
    "SELECT raw_category, " + CATEGORY_RULE_SQL.format(col="raw_category") + " AS category "
    "FROM (SELECT DISTINCT category AS raw_category FROM order_export)")


def parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order date text, its strict reading and calendar columns."""
    return quality.date_readings(raw_orders(spark, source_dir))


PARSE_ORDER_DATES_SQL = (
    "SELECT raw_text, d AS order_date, strftime(d, '%Y-%m') AS order_month, "
    "CAST(year(d) AS INTEGER) AS order_year, dayname(d) AS order_weekday FROM ("
    "SELECT raw_text, " + DATE_RULE_SQL.format(col="raw_text") + " AS d "
    "FROM (SELECT DISTINCT order_date AS raw_text FROM order_export))")


def net_sales_iqr_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles and 1.5-IQR fences of net sales over the deduplicated rows."""
    b = clean_orders_table(spark, source_dir).stats.bounds
    schema = T.StructType([T.StructField(n, CAPPED_MONEY) for n in ("q1", "q3", "iqr", "lower", "upper")])
    return spark.createDataFrame([(b.q1, b.q3, b.iqr, b.lower, b.upper)], schema)


NET_SALES_IQR_BOUNDS_SQL = over_clean(
    "SELECT q1, q3, CAST(iqr AS DECIMAL(18,5)) AS iqr, lower_fence AS lower, upper_fence AS upper FROM fences")


def net_sales_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows strictly outside the fences, with the side they fall on."""
    run = clean_orders_table(spark, source_dir)
    b = run.stats.bounds
    lo, hi = F.lit(b.lower).cast(CAPPED_MONEY), F.lit(b.upper).cast(CAPPED_MONEY)
    side = F.when(F.col("net_sales") < lo, "low").when(F.col("net_sales") > hi, "high")
    return (run.table.select("order_id", "batch_id", "customer_id", "net_sales", side.alias("side"))
                     .where(F.col("side").isNotNull()))


NET_SALES_OUTLIERS_SQL = over_clean("""
SELECT order_id, batch_id, customer_id, net_sales,
       CASE WHEN net_sales < lower_fence THEN 'low' ELSE 'high' END AS side
FROM clean_sales, fences WHERE net_sales < lower_fence OR net_sales > upper_fence""")


def ship_mode_fill_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """The commonest ship mode (smallest on ties), its count and the missing count."""
    value, count, missing = most_common_value(deduplicated_orders(spark, source_dir), "ship_mode")
    schema = T.StructType([T.StructField("ship_mode", T.StringType()), T.StructField("rows", T.LongType()),
                           T.StructField("missing", T.LongType())])
    return spark.createDataFrame([(value, count, missing)], schema)


SHIP_MODE_FILL_VALUE_SQL = over_clean("""
SELECT ship_mode, count(*) AS rows, (SELECT count(*) FROM deduped WHERE ship_mode IS NULL) AS missing
FROM deduped WHERE ship_mode IS NOT NULL GROUP BY ship_mode ORDER BY rows DESC, ship_mode LIMIT 1""")


def category_price_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: priced rows, unpriced rows and the exact median price used for filling."""
    return clean_orders_table(spark, source_dir).medians.orderBy("category")


CATEGORY_PRICE_MEDIANS_SQL = over_clean("""
SELECT category, count(unit_price) AS prices, count(*) - count(unit_price) AS missing,
       CAST(quantile_cont(CAST(unit_price AS DOUBLE), 0.5) AS DECIMAL(13,3)) AS median_price
FROM deduped GROUP BY category ORDER BY category""")


def _profile_sql() -> str:
    fields = RAW_ORDER_SCHEMA.fields
    counts = ", ".join(f"count({f.name}) AS c{i}" for i, f in enumerate(fields))
    rows = " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"c{i} AS non_null, n AS rows FROM counts" for i, f in enumerate(fields))
    return f"WITH counts AS (SELECT count(*) AS n, {counts} FROM order_export) {rows} ORDER BY position"


def _null_counts_sql() -> str:
    names = [f.name for f in RAW_ORDER_SCHEMA.fields]
    counts = ", ".join(f"count(*) - count({c}) AS c{i}" for i, c in enumerate(names))
    rows = " UNION ALL ".join(f"SELECT '{c}' AS column_name, c{i} AS null_count FROM counts"
                              for i, c in enumerate(names))
    total = " + ".join(f"c{i}" for i in range(len(names)))
    return (f"WITH counts AS (SELECT {counts} FROM order_export) {rows} "
            f"UNION ALL SELECT '*', {total} FROM counts")


TABLE_PROFILE_SQL = _profile_sql()
NULL_COUNTS_SQL = _null_counts_sql()
