"""Jobs that keep order tables up to date from one weekly export to the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import quality
from tallyspark.plans.clean_table import deduplicated_orders, run_cleaning
from tallyspark.plans.sql import over_clean
from tallyspark.session import new_work_dir
from tallyspark.sources.stored import read_stored, replace_stored

ORDER_KEY = ["order_id", "batch_id"]


def refresh_clean_table(spark: SparkSession, raw: DataFrame, table_path: str, changes_path: str) -> DataFrame:
    """Bring the clean table stored at ``table_path`` up to date with all exports in ``raw``.

    New exports also alter old rows, since fill values and capping fences move.
    Returns the rows that were ``added`` or ``changed`` (column ``change``) and
    stores them at ``changes_path``.  Without any difference the stored table
    stays as it is.
    """
    refreshed = run_cleaning(spark, "", raw=raw, write=False).table
    stored = read_stored(spark, table_path)
    if stored is None:
        changes = refreshed.withColumn("change", F.lit("added"))
    else:
        changes = quality.row_changes(stored, refreshed, ORDER_KEY, part="batch_id")
    changes = replace_stored(changes, changes_path)
    if stored is None or not changes.isEmpty() or stored.count() != refreshed.count():
        replace_stored(refreshed, table_path)
    return changes


def order_version_history(spark: SparkSession, source_dir: str, history_path: str | None = None) -> DataFrame:
    """Merge the export into the history stored at ``history_path``: every version of every order.

    Orders and versions that only the stored history holds stay in it.  Exports
    may come one by one in their order, together, or again.
    """
    path = history_path or os.path.join(new_work_dir(spark, "order-history"), "history")
    history = quality.merge_versions(read_stored(spark, path), deduplicated_orders(spark, source_dir))
    return replace_stored(history, path)


ORDER_VERSION_HISTORY_SQL = over_clean("""
, marked AS (
    SELECT *, lag(batch_id) OVER w IS NULL OR lag(hashed) OVER w IS DISTINCT FROM hashed AS starts
    FROM (SELECT *, ROW(order_date, customer_id, customer_segment, region, city, category, product_name, quantity,
                        unit_price, discount_percent, gross_sales, discount_amount, net_sales, profit, payment_method,
                        ship_mode, customer_rating) AS hashed FROM deduped)
    WINDOW w AS (PARTITION BY order_id ORDER BY batch_id))
SELECT order_id, CAST(row_number() OVER v AS INTEGER) AS version, exported_at AS valid_from,
       lead(exported_at) OVER v AS valid_to, batch_id, order_date, customer_id, customer_segment, region, city, category,
       product_name, quantity, unit_price, discount_percent, gross_sales, discount_amount, net_sales, profit,
       payment_method, ship_mode, customer_rating
FROM marked WHERE starts WINDOW v AS (PARTITION BY order_id ORDER BY batch_id)""")
