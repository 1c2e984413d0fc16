"""Declared schemas of the order export, its reference tables and the clean table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)
# A category median of two-decimal prices can fall on half a cent.
FILLED_PRICE = T.DecimalType(13, 3)
# Quartiles of cents fall on quarter cents and 1.5 times the IQR on eighths,
# so five places hold every fence exactly.
CAPPED_MONEY = T.DecimalType(18, 5)
# Sums of money keep two places and leave room for ten digits of growth.
MONEY_SUM = T.DecimalType(22, 2)

RAW_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_percent", PERCENT),
    T.StructField("gross_sales", MONEY),
    T.StructField("discount_amount", MONEY),
    T.StructField("net_sales", MONEY),
    T.StructField("profit", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_rating", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
])

RAW_ORDER_COLUMNS = [f.name for f in RAW_ORDER_SCHEMA.fields]

SHOPPER_PROFILE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("home_city", T.StringType()),
])

PRODUCT_CATALOG_SCHEMA = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price_low", MONEY),
    T.StructField("price_high", MONEY),
])

CITY_REGION_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
])

# Columns of the clean sales table, in order: the 20 export columns with a
# real date and a filled price, then five derived columns.
CLEAN_COLUMNS = [
    "order_id", "order_date", "customer_id", "customer_segment", "region", "city",
    "category", "product_name", "quantity", "unit_price", "discount_percent",
    "gross_sales", "discount_amount", "net_sales", "profit", "payment_method",
    "ship_mode", "customer_rating", "batch_id", "exported_at", "has_rating",
    "net_sales_capped", "order_month", "order_year", "order_weekday",
]

# The numeric order measures used by the profiling and correlation reports.
ORDER_MEASURES = ["quantity", "unit_price", "discount_percent", "net_sales", "profit",
                  "customer_rating"]
