"""Readers for the order export and its reference tables.

Every reader declares its schema, so a drifted export fails at the scan
instead of silently changing types, and Parquet column pruning and filter
pushdown apply to every query built on top.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.schema import (
    CITY_REGION_SCHEMA,
    PRODUCT_CATALOG_SCHEMA,
    RAW_ORDER_SCHEMA,
    SHOPPER_PROFILE_SCHEMA,
)


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) in ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns with their declared types, failing on drift.

    A zone-less timestamp column is accepted for a declared timestamp and
    keeps its wall-clock time in the session's time zone, so calendar logic
    on it does not depend on where the job runs.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        got = actual.get(field.name)
        if got is None:
            raise ValueError(f"column {field.name} is missing")
        zone_less = isinstance(field.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType)
        if got != field.dataType and not zone_less:
            raise ValueError(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
        out.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_order_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw weekly order export, one row per exported order line, in the declared schema."""
    return conform(spark.read.parquet(table_path(source_dir, "order_export")), RAW_ORDER_SCHEMA)


def read_shopper_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(source_dir, "shopper_profile"), SHOPPER_PROFILE_SCHEMA)


def read_product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(source_dir, "product_catalog"), PRODUCT_CATALOG_SCHEMA)


def read_city_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(source_dir, "city_region"), CITY_REGION_SCHEMA)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_values: tuple[str, ...] = ("",)) -> DataFrame:
    """A CSV with a header row; empty fields (and any ``null_values``) are null.

    Without a schema the types are inferred, which costs an extra pass; jobs
    should pass the declared schema.
    """
    reader = spark.read.option("header", "true").option("mode", "FAILFAST")
    if null_values:
        reader = reader.option("nullValue", null_values[0])
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    for token in null_values[1:]:
        df = df.select(*[
            F.when(F.col(c) == token, None).otherwise(F.col(c)).alias(c)
            if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)
            for c in df.columns])
    return df
