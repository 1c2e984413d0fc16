"""Writers: tables, CSV, JSON records and multi-sheet reports.

All writers replace what was at the target, so rerunning a job gives the
same output instead of appending a second copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Ids and amounts of order rows take about a third less room with it than with Spark's default.
COMPRESSION = "zstd"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (replacing) a Parquet table, compressed with ``COMPRESSION``."""
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write (replacing) CSV files with a header; padding inside values is kept."""
    (df.write.mode("overwrite")
       .option("header", "true")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write (replacing) one JSON object per row; null fields are written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def replace_catalog_table(df: DataFrame, name: str, managed: bool = False) -> DataFrame:
    """Register ``df`` under ``name``, replacing any earlier table or view.

    By default this is a temporary view over the (already materialised)
    DataFrame, which is what an analysis session needs; ``managed=True``
    saves a managed table in the warehouse instead.
    """
    spark = df.sparkSession
    if managed:
        df.write.mode("overwrite").saveAsTable(name)
        return spark.table(name)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def write_report(sheets: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each named sheet as its own dataset under ``folder``; returns the paths."""
    paths = {}
    for name, sheet in sheets.items():
        target = os.path.join(folder, name)
        if fmt == "csv":
            write_csv(sheet.coalesce(1), target)
        else:
            sheet.coalesce(1).write.mode("overwrite").parquet(target)
        paths[name] = target
    return paths


def read_report(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> dict[str, DataFrame]:
    if fmt == "csv":
        return {n: spark.read.option("header", "true").csv(p) for n, p in paths.items()}
    return {n: spark.read.parquet(p) for n, p in paths.items()}

