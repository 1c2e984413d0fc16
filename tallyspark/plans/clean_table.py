"""The cleaning job and the session's clean sales table.

The job reads the export with its declared schema, stages the normalised and
deduplicated rows as Parquet (shuffling hashes and likely copies only), takes the
fill values and fences from that staged table (column-pruned scans), and writes
the clean table.
Every analysis then reads the written clean table, so filters and column
selections of later queries push down into its Parquet scan, and a lost
executor costs a re-read rather than a re-run of the cleaning.

Within one Spark application each export is cleaned once; later calls reuse
the written table as long as the export files are unchanged.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.cleaning import (
    CleaningStats,
    cleaning_statistics,
    fill_and_derive,
    normalize_orders_by_lookup,
    outside_fences,
)
from tallyspark.operators.copies import drop_exact_duplicates
from tallyspark.session import new_work_dir
from tallyspark.sources.sinks import write_parquet
from tallyspark.sources.stored import source_files
from tallyspark.sources.tables import read_order_export, table_path

log = logging.getLogger(__name__)


@dataclass
class CleanRun:
    """What one run of the cleaning job produced."""
    table: DataFrame          # the clean sales table, read back from its files if it was written
    deduped: DataFrame        # normalised, deduplicated rows before any fill
    stats: CleaningStats
    medians: DataFrame        # per-category price counts and medians
    rows_in: int
    columns_in: int
    duplicates_removed: int
    outliers_capped: int
    rows_out: int
    columns_out: int
    path: str                 # where the clean table is, if it was written


_RUNS: dict[tuple, CleanRun] = {}


def run_cleaning(spark: SparkSession, source_dir: str, output_path: str | None = None,
                 k: float = 1.5, raw: DataFrame | None = None, write: bool = True) -> CleanRun:
    """Run the cleaning job: export in, clean sales table out (replacing ``output_path``).

    ``raw`` overrides the export read from ``source_dir`` (for example a CSV
    export read with the declared schema).  With ``write=False`` the clean table
    is not written but made from the staged rows whenever it is read, for callers
    that store it themselves.
    """
    work = new_work_dir(spark, "clean-orders")
    raw = raw if raw is not None else read_order_export(spark, source_dir)
    rows_in = raw.count()
    log.info("cleaning: %d rows in, %d columns", rows_in, len(raw.columns))

    staged_path = os.path.join(work, "deduplicated")
    write_parquet(drop_exact_duplicates(normalize_orders_by_lookup(raw)), staged_path)
    deduped = spark.read.parquet(staged_path)
    rows_out = deduped.count()
    log.info("cleaning: %d duplicate rows removed", rows_in - rows_out)

    stats, medians = cleaning_statistics(deduped, k)
    outliers = (deduped.where(outside_fences("net_sales", stats.bounds)).count()
                if stats.bounds.lower is not None else 0)
    log.info("cleaning: %d outlier rows capped in net_sales", outliers)

    table = fill_and_derive(deduped, stats, medians)
    clean_path = output_path or os.path.join(work, "clean")
    if write:
        write_parquet(table, clean_path)
        table = spark.read.parquet(clean_path)
    log.info("cleaning: %d rows out, %d columns", rows_out, len(table.columns))
    return CleanRun(table, deduped, stats, medians, rows_in, len(raw.columns),
                    rows_in - rows_out, outliers, rows_out, len(table.columns), clean_path)


def clean_orders_table(spark: SparkSession, source_dir: str) -> CleanRun:
    """The session's cleaning run for ``source_dir``, run on first use."""
    src = table_path(source_dir, "order_export")
    key = (spark.sparkContext.applicationId, os.path.realpath(src), tuple(source_files(spark, src)))
    run = _RUNS.get(key)
    if run is None:
        run = run_cleaning(spark, source_dir)
        _RUNS[key] = run
    return run


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean sales table for the export in ``source_dir``."""
    return clean_orders_table(spark, source_dir).table


def deduplicated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised, deduplicated export rows, before fills, capping and derived columns."""
    return clean_orders_table(spark, source_dir).deduped


def raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw export with its declared schema."""
    return read_order_export(spark, source_dir)
