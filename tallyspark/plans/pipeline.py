"""The weekly batch job as a command: clean the export, save it, publish the KPI report.

    python -m tallyspark.plans.pipeline --source /data/exports \
        --clean-out /data/clean/sales --report-out /data/reports/current

Each run replaces the clean table and every report sheet, so a rerun on the
same export gives the same output.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import SparkSession

from tallyspark.plans.clean_table import run_cleaning
from tallyspark.plans.reporting import kpi_sheets
from tallyspark.schema import RAW_ORDER_SCHEMA
from tallyspark.session import build_session
from tallyspark.sources.sinks import write_report
from tallyspark.sources.tables import read_csv

log = logging.getLogger(__name__)


def run_weekly_job(spark: SparkSession, source: str, clean_out: str, report_out: str,
                   report_format: str = "parquet", as_of: dt.datetime | None = None,
                   csv_export: str | None = None) -> dict[str, str]:
    """Clean the export into ``clean_out`` and write the five KPI sheets under ``report_out``.

    The export is ``order_export`` in the ``source`` folder, or the CSV file
    or folder ``csv_export`` read with the declared export schema.
    """
    raw = read_csv(spark, csv_export, RAW_ORDER_SCHEMA) if csv_export else None
    run = run_cleaning(spark, source, output_path=clean_out, raw=raw)
    log.info("clean table: %d rows written to %s", run.rows_out, clean_out)
    paths = write_report(kpi_sheets(run.table, as_of), report_out, report_format)
    log.info("report sheets written: %s", ", ".join(sorted(paths)))
    return paths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--source", default="", help="folder holding order_export.parquet")
    parser.add_argument("--csv-export", default=None, help="a CSV export (file or folder) to clean instead")
    parser.add_argument("--clean-out", required=True, help="where the clean sales table is written")
    parser.add_argument("--report-out", required=True, help="folder receiving one dataset per sheet")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.master)
    if not args.source and not args.csv_export:
        parser.error("give --source or --csv-export")
    run_weekly_job(spark, args.source, args.clean_out, args.report_out, args.format, csv_export=args.csv_export)


if __name__ == "__main__":
    main()
