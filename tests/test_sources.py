"""Readers, writers, the SQL entry and the command-line job."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.numeric import order_financials
from tallyspark.plans import business, reporting
from tallyspark.plans.clean_table import clean_orders
from tallyspark.plans.pipeline import run_weekly_job
from tallyspark.schema import RAW_ORDER_SCHEMA
from tallyspark.sources import exchange, sinks, tables
from tallyspark.sources.stored import replace_stored


def test_csv_round_trip_keeps_padding(spark, scratch):
    df = spark.createDataFrame([(" Toys & Games  ", 1), (None, 2)], "category string, n int")
    path = os.path.join(scratch, "csv")
    sinks.write_csv(df, path)
    back = tables.read_csv(spark, path, df.schema).orderBy("n").collect()
    assert [r["category"] for r in back] == [" Toys & Games  ", None]


def test_exchange_csv_gives_back_odd_texts(spark, scratch):
    # Texts made up to trip readers of CSV.
    texts = [None, "", " ", " a ", "\tb\t", "a\nb", "a\r\nb", "\r", '"', '""', 'a"b,c', "\\", '\\"', "NA", "null", "#x", "é 漢字", "\\N"]
    rows = [(i, text, text, i / 3, datetime(2024, 3, 31, 1, 2, 3, 4 + i)) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "n int, a string, b string, d double, t timestamp")
    path = os.path.join(scratch, "csv")
    for files in (3, 1):
        exchange.write_exchange_csv(df.repartition(files), path)
        back = exchange.read_exchange_csv(spark, path, df.schema)
        assert sorted(tuple(r) for r in back.select("n", "a", "b", "d", "t").collect()) == rows


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_clean_table_survives_csv(spark, request, folder, scratch):
    source = request.getfixturevalue(folder)
    clean, path = clean_orders(spark, source), os.path.join(scratch, "clean")
    for _ in range(2):
        back = reporting.clean_csv_exchange(spark, source, path)
    assert back.dtypes == clean.dtypes and back.count() == clean.count()
    assert back.exceptAll(clean).isEmpty() and clean.exceptAll(back).isEmpty()


def test_export_csv_reads_with_declared_schema(spark, sf_tiny, scratch):
    raw = tables.read_order_export(spark, sf_tiny)
    path = os.path.join(scratch, "export_csv")
    sinks.write_csv(raw, path)
    back = tables.read_csv(spark, path, RAW_ORDER_SCHEMA)
    assert back.schema == RAW_ORDER_SCHEMA and back.count() == raw.count()
    # in CSV an empty field is null, so empty texts come back as nulls
    want = raw.select(*[F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                        if f.dataType.simpleString() == "string" else F.col(f.name) for f in RAW_ORDER_SCHEMA.fields])
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_json_lines_keep_nulls(spark, scratch):
    df = spark.createDataFrame([(None, "North", "Apparel", 1.5)], "m string, r string, c string, s double")
    path = os.path.join(scratch, "json")
    sinks.write_json_lines(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"m":null' in text


def test_sql_over_sales(spark, sf_small):
    rows = business.run_sql(spark, sf_small, "SELECT count(*) AS n FROM sales").first()
    clean = business.clean_orders(spark, sf_small)
    assert rows["n"] == clean.count()


def test_weekly_job_rerun_replaces_output(spark, sf_tiny, scratch):
    clean_out, report_out = os.path.join(scratch, "clean"), os.path.join(scratch, "report")
    first = run_weekly_job(spark, sf_tiny, clean_out, report_out)
    n1 = spark.read.parquet(clean_out).count()
    run_weekly_job(spark, sf_tiny, clean_out, report_out)
    assert spark.read.parquet(clean_out).count() == n1
    assert set(first) == {"Summary", "By_Category", "By_Region", "By_Month", "Top_10_Products"}
    assert spark.read.parquet(first["Top_10_Products"]).count() == 10


def test_order_financials(spark):
    df = spark.createDataFrame([(Decimal("1609.49"), 3, Decimal("10.00"), Decimal("0.30"))],
                               "p decimal(12,2), q long, d decimal(5,2), m decimal(4,2)")
    got = df.select(*[c.alias(n) for n, c in order_financials("p", "q", "d", "m").items()]).first()
    assert (got["gross_sales"], got["discount_amount"], got["net_sales"]) == (
        Decimal("4828.47"), Decimal("482.85"), Decimal("4345.62"))
    assert got["profit"] == Decimal("1303.69")
    assert df.select(F.lit(1)).count() == 1


def test_weekly_job_from_csv_export_matches_parquet(spark, sf_tiny, scratch):
    raw = tables.read_order_export(spark, sf_tiny)
    csv_path = os.path.join(scratch, "export.csv")
    sinks.write_csv(raw, csv_path)
    from_csv = run_weekly_job(spark, "", os.path.join(scratch, "c1"), os.path.join(scratch, "r1"), csv_export=csv_path)
    from_parquet = run_weekly_job(spark, sf_tiny, os.path.join(scratch, "c2"), os.path.join(scratch, "r2"))
    a = spark.read.parquet(from_csv["By_Category"]).collect()
    b = spark.read.parquet(from_parquet["By_Category"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_export_times_keep_wall_clock_in_any_session_zone(spark, sf_tiny):
    utc = tables.read_order_export(spark, sf_tiny).select(F.date_format("exported_at", "yyyy-MM-dd HH:mm")).collect()
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = tables.read_order_export(spark, sf_tiny).select(F.date_format("exported_at", "yyyy-MM-dd HH:mm")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == local


def test_drifted_export_fails(spark, scratch):
    bad = spark.createDataFrame([("x", 1.5)], "order_id string, quantity double")
    path = os.path.join(scratch, "drifted")
    bad.write.parquet(path)
    import pytest
    with pytest.raises(ValueError):
        tables.conform(spark.read.parquet(path), RAW_ORDER_SCHEMA)


def test_stored_tables_are_compressed_well(spark, sf_tiny, scratch):
    orders = tables.read_order_export(spark, sf_tiny)
    sinks.write_parquet(orders, f"{scratch}/orders")
    replace_stored(orders, f"{scratch}/stored")
    for folder in ("orders", "stored/version-1"):
        assert all(name.endswith(".zstd.parquet") for name in spark.read.parquet(f"{scratch}/{folder}").inputFiles())
