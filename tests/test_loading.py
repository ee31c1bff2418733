import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import quality as q
from stockpulse.plans import loading
from stockpulse.sources.tables import SCHEMAS, TABLE_NAMES, read_table


def test_ingest_counts_and_rerun(spark, odd, scratch_dir):
    clean = os.path.join(scratch_dir, "clean")
    report = {r.table: r for r in loading.ingest_tables(spark, odd, clean).collect()}
    assert set(report) == set(TABLE_NAMES)
    for name, r in report.items():
        raw = read_table(spark, odd, name)
        key = SCHEMAS[name].split(" ")[0]
        assert r.rows_read == raw.count()
        assert r.rows_failed == r.rows_read - r.rows_written
        assert r.status == "loaded"
        written = spark.read.parquet(os.path.join(clean, f"{name}.parquet"))
        assert written.count() == r.rows_written
        assert written.filter(F.col(key).isNull()).count() == 0
        assert r.success_rate == round(100.0 * r.rows_written / r.rows_read, 2)
    again = {r.table: r.rows_written for r in loading.ingest_tables(spark, odd, clean).collect()}
    assert again == {k: r.rows_written for k, r in report.items()}


def test_ingest_empty_strings_and_missing_table(spark, scratch_dir):
    raw_dir = os.path.join(scratch_dir, "raw")
    clean = os.path.join(scratch_dir, "clean")
    rows = [("W1", "", " ", None, None), ("", "x", "y", 1, None), (None, "z", "z", 2, None)]
    spark.createDataFrame(rows, SCHEMAS["warehouse"]).write.parquet(os.path.join(raw_dir, "warehouse.parquet"))
    report = {r.table: r for r in loading.ingest_tables(spark, raw_dir, clean, ("warehouse", "product")).collect()}
    assert (report["warehouse"].rows_read, report["warehouse"].rows_written, report["warehouse"].status) == (3, 1, "loaded")
    assert report["product"].status == "failed" and report["product"].rows_read == 0
    w = spark.read.parquet(os.path.join(clean, "warehouse.parquet")).first()
    assert w.warehouse_name is None and w.location == " "
    # An input whose rows all lack a key keeps the old clean table.
    spark.createDataFrame([(None, "a", "b", 1, None)], SCHEMAS["warehouse"]).write.mode("overwrite").parquet(
        os.path.join(raw_dir, "warehouse.parquet")
    )
    second = loading.ingest_tables(spark, raw_dir, clean, ("warehouse",)).first()
    assert second.status == "skipped"
    assert spark.read.parquet(os.path.join(clean, "warehouse.parquet")).count() == 1


def test_orphans_and_seasonality(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    parent = spark.createDataFrame([("a",), ("c",)], "k string")
    r = q.orphan_check("child", child, "k", parent, "k").first()
    assert (r.check, r.value, r.passed) == ("orphans:child.k", 2.0, False)
    monthly = spark.createDataFrame([(1, 30), (12, 30), (6, 10), (7, 20)], "month int, orders bigint")
    s = q.seasonality_check(monthly).first()
    assert s.value == pytest.approx(2.0) and s.passed is True
    only_winter = q.seasonality_check(monthly.filter("month in (1, 12)")).first()
    assert only_winter.value is None and only_winter.passed is None


def test_verify_loaded_data_shape(spark, tiny):
    rows = {r.check: r for r in loading.verify_loaded_data(spark, tiny).collect()}
    assert rows["rows:warehouse"].value == 12.0 and rows["rows:warehouse"].passed
    assert {k for k in rows if k.startswith("orphans:")} == {
        "orphans:inventory.product_id", "orphans:inventory.warehouse_id", "orphans:purchase_order_header.supplier_id",
        "orphans:purchase_order_line.po_id", "orphans:sales_order_line.so_id",
    }
    assert len(rows) == 14


def test_sales_order_profile_mean_lines(spark):
    headers = spark.createDataFrame(
        [("S1", dt.date(2026, 1, 1), "WH-01"), ("S1", dt.date(2026, 1, 1), "WH-01"), ("S2", dt.date(2026, 2, 1), ""), ("S3", None, None)],
        "so_id string, order_date date, warehouse_id string",
    )
    lines = spark.createDataFrame([("L1", "S1"), ("L1", "S1"), ("L2", "S1"), ("L3", "S2"), ("L4", "S9")], "so_line_id string, so_id string")
    r = q.sales_order_profile(headers, lines).first()
    assert (r.first_date, r.last_date, r.orders, r.warehouses) == (dt.date(2026, 1, 1), dt.date(2026, 2, 1), 3, 2)
    assert r.mean_lines == pytest.approx(1.5)


def test_csv_round_trip_and_conform(spark, scratch_dir):
    from stockpulse.sources.csv_tables import conform_schema, read_csv_table
    from stockpulse.sources.sinks import write_csv

    # Made-up supplier rows with commas, quotes, line breaks and a bad number.
    rows = [
        ("S1", 'Acme, "North"\nDivision', "a@x.example", "0.95", "7", "0.0100", "2026-01-01 10:00:00"),
        ("S2", "Plain", None, "abc", "3.0", "0.0200", "2026-01-02 00:00:00"),
        (None, "No key", "", "0.50", "1", "0.0000", "2026-01-03 00:00:00"),
    ]
    cols = "supplier_id string, supplier_name string, contact_email string, reliability_score string, avg_lead_time_days string, defect_rate string, created_at string"
    df = spark.createDataFrame(rows, cols)
    raw_dir = os.path.join(scratch_dir, "csv")
    write_csv(df.withColumn("extra", F.lit("x")), os.path.join(raw_dir, "supplier_master.csv"))
    text = read_csv_table(spark, raw_dir, "supplier_master")
    assert text.count() == 3
    typed, rejects = conform_schema(text, "supplier_master")
    assert typed.columns == ["supplier_id", "supplier_name", "contact_email", "reliability_score", "avg_lead_time_days", "defect_rate", "created_at"]
    got = {r.supplier_id: r for r in typed.collect()}
    assert got["S1"].supplier_name == 'Acme, "North"\nDivision' and got["S1"].avg_lead_time_days == 7
    assert [r.supplier_id for r in rejects.collect()] == ["S2"]
    with pytest.raises(ValueError, match="supplier_master"):
        conform_schema(text.drop("defect_rate"), "supplier_master")
    report = loading.ingest_tables(spark, raw_dir, os.path.join(scratch_dir, "clean"), ("supplier_master",), fmt="csv").first()
    assert (report.rows_read, report.rows_written, report.rows_failed, report.status) == (3, 1, 2, "loaded")


def test_ingest_totals(spark):
    report = spark.createDataFrame(
        [("a", 10, 8, 2, 80.0, "loaded"), ("b", 0, 0, 0, 0.0, "failed"), ("c", 5, 5, 0, 100.0, "loaded")],
        loading.INGEST_SCHEMA,
    )
    t = loading.ingest_totals(report).first()
    assert (t.tables, t.loaded, t.failed, t.rows_read, t.rows_written, t.rows_failed) == (3, 2, 1, 15, 13, 2)
    assert t.success_rate == pytest.approx(86.67)
