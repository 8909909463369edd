"""CSV deliveries and the restartable ingest, on lines made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ordermart.functions.moments import stamp
from ordermart.plans import jobs, quality
from ordermart.sources import csv_files, csv_lines

GOOD = "ORD-000001,CUST-00001,2026-06-01 10:00:00,completed,10.50,PROD-0001,2,DE"
NOW = dt.datetime(2026, 7, 1, 2)


def lines_of(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def statuses(spark, line):
    rows = csv_lines.load_kind(lines_of(spark, {"orders/2026-06-01/a.csv": [line]}), "orders").collect()
    return [r.status for r in rows]


@pytest.mark.parametrize("field, expected", [
    ('"a,b ""c"""', 'a,b "c"'), ('""', ""), ("", None), (" x ", " x "), ('"two\nlines"', "two\nlines"),
    ('"' + "a" * 50_000 + '"', "a" * 50_000), ('"' + '""' * 50_000 + '"', '"' * 50_000)])
def test_fields_of_any_length_load(spark, field, expected):
    assert statuses(spark, GOOD.replace("completed", field)) == [expected]


@pytest.mark.parametrize("old, new", [
    ("completed", 'comp"leted'), ("completed", '"completed'), ("completed", '"a"b'), (",DE", ""), (",DE", ",DE,"),
    ("10.50", "n/a"), ("10.50", "10.505"), ("10.50", "123456789.00"), ("2026-06-01", "2026-02-30"), (",2,", ",2.5,")])
def test_a_bad_line_rejects_its_batch(spark, old, new):
    assert statuses(spark, GOOD.replace(old, new)) == []


def test_a_bad_line_of_any_kind_rejects_only_its_own_batch(spark):
    lines = lines_of(spark, {
        "orders/2026-06-01/a.csv": [GOOD], "products/2026-06-01/p.csv": ["PROD-0001,Lamp,Toys"],
        "orders/2026-06-02/a.csv": [GOOD], "customers/2026-06-02/c.csv": ["CUST-00001,A,a@b.c,2026-01-01 00:00:00,DE"]})
    rows = csv_lines.load_kind(lines, "orders").collect()
    assert [(r.batch_date, r.amount, r.quantity) for r in rows] == [(dt.date(2026, 6, 2), Decimal("10.50"), 2)]


def test_export_parses_back_with_line_breaks_quotes_and_blanks(spark):
    row = ("ORD-1", None, dt.datetime(2026, 6, 1, 10, 0, 0, 120000), 'a\n"b", c ', Decimal("1.00"), "", 3, "DE")
    orders = spark.createDataFrame([row], ", ".join(f"{n} {t}" for n, t in csv_lines.KIND_COLUMNS["orders"]))
    lines = csv_files.csv_lines(orders).select(F.lit("orders/2026-06-01/x").alias("file_name"), F.lit(1).alias("line_no"), "line")
    assert [tuple(r)[3:] for r in csv_lines.load_kind(lines, "orders").collect()] == [row]


def test_stamps_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark.range(1).select(stamp(NOW).cast("string")).first()[0] == "2026-07-01 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_missing_column_fails_its_checks(spark, tmp_root):
    orders = spark.createDataFrame([("CUST-1",)], "customer_id string")
    orders.write.parquet(f"{tmp_root}/raw_orders.parquet")
    assert quality.expect_column(spark, tmp_root).first().success is False
    rows = quality.suite_ingest(spark, tmp_root).where("column_name = 'order_id'").collect()
    assert rows and not any(r.success for r in rows)


BATCHES = {  # the first and third deliveries load, the second has a bad amount
    "orders/2026-06-01/a.csv": [GOOD, GOOD.replace("CUST-00001", "")],
    "orders/2026-06-02/a.csv": [GOOD.replace("10.50", "n/a")],
    "orders/2026-06-03/a.csv": [GOOD] * 3}


def outcome(wh, lines):
    rows = [tuple(r) for r in jobs.ingest(wh, lines, "run", NOW).orderBy("batch_date").collect()]
    return rows, wh.read_log("ingest_runs").count(), wh.read_validation("run").count(), wh.spark.table("stg_orders").count()


def many_deliveries(spark, days=20):
    """A delivery a day; those of every fifth day have a bad line, and the others one order more each day."""
    return lines_of(spark, {f"orders/2026-05-{day:02}/a.csv": [GOOD.replace("10.50", "n/a")] if day % 5 == 1 else [GOOD] * day
                            for day in range(1, days + 1)}).persist()
