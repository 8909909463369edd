"""Warehouse publication, logs, CSV parsing and generation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, spark_rows
from ordermart import schemas
from ordermart.plans import models, storage, synthetic
from ordermart.sources import csv_files, csv_lines, generate


def lines_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CSV_LINES)


# Made-up delivery lines for the test, including quoting edge cases.
GOOD_BATCH = [
    ("orders/2026-01-01/a.csv", 1, 'O-1,C-1,2026-01-01 10:00:00, Completed ,12.50,P-1,2," de "'),
    ("orders/2026-01-01/a.csv", 2, 'O-2,,2026-01-01 10:00:00.123456,"",,P-1,,'),
    ("customers/2026-01-01/b.csv", 1, 'C-1,"Doe, ""Jo""",jo@example.com,2025-01-01 00:00:00,DE'),
    ("products/2026-01-01/c.csv", 1, "P-1,Lamp,Home,-3.00"),
]
BAD_BATCH = [
    ("orders/2026-01-02/a.csv", 1, "O-3,C-1,2026-01-02 10:00:00,pending,n/a,P-1,1,DE"),
    ("customers/2026-01-02/b.csv", 1, "C-2,Ann,ann@example.com,2025-01-01 00:00:00,FR"),
]


def test_csv_parsing_rules(spark):
    lines = lines_df(spark, GOOD_BATCH + BAD_BATCH)
    orders = {r.order_id: r for r in csv_lines.load_kind(lines, "orders").collect()}
    assert set(orders) == {"O-1", "O-2"}
    o1, o2 = orders["O-1"], orders["O-2"]
    assert (o1.status, o1.amount, o1.quantity, o1.country) == (" Completed ", D("12.50"), 2, " de ")
    assert (o2.customer_id, o2.status, o2.amount, o2.quantity, o2.country) == (None, "", None, None, None)
    assert o2.order_date == dt.datetime(2026, 1, 1, 10, 0, 0, 123456)
    cust = csv_lines.load_kind(lines, "customers").collect()
    assert [c.name for c in cust] == ['Doe, "Jo"']
    prod = csv_lines.load_kind(lines, "products").collect()
    assert [p.price for p in prod] == [D("-3.00")]


@pytest.mark.parametrize("line", [
    "O-9,C-1,2026-01-03 10:00:00,pending,1.00,P-1,1",          # 7 fields
    "O-9,C-1,2026-02-30 10:00:00,pending,1.00,P-1,1,DE",       # impossible date
    "O-9,C-1,2026-01-03,pending,1.00,P-1,1,DE",                # no time
    "O-9,C-1,2026-01-03 10:00:00,pending,1.00,P-1,1.5,DE",     # fractional quantity
    "O-9,C-1,2026-01-03 10:00:00,pending,123456789.00,P-1,1,DE",  # too large for decimal(10,2)
])
def test_bad_line_rejects_whole_batch(spark, line):
    rows = [("orders/2026-01-03/a.csv", 1, line),
            ("customers/2026-01-03/b.csv", 1, "C-3,Bea,bea@example.com,2025-01-01 00:00:00,FR")]
    lines = lines_df(spark, rows)
    assert csv_lines.load_kind(lines, "customers").count() == 0


def test_length_limit_only_fails_conform(spark):
    rows = [("orders/2026-01-04/a.csv", 1, "O-" + "9" * 60 + ",C-1,2026-01-04 10:00:00,pending,1.00,P-1,1,DE")]
    lines = lines_df(spark, rows)
    assert csv_lines.load_kind(lines, "orders").count() == 1
    assert csv_lines.load_kind(lines, "orders", conform=True).count() == 0


def test_csv_export_round_trip(spark, tmp_root):
    raw = spark.read.schema(schemas.RAW_ORDERS).parquet(data_dir("odd") + "/raw_orders.parquet")
    folder = tmp_root + "/export"
    lines = csv_files.write_orders_csv(raw, folder)
    as_lines = lines.select(F.lit("orders/2026-01-01/x.csv").alias("file_name"),
                            F.monotonically_increasing_id().alias("line_no"), "line")
    back = csv_lines.load_kind(as_lines, "orders").drop("batch_date", "file_name", "line_no")
    assert_same_rows(spark_rows(back), spark_rows(raw.drop("loaded_at")))


def rows_read(df):
    """Result rows, and the rows that the table scan behind them handed on after skipping pages, row groups and files."""
    found = df.collect()
    scans, waiting = 0, [df._jdf.queryExecution().executedPlan()]
    while waiting:
        node = waiting.pop()
        waiting += [node.children().apply(i) for i in range(node.children().size())]
        if "AdaptiveSparkPlan" in node.nodeName():
            waiting.append(node.executedPlan())
        if node.nodeName().startswith("Scan"):
            scans += node.metrics().apply("numOutputRows").value()
    return found, scans


def test_each_lookup_reads_a_part_of_the_fact(spark):
    src = data_dir("sf0.01")
    stored, fact = storage.fact_lookup(spark, src), models.fct_orders(spark, src).persist()
    assert_same_rows(spark_rows(stored), spark_rows(fact))
    whole = fact.count()
    busy = fact.groupBy("customer_id").count().where("count between 5 and 20").orderBy("customer_id").first()[0]
    for condition, share in ((f"customer_id = '{busy}'", 0.5), ("order_date_day = date'2026-06-27'", 0.5), ("status = 'cancelled'", 0.5)):
        found, read = rows_read(stored.where(condition))
        assert 0 < len(found) == fact.where(condition).count() <= read < share * whole, condition
    fact.unpersist()


@pytest.mark.parametrize("lookup, condition", [
    (storage.customer_orders_lookup, "customer_id = 'CUST-00042'"), (storage.day_orders_lookup, "order_date_day = date'2026-06-27'"),
    (storage.status_orders_lookup, "status = 'cancelled'")])
def test_lookups_without_a_warehouse(spark, lookup, condition):
    src = data_dir("sf0.001")
    expected = spark_rows(models.fct_orders(spark, src).persist().where(condition))
    assert expected
    assert_same_rows(spark_rows(lookup(spark, src)), expected)


def test_the_wide_customer_columns_are_joined_last(spark):
    plan = models.build_models(spark, data_dir("sf0.001")).fct_orders._jdf.queryExecution().optimizedPlan()
    while "Join" not in plan.nodeName():
        plan = plan.children().apply(0)
    earlier, last = (plan.children().apply(i).output().mkString() for i in (0, 1))
    assert "customer_name" in last and "customer_name" not in earlier and "product_name" in earlier


def test_fact_layout_keeps_odd_rows(spark):
    src = data_dir("odd")
    assert_same_rows(spark_rows(storage.fact_lookup(spark, src)), spark_rows(models.fct_orders(spark, src)))


def test_transform_rerun_equals_single_run(spark):
    src = data_dir("sf0.001")
    once = spark_rows(storage.job_transform(spark, src))
    twice = spark_rows(storage.transform_rerun(spark, src))
    assert_same_rows(twice, once)


def test_ingest_retry_equals_clean_run(spark):
    src = data_dir("sf0.001")
    assert_same_rows(spark_rows(storage.ingest_retry(spark, src)),
                     spark_rows(storage.job_ingest(spark, src)))


def test_generated_rows_do_not_depend_on_partitioning(spark):
    as_of = dt.datetime(2026, 7, 1)
    a = generate.generate_orders(spark, as_of, 2000, 50, 20)
    b = generate.generate_orders(spark, as_of, 2000, 50, 20).repartition(3)
    assert_same_rows(spark_rows(a), spark_rows(b))
    stats = a.agg(F.min("amount"), F.max("amount"), F.countDistinct("country"),
                  F.countDistinct("customer_id")).first()
    assert stats[0] >= D("10.00") and stats[1] <= D("999.99") and stats[2] == 8 and stats[3] <= 50


def test_defects_are_exact(spark, monkeypatch):
    monkeypatch.setattr(generate, "_SMALL", 500)
    orders = generate.generate_orders(spark, dt.datetime(2026, 7, 1), 30_000, 100, 10)
    out = generate.inject_defects(orders, 30_000)
    r = out.agg(F.count_if(F.col("amount").isNull()), F.count_if(F.col("status") == "UNKNOWN")).first()
    assert tuple(r) == (600, 300)


def test_generated_customers_have_declared_shape(spark):
    df = synthetic.generate_customers(spark, data_dir("sf0.001"))
    rows = df.collect()
    assert rows[0].customer_id == "CUST-00001" and all("@" in r.email for r in rows)
