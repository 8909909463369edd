"""Health metrics as text, drift between loads, and users' own SQL tests."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import numpy as np
import pytest

from conftest import data_dir
from ordermart.functions.sql import register_functions
from ordermart.plans import monitoring, quality
from ordermart.schemas import RAW_ORDERS
from ordermart.sources.tables import read_source_table


def is_quantile(value, values, rank):
    values = np.array([float(v) for v in values])
    return float(value) in values and (values < float(value)).mean() <= rank + 0.01 and (values <= float(value)).mean() >= rank - 0.01


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantiles_of_loads_and_of_the_loads_before_them(spark, tables):
    src = data_dir(tables)
    loads: dict = {}
    for row in read_source_table(spark, src, "raw_orders").collect():
        loads.setdefault(row.loaded_at.date(), []).append(row)
    days = sorted(loads)
    found = monitoring.load_drift(spark, src).collect()
    assert {(r.load_day, r.column_name) for r in found} == {(d, c) for d in days for c in ("amount", "quantity")}
    for r in found:
        at = days.index(r.load_day)
        values = [v[r.column_name] for v in loads[r.load_day] if v[r.column_name] is not None]
        prior = [v[r.column_name] for d in days[max(0, at - 7):at] for v in loads[d] if v[r.column_name] is not None]
        assert (r.element_count, r.missing_count) == (len(loads[r.load_day]), len(loads[r.load_day]) - len(values))
        for name, rank in (("median", 0.5), ("p95", 0.95)):
            here, before = r[name], r[f"prior_{name}"]
            assert here is None if not values else is_quantile(here, values, rank)
            assert before is None if not prior else is_quantile(before, prior, rank)
            assert r[f"{name}_shift"] == (None if here is None or before is None else here - before)


def test_a_planted_shift_shows(spark):
    def row(night: int, i: int, factor: int):
        return (f"O-{night}-{i}", None, None, None, Decimal(i * factor), None, None, None, dt.datetime(2026, 1, 1 + night, 2))

    rows = [row(night, i, 10 if night == 9 else 1) for night in range(10) for i in range(100)]
    found = {r.load_day.day: r for r in monitoring.load_drift_of(spark.createDataFrame(rows, RAW_ORDERS)).where("column_name = 'amount'").collect()}
    assert found[1].prior_median is None and found[1].median_shift is None
    assert all(abs(found[day].median_shift) <= 1 for day in range(2, 10)) and found[10].median_shift > 400


def test_metrics_are_written_as_text(spark, tmp_root):
    metrics = spark.createDataFrame(
        [("failing_checks", 'a"b\\c', Decimal("2")), ("failing_checks", None, Decimal("0")), ("freshness_seconds", "raw.orders", Decimal("-1.5"))],
        "metric string, subject string, value decimal(38,6)")
    monitoring.write_metrics(metrics, f"{tmp_root}/metrics")
    (name,) = glob.glob(f"{tmp_root}/metrics/part-*")
    assert open(name).read().splitlines() == [
        "# HELP ordermart_failing_checks Checks of a table whose latest result is a failure.", "# TYPE ordermart_failing_checks gauge",
        'ordermart_failing_checks{subject=""} 0.000000', 'ordermart_failing_checks{subject="a\\"b\\\\c"} 2.000000',
        "# HELP ordermart_freshness_seconds Age of the newest row of a raw table.", "# TYPE ordermart_freshness_seconds gauge",
        'ordermart_freshness_seconds{subject="raw.orders"} -1.500000']


def test_broken_sql_tests_stop_no_others(spark):
    spark.createDataFrame([(1,), (1,), (0,)], "x int").createOrReplaceTempView("numbers")
    tests = {
        "repeated": "SELECT x FROM numbers WHERE x = 1;", "clean": "SELECT x FROM numbers WHERE x > 1", "syntax": "SELEC x", "missing": "SELECT y FROM numbers",
        "fails_on_a_row": "SELECT 1 / x FROM numbers", "no_query": "DROP VIEW numbers", "comment": "SELECT x FROM numbers -- all of them"}
    found = {r.test_name: (r.failures, r.status) for r in monitoring.run_sql_tests(spark, tests).collect()}
    assert found == {"repeated": (2, "fail"), "clean": (0, "pass"), "syntax": (None, "error"), "missing": (None, "error"),
                     "fails_on_a_row": (None, "error"), "no_query": (None, "error"), "comment": (3, "fail")}
    assert spark.table("numbers").count() == 3


def test_default_tests_over_all_models(spark):
    found = {r.test_name: r.status for r in monitoring.sql_tests(spark, data_dir("sf0.001")).collect()}
    assert found["broken"] == "error" and found["revenue_not_zero"] == found["known_customer"] == "fail" and set(found) == set(monitoring.DEFAULT_TESTS)


def test_checks_are_callable_from_sql(spark):
    register_functions(spark)
    query = """SELECT row_count_status(COUNT(*), 2), row_count_status(COUNT(*), 3), COUNT_IF(out_of_range(x, 0, 5)),
                      SUM(order_revenue(s, x)), MAX(customer_segment(x)) FROM VALUES (1, 'completed'), (7, 'refunded'), (NULL, 'completed') AS t(x, s)"""
    assert tuple(spark.sql(query).first()) == ("pass", "fail", 1, Decimal("1.00"), "low")


def test_a_missing_column_fails_its_checks(spark, tmp_root):
    for name in ("raw_orders", "raw_customers", "raw_products"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").drop("email").write.parquet(f"{tmp_root}/{name}.parquet")
    found = {(r.check_name, r.success, r.element_count) for r in quality.suite_sources(spark, tmp_root).where("column_name = 'email'").collect()}
    assert found == {("not_null", False, None), ("unique", False, None)}
