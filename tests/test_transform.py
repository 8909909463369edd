"""The nightly transform: side-by-side building, checks measured while writing, and one view of the raw tables."""

from __future__ import annotations

import time

import pytest

from conftest import assert_same_rows, data_dir, spark_rows
from ordermart.operators import suites
from ordermart.plans import jobs, models, quality
from ordermart.session import run_together


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_result_rows_match_counts_and_checks_of_the_models(spark, tables):
    src = data_dir(tables)
    m = models.build_models(spark, src)
    frames = {
        "raw.orders": m.raw.orders, "raw.customers": m.raw.customers, "raw.products": m.raw.products,
        "staging.stg_orders": m.stg_orders, "staging.stg_customers": m.stg_customers, "staging.stg_products": m.stg_products,
        "intermediate.int_orders_enriched": m.orders_enriched,
        "marts.fct_orders": m.fct_orders, "marts.dim_customers": m.dim_customers(), "marts.agg_daily_kpis": m.agg_daily_kpis()}
    failed = dict.fromkeys(frames, 0)
    for suite in (quality.suite_sources, quality.suite_staging, quality.suite_marts):
        for row in suite(spark, src).collect():
            failed[row.table_name] += not row.success
    wh = jobs.warehouse_from_source(spark, src, "transform-test")
    logged = wh.read_log("anomaly_log").count()
    expected = [(name, True, df.count(), failed[name]) for name, df in frames.items()]
    assert [tuple(r) for r in jobs.transform(wh).collect()] == expected
    assert wh.read_log("anomaly_log").count() == logged + 3


def test_checks_measured_while_writing_equal_a_scan(spark, tmp_root):
    fact = models.fct_orders(spark, data_dir("odd"))
    suite = suites.marts_suite(quality.DEFAULT_AS_OF)
    rows, watched = suites.watch_rows(suite, "marts.fct_orders", fact)
    rows.write.parquet(f"{tmp_root}/fact")
    stored = spark.read.schema(fact.schema).parquet(f"{tmp_root}/fact")
    scanned = quality.marts_results(stored, None, None)
    measured = quality.marts_results(stored, None, None, watched={"marts.fct_orders": watched})
    assert_same_rows(spark_rows(measured), spark_rows(scanned))
    # Of the two value-frequency checks each still reads the table; nothing else does.
    assert measured._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 2


def test_tasks_run_at_the_same_time(spark):
    def wait():
        time.sleep(0.5)
        return time.monotonic()

    ends = run_together(spark, {str(i): wait for i in range(4)})
    assert max(ends.values()) - min(ends.values()) < 0.5


def reads_raw_orders(result):
    return any("raw_orders" in path for path in result.inputFiles())


def test_mart_checks_read_the_marts_from_storage(spark):
    """The joins behind the fact run once, not again for every check."""
    assert not reads_raw_orders(quality.suite_marts(spark, data_dir("sf0.001")))
