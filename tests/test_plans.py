"""Physical plans: no Python in the hot path, pruned scans, bounded window."""

from __future__ import annotations

from conftest import data_dir
from ordermart.plans import models, quality


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_plan_has_no_python_or_cartesian_product(spark):
    p = plan_of(models.agg_daily_kpis(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_scans_read_only_needed_columns(spark):
    p = plan_of(models.daily_totals(spark, data_dir("sf0.01")))
    scans = [line for line in p.split("\n") if "FileScan parquet" in line]
    customers = [s for s in scans if "email" in s]
    assert customers and "name" not in customers[0] and "signup_date" not in customers[0]
    products = [s for s in scans if "price" in s]
    assert products and "category" not in products[0]
    assert "(price" in products[0] and "> 0.00)" in products[0]


def test_suite_scans_each_table_once_per_piece(spark):
    p = plan_of(quality.suite_ingest(spark, data_dir("sf0.01")))
    # One scan for the row-level checks, one for the order_id frequencies.
    assert p.count("FileScan parquet") == 2


def test_building_models_starts_no_job(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("model-building", "plans only")
    m = models.build_models(spark, data_dir("sf0.001"))
    m.orders_enriched, m.dim_customers(), m.agg_daily_kpis()
    assert not tracker.getJobIdsForGroup("model-building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
