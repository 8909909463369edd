"""Signals for the people who watch the warehouse: health metrics, drift between loads, and users' own data tests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.moments import stamp
from ordermart.functions.sql import register_functions
from ordermart.plans import jobs
from ordermart.plans.models import build_models
from ordermart.plans.quality import RAW_LABELS
from ordermart.session import run_together, scratch_folder
from ordermart.sources.tables import read_source_table

#: Loads before a load that it is compared with, and the accuracy of their quantiles (ranks are off by less than 0.5 percent).
PRIOR_LOADS, SKETCH_SIZE = 7, 1_000
DRIFT_COLUMNS = ("amount", "quantity")

METRIC_HELP = {
    "freshness_seconds": "Age of the newest row of a raw table.",
    "failing_checks": "Checks of a table whose latest result is a failure.",
    "success_age_seconds": "Time since an ingest job last succeeded.",
    "unrecovered_runs": "Failed runs of an ingest job that no retry has mended.",
}
#: Users' tests that run when none are given: a SELECT of the rows that should not exist.
DEFAULT_TESTS = {
    "revenue_not_zero": "SELECT date, total_revenue FROM agg_daily_kpis WHERE date >= DATE '2026-06-24' AND total_revenue = 0",
    "known_customer": "SELECT order_id FROM stg_orders o WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)",
    "one_current_price": "SELECT product_id FROM stg_products GROUP BY product_id HAVING COUNT(DISTINCT unit_price) > 1",
    "broken": "SELECT no_such_column FROM fct_orders",
}


# -------------------------------------------------------------------- health
def _seconds_until(now: Column, moment: Column) -> Column:
    return (F.timestamp_diff("MICROSECOND", moment, now).cast("decimal(32,0)") / F.lit(1_000_000)).cast("decimal(38,6)")


def health_metrics(raw: Mapping[str, DataFrame], anomaly_log: DataFrame, ingest_runs: DataFrame, now: dt.datetime) -> DataFrame:
    """``(metric, subject, value)``: how fresh the tables are, which checks fail and which runs never recovered.

    A check counts by its latest result, whatever the case of its name and status; log
    rows without a time or with another status say nothing. NULL is a subject like any other.
    """
    def rows(df: DataFrame, metric: str, value: Column) -> DataFrame:
        return df.select(F.lit(metric).alias("metric"), F.col("subject"), value.cast("decimal(38,6)").alias("value"))

    at = stamp(now)
    parts = [rows(df.agg(F.max("loaded_at").alias("newest")).where("newest is not null").withColumn("subject", F.lit(name)),
                  "freshness_seconds", _seconds_until(at, F.col("newest"))) for name, df in raw.items()]
    status = F.lower("status")
    latest = anomaly_log.where(status.isin("pass", "fail") & F.col("detected_at").isNotNull()).groupBy(
        F.col("table_name").alias("subject"), F.lower("check_name").alias("check")).agg(
        F.max_by(status, F.struct("detected_at", "id")).alias("status"))
    parts.append(rows(latest.groupBy("subject").agg(F.count_if(F.col("status") == "fail").alias("failing")), "failing_checks", F.col("failing")))
    runs = ingest_runs.withColumnRenamed("dag_id", "subject")
    success = runs.where("status = 'success'").groupBy("subject").agg(F.max("finished_at").alias("newest")).where("newest is not null")
    parts.append(rows(success, "success_age_seconds", _seconds_until(at, F.col("newest"))))
    outcome = runs.groupBy("subject", "run_id").agg(
        (F.col("run_id").isNotNull() & F.max(F.coalesce(F.col("status") == "failed", F.lit(False)))
         & ~F.max(F.coalesce(F.col("status") == "success", F.lit(False)))).alias("lost"))
    parts.append(rows(outcome.groupBy("subject").agg(F.count_if("lost").alias("lost")), "unrecovered_runs", F.col("lost")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def write_metrics(metrics: DataFrame, folder: str) -> None:
    """Write metrics as one text file in the exposition format that monitoring systems scrape."""
    escaped = F.coalesce(F.col("subject"), F.lit(""))
    for char, code in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n")):
        escaped = F.replace(escaped, F.lit(char), F.lit(code))
    name = F.concat(F.lit("ordermart_"), "metric")
    known = F.create_map(*(F.lit(x) for pair in METRIC_HELP.items() for x in pair))
    samples = metrics.select("metric", F.lit(1).alias("line"), F.concat(
        name, F.lit('{subject="'), escaped, F.lit('"} '), F.col("value").cast("string")).alias("value"))
    heads = metrics.select("metric").distinct().select("metric", F.lit(0).alias("line"), F.concat(
        F.lit("# HELP "), name, F.lit(" "), known[F.col("metric")], F.lit("\n# TYPE "), name, F.lit(" gauge")).alias("value"))
    samples.unionAll(heads).coalesce(1).sortWithinPartitions("metric", "line", "value").select("value").write.text(folder)


def job_health_metrics(spark: SparkSession, source_dir: str, now: dt.datetime = jobs.NIGHTLY_TRANSFORM_TIME) -> DataFrame:
    """Compute the warehouse's health metrics and publish them as a text file for the monitoring system."""
    raw = {label: read_source_table(spark, source_dir, name) for name, label in RAW_LABELS.items()}
    metrics = health_metrics(raw, read_source_table(spark, source_dir, "anomaly_log"), read_source_table(spark, source_dir, "ingest_runs"), now)
    write_metrics(metrics, scratch_folder(spark, "metrics"))
    return metrics


# --------------------------------------------------------------------- drift
def load_quantiles(orders: DataFrame) -> DataFrame:
    """One row per load day and column: row counts and a mergeable sketch of the values.

    Loads are summarised once; any span of them is then a merge of small sketches.
    """
    stats = [s for name in DRIFT_COLUMNS for s in (
        F.count(name).alias(f"{name}_values"), F.kll_sketch_agg_double(F.col(name).cast("double"), SKETCH_SIZE).alias(f"{name}_sketch"))]
    loads = orders.groupBy(F.to_date("loaded_at").alias("load_day")).agg(F.count(F.lit(1)).alias("element_count"), *stats)
    columns = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(f"{name}_values").alias("filled"), F.col(f"{name}_sketch").alias("sketch"))
                        for name in DRIFT_COLUMNS))
    return loads.select("load_day", "element_count", F.inline(columns))


def load_drift_of(orders: DataFrame, prior: int = PRIOR_LOADS) -> DataFrame:
    """How far the median and the 95th percentile of each load lie from those of the ``prior`` loads before it together.

    Quantiles are values of the data. They and their shifts are NULL without values.
    """
    # One row per load and column, as small as the calendar.
    loads = load_quantiles(orders).withColumn("number", F.row_number().over(Window.partitionBy("column_name").orderBy("load_day")))
    later = loads.where("filled > 0").select("column_name", "sketch", F.explode(F.sequence(F.col("number") + 1, F.col("number") + prior)).alias("number"))
    before = later.groupBy("column_name", "number").agg(F.kll_merge_agg_double("sketch").alias("prior_sketch"))

    def quantile(sketch: str, rank: float) -> Column:
        return F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(rank)).cast("decimal(12,2)")

    found = loads.withColumn("sketch", F.when(F.col("filled") > 0, F.col("sketch"))).join(before, ["column_name", "number"], "left").select(
        "load_day", "column_name", "element_count", (F.col("element_count") - F.col("filled")).alias("missing_count"),
        quantile("sketch", 0.5).alias("median"), quantile("sketch", 0.95).alias("p95"),
        quantile("prior_sketch", 0.5).alias("prior_median"), quantile("prior_sketch", 0.95).alias("prior_p95"))
    return found.withColumns({f"{name}_shift": (F.col(name) - F.col(f"prior_{name}")).cast("decimal(13,2)") for name in ("median", "p95")})


def load_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of order amounts and quantities from load to load."""
    return load_drift_of(read_source_table(spark, source_dir, "raw_orders"))


# ---------------------------------------------------------------- users' tests
def run_sql_tests(spark: SparkSession, tests: Mapping[str, str]) -> DataFrame:
    """``(test_name, failures, status)`` of tests that SELECT the rows which should not exist.

    Tests run side by side. One that cannot run is an error and stops no other. A
    statement other than a query is an error too, and is not carried out.
    """
    def run(sql: str) -> int | None:
        try:
            count = Observation()
            # A subquery must be a query; writing its rows nowhere computes every column, which a count would skip.
            rows = spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)").observe(count, F.count(F.lit(1)).alias("failures"))
            rows.write.format("noop").mode("overwrite").save()
            return count.get.get("failures", 0)
        except Exception:  # whatever a user's test may raise, from syntax to arithmetic
            return None

    found = run_together(spark, {name: partial(run, sql) for name, sql in tests.items()})
    rows = [(name, n, "error" if n is None else "fail" if n else "pass") for name, n in found.items()]
    return spark.createDataFrame(rows, "test_name string, failures long, status string")


def sql_tests(spark: SparkSession, source_dir: str, tests: Mapping[str, str] | None = None) -> DataFrame:
    """Run SQL tests over the raw tables and all models by name, with the library's SQL functions at hand."""
    m = build_models(spark, source_dir)
    jobs.register_views(m)
    register_functions(spark)
    for name, df in {"raw_orders": m.raw.orders, "raw_customers": m.raw.customers, "raw_products": m.raw.products,
                     "fct_orders": m.fct_orders, "dim_customers": m.dim_customers(), "agg_daily_kpis": m.agg_daily_kpis()}.items():
        df.createOrReplaceTempView(name)
    return run_sql_tests(spark, DEFAULT_TESTS if tests is None else tests)


# ------------------------------------------------------- reference SQL (DuckDB)
HEALTH_METRICS_SQL = """
with f as (select * from anomaly_log where lower(status) in ('pass', 'fail') and detected_at is not null),
c as (select table_name, lower(check_name), arg_max(lower(status), row(detected_at, id)) as s from f group by table_name, lower(check_name)),
r as (select dag_id, run_id, bool_or(coalesce(status = 'failed', false)) and not bool_or(coalesce(status = 'success', false))
             and run_id is not null as lost from ingest_runs group by dag_id, run_id),
m as (
  select 'freshness_seconds' as metric, 'raw.orders' as subject, max(loaded_at) as t, null as n from raw_orders having max(loaded_at) is not null
  union all select 'freshness_seconds', 'raw.customers', max(loaded_at) as t, null from raw_customers having max(loaded_at) is not null
  union all select 'freshness_seconds', 'raw.products', max(loaded_at) as t, null from raw_products having max(loaded_at) is not null
  union all select 'success_age_seconds', dag_id, max(finished_at) as t, null from ingest_runs where status = 'success' group by dag_id having max(finished_at) is not null
  union all select 'failing_checks', table_name, null, count(*) filter (where s = 'fail') from c group by table_name
  union all select 'unrecovered_runs', dag_id, null, count(*) filter (where lost) from r group by dag_id)
select metric, subject, cast(case when t is null then n
  else cast(epoch_us(timestamp '2026-07-01 03:00:00') - epoch_us(t) as decimal(26,0)) * 0.000001 end as decimal(38,6)) as value from m
"""
