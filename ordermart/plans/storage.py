"""Storage jobs over a source folder: each runs in a new warehouse folder.

Every function creates a fresh warehouse under the session's shared
checkpoint folder, attaches the source folder's raw tables as the current
raw batch (and seeds the logs it appends to), runs one storage operation
and returns what the warehouse holds afterwards, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.moments import stamp
from ordermart.operators import checks, marts, reports
from ordermart.plans import jobs, quality
from ordermart.plans.models import build_models, models_from_raw
from ordermart.sources.tables import read_source_table
from ordermart.sources.warehouse import MART_LAYER, RAW_LAYER, RAW_TABLE_NAMES, Warehouse
from ordermart.schemas import MART_SCHEMAS
from ordermart.session import scratch_folder

# Defaults of the lookups: the largest account, an all-pending day, a status.
LOOKUP_CUSTOMER = "CUST-00042"
LOOKUP_DAY = dt.date(2026, 6, 27)
LOOKUP_STATUS = "cancelled"


def _counts(spark: SparkSession, frames: dict[str, DataFrame], key: str) -> DataFrame:
    out = None
    for name, df in frames.items():
        c = df.agg(F.lit(name).alias(key), F.count(F.lit(1)).cast("long").alias("row_count"))
        out = c if out is None else out.unionByName(c)
    return out


def table_scan(spark: SparkSession, source_dir: str, layer: str = RAW_LAYER,
               name: str = "raw_orders") -> DataFrame:
    """Scan a published table by layer and name, with its declared schema."""
    wh = jobs.warehouse_from_source(spark, source_dir, "table-scan", logs=())
    return wh.read(layer, name)


def model_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the four model views and count each through SQL."""
    wh = jobs.warehouse_from_source(spark, source_dir, "model-views", logs=())
    jobs.register_views(models_from_raw(jobs.read_raw_batch(wh)))
    names = ["stg_orders", "stg_customers", "stg_products", "int_orders_enriched"]
    return _counts(spark, {n: spark.sql(f"select * from {n}") for n in names}, "view_name")


def mart_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the three marts in full; row count of each stored mart."""
    wh = jobs.warehouse_from_source(spark, source_dir, "marts", logs=())
    stored = jobs.build_marts(wh, models_from_raw(jobs.read_raw_batch(wh)))
    return _counts(spark, stored, "mart_name")


def _stored_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = jobs.warehouse_from_source(spark, source_dir, name, logs=())
    m = models_from_raw(jobs.read_raw_batch(wh))
    mart = {"fct_orders": lambda: m.fct_orders, "dim_customers": m.dim_customers, "agg_daily_kpis": m.agg_daily_kpis}[name]()
    wh.publish(MART_LAYER, {name: mart})
    return wh.read(MART_LAYER, name)


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact mart, stored and read back."""
    return _stored_mart(spark, source_dir, "fct_orders")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with value segments, stored and read back."""
    return _stored_mart(spark, source_dir, "dim_customers")


def agg_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily KPI mart, stored and read back newest first."""
    return marts.newest_first(_stored_mart(spark, source_dir, "agg_daily_kpis"))


def fact_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact laid out for lookups and read it back whole.

    Filters on order day, customer or status then read a part of it. The lookups below
    serve a source folder without a warehouse, and store nothing.
    """
    wh = jobs.warehouse_from_source(spark, source_dir, "fact", logs=())
    m = models_from_raw(jobs.read_raw_batch(wh))
    return jobs.build_mart(wh, m, "fct_orders")


def customer_orders_lookup(spark: SparkSession, source_dir: str,
                           customer_id: str = LOOKUP_CUSTOMER) -> DataFrame:
    """Fact rows of one customer; only that customer's orders are read and joined."""
    return build_models(spark, source_dir).fct_orders.where(F.col("customer_id") == customer_id)


def day_orders_lookup(spark: SparkSession, source_dir: str,
                      day: dt.date = LOOKUP_DAY) -> DataFrame:
    """Fact rows of one order day."""
    return build_models(spark, source_dir).fct_orders.where(F.col("order_date_day") == F.lit(day))


def status_orders_lookup(spark: SparkSession, source_dir: str,
                         status: str = LOOKUP_STATUS) -> DataFrame:
    """Fact rows with one status."""
    return build_models(spark, source_dir).fct_orders.where(F.col("status") == status)


def anomaly_log_append(spark: SparkSession, source_dir: str,
                       now: dt.datetime = jobs.NIGHTLY_TRANSFORM_TIME) -> DataFrame:
    """Append the fact's row-count check to the log; the whole log read back."""
    wh = jobs.warehouse_from_source(spark, source_dir, "anomaly-append")
    fct = models_from_raw(jobs.read_raw_batch(wh)).fct_orders
    row = checks.row_count_check(fct, "marts.fct_orders", "row_count", 0) \
        .withColumn("detected_at", stamp(now))
    wh.append_log("anomaly_log", row, ["table_name"])
    return wh.read_log("anomaly_log")


def run_log_append(spark: SparkSession, source_dir: str,
                   dag_id: str = jobs.INGEST_DAG_ID, run_id: str = jobs.DEFAULT_RUN_ID,
                   status: str = "success", rows_loaded: int | None = 0,
                   started_at: dt.datetime = jobs.NIGHTLY_LOAD_TIME,
                   finished_at: dt.datetime = jobs.NIGHTLY_LOAD_TIME + dt.timedelta(minutes=5),
                   ) -> DataFrame:
    """Append one ingest run row; the whole run log read back."""
    wh = Warehouse(spark, scratch_folder(spark, "run-append"))
    wh.seed_log("ingest_runs", read_source_table(spark, source_dir, "ingest_runs"))
    jobs.log_run(wh, dag_id, run_id, status, rows_loaded, started_at, finished_at)
    return wh.read_log("ingest_runs")


def validation_history(spark: SparkSession, source_dir: str,
                       run_id: str = jobs.DEFAULT_RUN_ID) -> DataFrame:
    """Store the ingest suite under a run id (twice: the rerun replaces it)."""
    wh = jobs.warehouse_from_source(spark, source_dir, "validation", logs=())
    results = quality.ingest_results(jobs.read_raw_batch(wh).orders)
    wh.store_validation(results, "earlier-run")
    wh.store_validation(results, run_id)
    wh.store_validation(results, run_id)
    return wh.read_validation(run_id)


def mart_row_count_log(spark: SparkSession, source_dir: str,
                       now: dt.datetime = jobs.NIGHTLY_TRANSFORM_TIME) -> DataFrame:
    """Build the marts and log a row-count check for each; the new log rows."""
    wh = jobs.warehouse_from_source(spark, source_dir, "mart-log")
    stored = jobs.build_marts(wh, models_from_raw(jobs.read_raw_batch(wh)))
    return jobs.log_mart_row_counts(wh, stored, now)


def full_refresh(spark: SparkSession, source_dir: str,
                 now: dt.datetime = jobs.NIGHTLY_LOAD_TIME) -> DataFrame:
    """Replace the raw tables with the newest loadable delivery batch."""
    wh = Warehouse(spark, scratch_folder(spark, "full-refresh"))
    lines = read_source_table(spark, source_dir, "csv_lines")
    d = jobs.refresh_raw(wh, lines, now)
    if d is None:
        return spark.createDataFrame([], "table_name string, batch_date date, row_count long")
    frames = dict(zip(RAW_TABLE_NAMES, vars(jobs.read_raw_batch(wh)).values()))
    return _counts(spark, frames, "table_name").select(
        "table_name", F.lit(d).alias("batch_date"), "row_count")


def job_transform(spark: SparkSession, source_dir: str,
                  as_of: dt.date = jobs.DEFAULT_AS_OF,
                  now: dt.datetime = jobs.NIGHTLY_TRANSFORM_TIME) -> DataFrame:
    """The nightly transform over the source folder's raw tables."""
    wh = jobs.warehouse_from_source(spark, source_dir, "transform")
    return jobs.transform(wh, as_of, now)


def job_gated_transform(spark: SparkSession, source_dir: str,
                        as_of: dt.date = jobs.DEFAULT_AS_OF,
                        now: dt.datetime = jobs.NIGHTLY_TRANSFORM_TIME) -> DataFrame:
    """The transform with a quality gate after every table."""
    wh = jobs.warehouse_from_source(spark, source_dir, "gated")
    return jobs.transform(wh, as_of, now, gate=True)


def transform_rerun(spark: SparkSession, source_dir: str,
                    as_of: dt.date = jobs.DEFAULT_AS_OF,
                    now: dt.datetime = jobs.NIGHTLY_TRANSFORM_TIME) -> DataFrame:
    """Run the transform twice on one warehouse; the second run's result."""
    wh = jobs.warehouse_from_source(spark, source_dir, "rerun")
    jobs.transform(wh, as_of, now).collect()
    return jobs.transform(wh, as_of, now)


def _ingest_warehouse(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    wh = Warehouse(spark, scratch_folder(spark, label))
    wh.seed_log("ingest_runs", read_source_table(spark, source_dir, "ingest_runs"))
    return wh


def job_ingest(spark: SparkSession, source_dir: str, run_id: str = jobs.DEFAULT_RUN_ID,
               now: dt.datetime = jobs.NIGHTLY_LOAD_TIME) -> DataFrame:
    """Load every CSV delivery batch in date order; one row per batch."""
    wh = _ingest_warehouse(spark, source_dir, "ingest")
    return jobs.ingest(wh, read_source_table(spark, source_dir, "csv_lines"), run_id, now)


def ingest_retry(spark: SparkSession, source_dir: str, run_id: str = jobs.DEFAULT_RUN_ID,
                 now: dt.datetime = jobs.NIGHTLY_LOAD_TIME) -> DataFrame:
    """Stop the ingest after its first batch, start it again, return the result."""
    wh = _ingest_warehouse(spark, source_dir, "ingest-retry")
    lines = read_source_table(spark, source_dir, "csv_lines")
    jobs.ingest(wh, lines, run_id, now, stop_after=1).collect()
    return jobs.ingest(wh, lines, run_id, now)


def job_merge_ingest(spark: SparkSession, source_dir: str, now: dt.datetime = jobs.NIGHTLY_LOAD_TIME) -> DataFrame:
    """Merge every CSV delivery into the raw tables by id; one row per delivery date and kind."""
    wh = jobs.warehouse_from_source(spark, source_dir, "merge", logs=())
    return jobs.merge_ingest(wh, read_source_table(spark, source_dir, "csv_lines"), now)


def version_cleanup(spark: SparkSession, source_dir: str, keep: int = 2,
                    now: dt.datetime = jobs.NIGHTLY_LOAD_TIME) -> DataFrame:
    """Merge the deliveries, remove all but the newest versions of the raw tables, and count those that stay."""
    wh = jobs.warehouse_from_source(spark, source_dir, "cleanup", logs=())
    jobs.merge_ingest(wh, read_source_table(spark, source_dir, "csv_lines"), now)
    wh.remove_old_versions(RAW_LAYER, RAW_TABLE_NAMES, keep)
    rows = [(name, rec["batch_date"], wh.read_version(rec, name).count())
            for name in RAW_TABLE_NAMES for rec in wh.versions(RAW_LAYER, name)]
    return spark.createDataFrame(rows, "table_name string, batch_date date, row_count long")


def layer_rebuild(spark: SparkSession, source_dir: str, now: dt.datetime = jobs.NIGHTLY_LOAD_TIME) -> DataFrame:
    """Rebuild one layer after the other over a new delivery; the rows of every model after each step.

    Views show the delivery at once, the stored marts only when their own layer is rebuilt.
    """
    wh = jobs.warehouse_from_source(spark, source_dir, "layers", logs=())
    for layer in jobs.LAYERS:
        jobs.rebuild_layer(wh, layer)
    jobs.refresh_raw(wh, read_source_table(spark, source_dir, "csv_lines"), now)
    rows = []
    for layer in jobs.LAYERS:
        jobs.rebuild_layer(wh, layer)
        tables = {label: spark.table(view) for view, label in jobs.VIEW_NAMES.items()}
        tables |= {f"marts.{name}": wh.read(MART_LAYER, name) for name in MART_SCHEMAS}
        rows += [(layer, name, name.startswith(f"{layer}."), df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, rebuilt boolean, row_count long")


def stored_mart_reports(spark: SparkSession, source_dir: str, now: dt.datetime = jobs.NIGHTLY_LOAD_TIME) -> DataFrame:
    """The daily and segment reports from the stored marts, after newer raw data has arrived."""
    wh = jobs.warehouse_from_source(spark, source_dir, "stored-reports", logs=())
    jobs.rebuild_layer(wh, "marts")
    jobs.refresh_raw(wh, read_source_table(spark, source_dir, "csv_lines"), now)
    money = "decimal(30,2)"
    daily = reports.recent_kpis(wh.read(MART_LAYER, "agg_daily_kpis")).select(
        F.lit("daily").alias("report"), F.col("date").cast("string").alias("item"),
        F.col("total_orders").alias("item_count"), F.col("total_revenue").cast(money).alias("amount"))
    segments = reports.segment_summary(wh.read(MART_LAYER, "dim_customers")).select(
        F.lit("segment").alias("report"), F.col("customer_segment").alias("item"),
        F.col("customers").alias("item_count"), F.col("total_ltv").cast(money).alias("amount"))
    return daily.unionByName(segments)


def nightly_run(spark: SparkSession, source_dir: str, run_id: str = jobs.DEFAULT_RUN_ID,
                now: dt.datetime = jobs.NIGHTLY_LOAD_TIME,
                as_of: dt.date = jobs.DEFAULT_AS_OF) -> DataFrame:
    """Ingest the deliveries, then rebuild and check every model."""
    wh = _ingest_warehouse(spark, source_dir, "nightly")
    wh.seed_log("anomaly_log", read_source_table(spark, source_dir, "anomaly_log"))
    return jobs.nightly(wh, read_source_table(spark, source_dir, "csv_lines"), run_id, now, as_of)
