"""Removal of personal data of customers who have long been inactive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans import incremental, jobs
from ordermart.schemas import MART_SCHEMAS, RAW_CUSTOMERS
from ordermart.session import settle
from ordermart.sources.warehouse import MART_LAYER, RAW_LAYER, Warehouse

INACTIVE_DAYS = 180


def without_inactive_names(customers: DataFrame, orders: DataFrame, active_since: dt.date) -> DataFrame:
    """Raw customers with ``anonymized``; inactive ones have no name, and an empty e-mail if they had one.

    A customer is active if any of its rows signed up, or any order with exactly its id was
    placed, on ``active_since`` or later. A row without an id is a customer of its own.
    Rows without an e-mail keep none, as the models leave those out.
    """
    start = F.lit(active_since.isoformat()).cast("timestamp_ntz")
    signed_up = F.coalesce(F.col("signup_date") >= start, F.lit(False))
    active = customers.where(signed_up).select("customer_id").unionAll(orders.where(F.col("order_date") >= start).select("customer_id"))
    active = active.where("customer_id is not null").distinct().withColumn("known", F.lit(True))
    gone = F.col("known").isNull() & ~signed_up
    return customers.join(active, "customer_id", "left").withColumn("anonymized", gone).withColumns({
        "name": F.when(~gone, F.col("name")), "email": F.when(gone & F.col("email").isNotNull(), "").otherwise(F.col("email"))}).select(
        *RAW_CUSTOMERS.fieldNames(), "anonymized")


def forget_inactive(wh: Warehouse, as_of: dt.date, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Remove names and e-mails of inactive customers from the warehouse; all raw customers as they are afterwards.

    The raw table is replaced, the stored marts are updated where they show such a
    customer, and older versions of both are removed with their data. Order figures stay as
    they are. A second run changes nothing. Tables outside the warehouse that were
    attached to it are no longer read, but left to their owner.
    """
    raw = jobs.read_raw_batch(wh)
    result = settle(without_inactive_names(raw.customers, raw.orders, as_of - dt.timedelta(days=inactive_days)), "retained-customers")
    changed = incremental.row_changes(raw.customers, result.select(*RAW_CUSTOMERS.fieldNames()))
    changed = settle(changed.select("customer_id").distinct(), "forgotten-customers")
    if not changed.isEmpty():
        jobs.publish_raw(wh, {"raw_customers": result.drop("anonymized")}, as_of)
        if "fct_orders" in wh.snapshot(MART_LAYER):
            incremental.update_marts(wh, {"customers": changed.where("customer_id is not null")})
            wh.remove_old_versions(MART_LAYER, tuple(MART_SCHEMAS), keep=1)
        wh.remove_old_versions(RAW_LAYER, ("raw_customers",), keep=1)
    return result


def job_data_retention(spark: SparkSession, source_dir: str, as_of: dt.date = jobs.DEFAULT_AS_OF, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Store the marts, then remove the personal data of customers inactive for ``inactive_days``."""
    wh = jobs.warehouse_from_source(spark, source_dir, "retention", logs=())
    incremental.store_marts(wh)
    return forget_inactive(wh, as_of, inactive_days)
