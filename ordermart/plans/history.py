"""The history of customers and products: what each version said and when it was valid.

A delivery replaces a customer or product by id, so only delivered ids can begin or end
a version. The history is kept in blocks of ids. An extension, by one delivery or many, writes only blocks in which a
version begins or ends, and changes nothing in earlier versions but their end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators import staging
from ordermart.plans import jobs
from ordermart.session import settle
from ordermart.sources.tables import read_source_table
from ordermart.sources.warehouse import Warehouse, new_version, parts_of

HISTORY_LAYER, HISTORY_TABLE = "history", "dimensions"
STAGES = {"customers": staging.stage_customers, "products": staging.stage_products}
#: What a version says.
FIELDS = {"name": "string", "email": "string", "country": "string", "signup_date": "timestamp_ntz", "category": "string", "unit_price": "decimal(10,2)"}
HISTORY_SCHEMA = "kind string, id string, valid_from date, valid_to date, " + ", ".join(f"{n} {t}" for n, t in FIELDS.items())
VERSION = ["kind", "id", "valid_from", "valid_to", *FIELDS]


def current_states(rows: Mapping[str, DataFrame], *by: str) -> DataFrame:
    """``(kind, id, ...)``: what the raw rows of each kind say about every id that staging keeps.

    Of several rows of an id the latest load counts, then the greatest values. Rows that
    differ in the ``by`` columns are told apart.
    """
    found = None
    for kind, raw in rows.items():
        staged = STAGES[kind](raw, *by).withColumnsRenamed({"customer_name": "name", "product_name": "name"})
        values = [(F.col(n) if n in staged.columns else F.lit(None)).cast(t).alias(n) for n, t in FIELDS.items()]
        state = staged.groupBy(F.col(f"{kind[:-1]}_id").alias("id"), *by).agg(F.max(F.struct("loaded_at", *values)).alias("row"))
        state = state.select(F.lit(kind).alias("kind"), "id", *by, *(f"row.{n}" for n in FIELDS))
        found = state if found is None else found.unionAll(state)
    return found


def _publish(wh: Warehouse, rows: DataFrame, touched: set[str] | None = None, held: Mapping[str, str] | None = None) -> None:
    version = new_version()
    parts = wh.write_parts(HISTORY_LAYER, HISTORY_TABLE, version, rows.withColumn("part", jobs.id_part("id")), touched, held, ("kind", "id"))
    wh.publish(HISTORY_LAYER, {}, parts={HISTORY_TABLE: parts}, version=version)


def read_history(wh: Warehouse, only: set[str] | None = None) -> DataFrame:
    return wh.read_version(wh.snapshot(HISTORY_LAYER)[HISTORY_TABLE], HISTORY_TABLE, T.StructType.fromDDL(HISTORY_SCHEMA), only)


def start_history(wh: Warehouse) -> None:
    """Begin the history with the current raw tables; nobody knows since when those versions were valid."""
    raw, unknown = jobs.read_raw_batch(wh), F.lit(None).cast("date")
    states = current_states({"customers": raw.customers, "products": raw.products})
    _publish(wh, states.withColumns({"valid_from": unknown, "valid_to": unknown}).select(*VERSION))


def extend_history(wh: Warehouse, batch_date: dt.date, delivered: Mapping[str, DataFrame]) -> None:
    """Extend the history with one delivery; see ``extend_history_together``."""
    extend_history_together(wh, {kind: rows.withColumn("batch_date", F.lit(batch_date)) for kind, rows in delivered.items()})


def extend_history_together(wh: Warehouse, delivered: Mapping[str, DataFrame]) -> None:
    """End the versions that deliveries contradict and begin those that they bring.

    The delivered rows have a ``batch_date`` and replace each other in that order. A row that
    says the same as the version before it, or the same after staging, changes nothing. One
    that staging drops ends the version. Repeating a delivery changes nothing either.
    """
    delivered = {kind: rows for kind, rows in delivered.items() if kind in STAGES}
    if not delivered:
        return
    key, says = ["kind", "id", "batch_date"], F.struct(*FIELDS)
    ids = reduce(DataFrame.unionAll, (rows.select(F.lit(kind).alias("kind"), F.col(f"{kind[:-1]}_id").alias("id"), "batch_date") for kind, rows in delivered.items()))
    new = ids.join(current_states(delivered, "batch_date").select(*key, says.alias("says")), key, "left")
    open_versions = read_history(wh).where("valid_to is null").join(ids, ["kind", "id"], "left_semi").select(
        "kind", "id", F.lit(None).cast("date").alias("batch_date"), says.alias("says"))
    order = Window.partitionBy("kind", "id").orderBy(F.asc_nulls_first("batch_date"))
    states = new.unionAll(open_versions).withColumn("before", F.lag("says").over(order))
    changed = states.where(F.col("batch_date").isNotNull() & ~F.col("says").eqNullSafe(F.col("before")))
    changed = settle(changed.withColumns({"valid_to": F.lead("batch_date").over(order), "first": F.row_number().over(order) == 1}), "changed-versions")
    touched = {r[0] for r in changed.select(jobs.id_part("id")).distinct().collect()}
    if not touched:
        return
    ended = changed.where("first").select("kind", "id", F.col("batch_date").alias("ended"))
    kept = read_history(wh, touched).join(ended, ["kind", "id"], "left").withColumn("valid_to", F.coalesce("valid_to", "ended")).select(*VERSION)
    begun = changed.where("says is not null").select("kind", "id", F.col("batch_date").alias("valid_from"), "valid_to", "says.*")
    _publish(wh, kept.unionAll(begun), touched, parts_of(wh.snapshot(HISTORY_LAYER)[HISTORY_TABLE], HISTORY_TABLE))


def job_dimension_history(spark: SparkSession, source_dir: str, now: dt.datetime = jobs.NIGHTLY_LOAD_TIME) -> DataFrame:
    """Merge the deliveries of customers and products and keep the history of both."""
    wh = jobs.warehouse_from_source(spark, source_dir, "history", logs=())
    start_history(wh)
    lines = read_source_table(spark, source_dir, "delivery_lines").where("file_name not like 'orders/%'")
    extend_history_together(wh, jobs.merge_together(wh, lines, now).rows)
    return read_history(wh)
