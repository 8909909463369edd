"""Streaming jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import scratch_folder
from ordermart.sources.tables import read_source_table
from ordermart.streaming import daily_kpis

#: Steps in which a stored table is streamed.
LANDINGS = 4


def land_in_load_order(orders: DataFrame, folder: str, landings: int = LANDINGS) -> None:
    """Write stored orders to a landing folder as their nightly loads would have: earlier loads in older files.

    Consecutive load days land together, in steps of about the same number of rows. A
    stream takes files by age, so orders reach it in load order and late ones come late.
    """
    day = F.to_date("loaded_at")
    loads = orders.groupBy(day.alias("day")).count().orderBy("day").collect()  # one row per night
    total, so_far, steps = sum(n for _, n in loads), 0, {}
    for load_day, count in loads:
        steps.setdefault(so_far * landings // total, []).append(load_day)
        so_far += count
    for days in steps.values():
        orders.where(day.between(F.lit(days[0]), F.lit(days[-1]))).write.mode("append").parquet(folder)


def streaming_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the source folder's raw orders, in the order of their loads, into the daily KPI mart.

    Runs the stream until every order is processed, then returns the mart it keeps.
    """
    state_root, landing = scratch_folder(spark, "stream-kpis"), scratch_folder(spark, "landing")
    land_in_load_order(read_source_table(spark, source_dir, "raw_orders"), landing)
    orders = daily_kpis.orders_stream_from_folder(spark, landing, files_per_batch=8)
    query = daily_kpis.start(orders, read_source_table(spark, source_dir, "raw_customers"),
                             read_source_table(spark, source_dir, "raw_products"), state_root)
    query.awaitTermination()
    return daily_kpis.read_mart(spark, state_root)
