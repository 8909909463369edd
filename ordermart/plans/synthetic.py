"""Load-test data jobs: generated tables sized and dated like a source folder.

Each reads the source folder's raw tables only for their row counts and
latest load time; no value is copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources import generate
from ordermart.sources.tables import read_source_table


def _size_and_day(spark: SparkSession, source_dir: str, name: str) -> tuple[int, dt.datetime | None]:
    r = read_source_table(spark, source_dir, name).agg(
        F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("t")).collect()[0]
    day = None
    if r["t"] is not None:
        day = dt.datetime.combine(r["t"].date(), dt.time())
    return int(r["n"]), day


def generate_customers(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """As many customers as raw_customers, dated from its latest load day."""
    n, as_of = _size_and_day(spark, source_dir, "raw_customers")
    return generate.generate_customers(spark, as_of, n, seed)


def generate_products(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """As many products as raw_products."""
    n, _ = _size_and_day(spark, source_dir, "raw_products")
    return generate.generate_products(spark, n, seed)


def _orders(spark, source_dir, seed):
    n, as_of = _size_and_day(spark, source_dir, "raw_orders")
    customers, _ = _size_and_day(spark, source_dir, "raw_customers")
    products, _ = _size_and_day(spark, source_dir, "raw_products")
    return generate.generate_orders(spark, as_of, n, customers, products, seed), n


def generate_orders(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """As many orders as raw_orders over as many customers and products."""
    return _orders(spark, source_dir, seed)[0]


def inject_defects(spark: SparkSession, source_dir: str, null_amount: str = "0.02",
                   bad_status: str = "0.01", seed: int = 42) -> DataFrame:
    """Generated orders with exact numbers of NULL amounts and UNKNOWN statuses."""
    orders, n = _orders(spark, source_dir, seed)
    return generate.inject_defects(orders, n, null_amount, bad_status, seed)
