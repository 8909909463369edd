"""Scans of the raw and monitoring tables with their declared schemas.

A *source folder* holds one Parquet table per name (``raw_orders.parquet``,
``raw_customers.parquet`` ...), as the nightly loads or an export deliver
them. Reads are lazy: Catalyst pushes filters and column pruning into the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas

TABLE_SCHEMAS = {
    "raw_orders": schemas.RAW_ORDERS,
    "raw_customers": schemas.RAW_CUSTOMERS,
    "raw_products": schemas.RAW_PRODUCTS,
    "csv_lines": schemas.CSV_LINES,
    "delivery_lines": schemas.CSV_LINES,
    "anomaly_log": schemas.ANOMALY_LOG,
    "ingest_runs": schemas.INGEST_RUNS,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a source folder with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_present_columns(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table without the declared columns that its files lack.

    A declared schema alone would show a missing column as NULLs.
    """
    stored = spark.read.parquet(table_path(source_dir, name)).columns
    table = read_source_table(spark, source_dir, name)
    return table.select(*[c for c in table.columns if c in stored])


@dataclass(frozen=True)
class RawTables:
    """The three raw inputs of the models."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def read_raw(spark: SparkSession, source_dir: str) -> RawTables:
    """Raw orders, customers and products of a source folder."""
    return RawTables(
        orders=read_source_table(spark, source_dir, "raw_orders"),
        customers=read_source_table(spark, source_dir, "raw_customers"),
        products=read_source_table(spark, source_dir, "raw_products"),
    )
