"""Shared fixtures: one local Spark session and DuckDB comparisons.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from ordermart.session import RECOMMENDED_SQL_CONF

RAW_TABLES = ["raw_orders", "raw_customers", "raw_products", "csv_lines",
              "anomaly_log", "ingest_runs"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ordermart-test-")
    builder = (SparkSession.builder.master("local[8]").appName("ordermart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", ckpt)
               .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_SQL_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="ordermart-run-")


def normalise(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def duck_rows(source_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(normalise(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered: bool = False):
    if ordered:
        assert actual == expected
    else:
        ca, ce = Counter(actual), Counter(expected)
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        assert ca == ce, f"missing={missing} extra={extra}"
