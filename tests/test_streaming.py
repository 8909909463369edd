"""The streaming KPI mart equals the batch mart, late rows and restarts included."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, spark_rows
from ordermart import schemas
from ordermart.plans import models, streams
from ordermart.sources.tables import read_source_table
from ordermart.streaming import daily_kpis


def test_stream_in_load_order_with_restart(spark, tmp_root):
    src = data_dir("sf0.001")
    orders = read_source_table(spark, src, "raw_orders")
    landing = os.path.join(tmp_root, "landing")
    # Deliver the orders in four loads ordered by load time; later loads
    # carry rows for days already seen.
    ranked = orders.withColumn("_q", F.ntile(4).over(Window.orderBy("loaded_at", "order_id")))
    for q in range(1, 5):
        ranked.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(f"{landing}/load={q}")
    state = os.path.join(tmp_root, "state")
    customers = read_source_table(spark, src, "raw_customers")
    products = read_source_table(spark, src, "raw_products")

    def run(glob):
        stream = (spark.readStream.schema(schemas.RAW_ORDERS).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
                  .parquet(landing))
        daily_kpis.start(stream, customers, products, state).awaitTermination()

    run("*.parquet")
    # A restart with nothing new must not count anything twice.
    run("*.parquet")
    got = spark_rows(daily_kpis.read_mart(spark, state))
    assert_same_rows(got, spark_rows(models.agg_daily_kpis(spark, src)))


@pytest.mark.parametrize("parts", [None, 3])
def test_stream_reads_tables_stored_as_a_file_or_a_folder(spark, tmp_root, parts):
    source = data_dir("sf0.001")
    if parts:
        for name in ("raw_orders", "raw_customers", "raw_products"):
            spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{tmp_root}/{name}.parquet")
    streamed = streams.streaming_daily_kpis(spark, tmp_root if parts else source)
    assert_same_rows(spark_rows(streamed), spark_rows(models.agg_daily_kpis(spark, source)))


def test_orders_land_in_load_order(spark, tmp_root):
    orders = read_source_table(spark, data_dir("sf0.001"), "raw_orders").repartition(3)
    streams.land_in_load_order(orders, f"{tmp_root}/landing")
    files = sorted(glob.glob(f"{tmp_root}/landing/*.parquet"), key=os.path.getmtime)
    nights = [[r[0] for r in spark.read.parquet(f).select(F.to_date("loaded_at")).distinct().collect()] for f in files]
    spans = [(min(n), max(n)) for n in nights if n]
    assert len({last for _, last in spans}) == streams.LANDINGS
    # Files of one step cover the same nights; those of the next only later ones.
    assert all(a[1] < b[0] or abs(i - j) < 3 for i, a in enumerate(spans) for j, b in enumerate(spans) if i < j)
    assert_same_rows(spark_rows(spark.read.schema(schemas.RAW_ORDERS).parquet(f"{tmp_root}/landing")), spark_rows(orders))
