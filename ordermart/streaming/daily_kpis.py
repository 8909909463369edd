"""The daily KPI mart kept current from a stream of raw orders.

Raw orders arrive in load order, up to 40 days after their order day; the
customer and product tables are static. Each micro-batch is staged and
enriched exactly like the batch models (stream-static left joins), then
folded into two state tables under ``state_root``:

* ``partials``: additive per-day sums of the batch (orders, revenue,
  amounts, items, status counts) plus the number of customers seen on that
  day for the first time;
* ``pairs``: the distinct (day, customer) pairs seen so far, used to count
  each customer once per day however late its orders arrive.

Both are partitioned by order day and micro-batch id and written with
dynamic partition overwrite, so a micro-batch that Spark replays after a
failure replaces its own output instead of counting twice; the stream's
checkpoint makes a restart resume from the last processed position. A
batch reads only the pair partitions of the days it touches.

The mart itself is the sum of the partials per day (one small row per
day) finished with the same rolling window as the batch mart, so after the
whole stream it equals the batch mart over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart import schemas
from ordermart.operators import enrich, marts, staging

PARTIAL_SUMS = ["total_orders", "total_revenue", "amount_sum", "total_items_sold",
                "cancelled_orders", "refunded_orders", "pending_orders", "unique_customers"]


def fact_stream(orders_stream: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched order rows of a raw-order stream (stream-static joins)."""
    return marts.order_facts(enrich.enrich_orders(
        staging.stage_orders(orders_stream), staging.stage_customers(customers),
        staging.stage_products(products)))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


PAIRS_SCHEMA = "customer_id string, date date, batch_id long"


def merge_batch(fct_batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Fold one micro-batch of fact rows into the state tables (idempotent)."""
    fct_batch = fct_batch.persist()  # else each step below would join the batch again
    try:
        _merge_batch(fct_batch, batch_id, state_root)
    finally:
        fct_batch.unpersist()


def _merge_batch(fct_batch: DataFrame, batch_id: int, state_root: str) -> None:
    spark = fct_batch.sparkSession
    partials = marts.daily_partials(fct_batch)
    days = [r["date"] for r in partials.select("date").collect()]
    if not days:
        return
    pairs = (fct_batch.where(F.col("customer_id").isNotNull())
             .select(F.col("order_date_day").alias("date"), "customer_id").distinct())
    dated = [d for d in days if d is not None]
    day_filter = F.col("date").isin(dated) if dated else F.lit(False)
    if None in days:
        day_filter = day_filter | F.col("date").isNull()
    seen = (_read_or_empty(spark, f"{state_root}/pairs", PAIRS_SCHEMA)
            .where(day_filter & (F.col("batch_id") < batch_id)))
    match = (pairs["date"].eqNullSafe(seen["date"])) & (pairs["customer_id"] == seen["customer_id"])
    new_pairs = pairs.join(seen, match, "left_anti")
    new_counts = new_pairs.groupBy("date").agg(F.count(F.lit(1)).alias("unique_customers"))
    (new_pairs.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "batch_id").parquet(f"{state_root}/pairs"))
    out = (partials.join(new_counts, partials["date"].eqNullSafe(new_counts["date"]), "left")
           .select(partials["*"], F.coalesce(new_counts["unique_customers"], F.lit(0))
                   .cast("long").alias("unique_customers"))
           .withColumn("batch_id", F.lit(batch_id).cast("long")))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "batch_id").parquet(f"{state_root}/partials"))


def start(orders_stream: DataFrame, customers: DataFrame, products: DataFrame,
          state_root: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the mart under ``state_root`` current."""
    writer = (fact_stream(orders_stream, customers, products).writeStream
              .foreachBatch(lambda df, bid: merge_batch(df, bid, state_root))
              .option("checkpointLocation", f"{state_root}/_checkpoint"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_mart(spark: SparkSession, state_root: str) -> DataFrame:
    """The daily KPI mart as of the last processed micro-batch, newest first."""
    schema = ("total_orders long, total_revenue decimal(20,2), amount_sum decimal(20,2), "
              "total_items_sold long, cancelled_orders long, refunded_orders long, "
              "pending_orders long, unique_customers long, date date, batch_id long")
    p = _read_or_empty(spark, f"{state_root}/partials", schema)
    daily = p.groupBy("date").agg(
        *[F.sum(c).alias(c) for c in PARTIAL_SUMS])
    daily = daily.select(
        "date", F.col("total_orders").cast("long").alias("total_orders"),
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.col("amount_sum").cast("decimal(20,2)").alias("amount_sum"),
        *[F.col(c).cast("long").alias(c) for c in
          ("total_items_sold", "cancelled_orders", "refunded_orders", "pending_orders",
           "unique_customers")])
    kpis = marts.with_rolling(marts.finish_daily_totals(daily))
    return marts.newest_first(kpis).select(*schemas.AGG_DAILY_KPIS.fieldNames())


def orders_stream_from_folder(spark: SparkSession, folder: str, files_per_batch: int = 1,
                              file_glob: str | None = None) -> DataFrame:
    """Raw orders arriving as Parquet files in a landing folder.

    ``file_glob`` limits the stream to matching file names when the folder
    also holds other tables.
    """
    reader = spark.readStream.schema(schemas.RAW_ORDERS).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
