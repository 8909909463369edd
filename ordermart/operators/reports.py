"""Dashboard reports: bounded reads of the marts and the monitoring logs.

Every report is a top-k or a global aggregate, so what reaches the caller is
bounded no matter how large the tables grow. ``orderBy(...).limit(n)`` plans
as a per-partition top-k followed by a merge of at most n rows per
partition, never a full sort. Sorts state their NULL order explicitly: a
NULL date or timestamp is treated as the newest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.labels import count_label, euro_label, percent_label
from ordermart.functions.numeric import count_where

RECENT_KPI_ROWS = 90
TREND_ORDER_ROWS = 30
RECENT_LOG_ROWS = 100
RECENT_RUN_ROWS = 20


def recent_kpis(kpis: DataFrame, n: int = RECENT_KPI_ROWS) -> DataFrame:
    """The newest ``n`` KPI rows (rows, not days), rolling means unchanged."""
    return kpis.orderBy(F.col("date").desc_nulls_first()).limit(n)


def oldest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("date").asc_nulls_last())


def revenue_trend(kpis: DataFrame, n: int = RECENT_KPI_ROWS) -> DataFrame:
    """Daily revenue and its rolling mean for the newest rows, oldest first."""
    return oldest_first(recent_kpis(kpis, n).select("date", "total_revenue", "revenue_7d_avg"))


def orders_trend(kpis: DataFrame, n: int = TREND_ORDER_ROWS) -> DataFrame:
    """Daily orders and cancellation rate for the newest rows, oldest first."""
    return oldest_first(recent_kpis(kpis, n).select("date", "total_orders", "cancellation_rate_pct"))


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Headline numbers of the newest KPI row with display labels.

    Always one row: with no KPI rows every number is 0.
    """
    newest = recent_kpis(kpis, 1)
    card = newest.agg(
        F.coalesce(F.max("total_revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.max("total_orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.max("unique_customers"), F.lit(0)).cast("long").alias("unique_customers"),
        F.coalesce(F.max("avg_order_value"), F.lit(0)).cast("decimal(24,6)").alias("avg_order_value"),
        F.coalesce(F.max("cancellation_rate_pct"), F.lit(0)).cast("decimal(5,2)").alias("cancellation_rate_pct"),
    )
    return card.select(
        "*",
        euro_label(F.col("revenue"), 0).alias("revenue_label"),
        count_label(F.col("orders")).alias("orders_label"),
        count_label(F.col("unique_customers")).alias("customers_label"),
        euro_label(F.col("avg_order_value"), 2).alias("aov_label"),
        percent_label(F.col("cancellation_rate_pct"), 1).alias("cancel_label"),
    )


def segment_summary(dim: DataFrame) -> DataFrame:
    """Customers and total lifetime value per segment present."""
    return dim.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("lifetime_value").cast("decimal(30,2)").alias("total_ltv"),
    )


def recent_anomalies(log: DataFrame, n: int = RECENT_LOG_ROWS) -> DataFrame:
    """The newest ``n`` anomaly-log rows, passes included."""
    return log.orderBy(F.col("detected_at").desc_nulls_first(), F.col("id").desc()).limit(n)


def check_tally(log: DataFrame, n: int = RECENT_LOG_ROWS) -> DataFrame:
    """Passed and failed checks among the newest ``n`` log rows only.

    Status must be exactly 'pass' or 'fail'; other spellings count in
    neither.
    """
    recent = recent_anomalies(log, n)
    return recent.agg(
        count_where(F.col("status") == "pass").cast("long").alias("passed"),
        count_where(F.col("status") == "fail").cast("long").alias("failed"),
    )


def recent_runs(runs: DataFrame, n: int = RECENT_RUN_ROWS) -> DataFrame:
    """The newest ``n`` ingest runs by finish time."""
    return runs.orderBy(F.col("finished_at").desc_nulls_first(), F.col("id").desc()).limit(n)
