"""Data-quality checks.

Two families count failures differently and both are kept:

* **Model checks** return the offending rows or values; a check passes when
  it returns nothing. They are lazy DataFrames, so a caller can count them,
  store them or show a sample.
* **Expectations** return one row of metrics and a success flag. They are
  built on the suite runner in :mod:`ordermart.operators.suites`, which
  batches all checks of a table into one scan.

Ranges are inclusive, NULL passes ranges and value lists, and comparisons
are exact (case- and space-sensitive).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order statuses the models accept.
ORDER_STATUSES = ("completed", "pending", "cancelled", "refunded")
# Customer value segments of the dimension.
CUSTOMER_SEGMENTS = ("high", "medium", "low")


def _lit(v):
    if isinstance(v, float):
        v = Decimal(str(v))
    return F.lit(v)


def out_of_range(column: str, lo, hi) -> F.Column:
    """True where a non-NULL value lies below ``lo`` or above ``hi``."""
    c = F.col(column)
    return c.isNotNull() & ((c < _lit(lo)) | (c > _lit(hi)))


def outside_values(column: str, values: Sequence) -> F.Column:
    """True where a non-NULL value is not exactly one of ``values``."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(values))


# ------------------------------------------------------------ model checks
def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL (empty strings are values, not NULL)."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by two or more rows, with its row count.

    A hash aggregation with a map-side partial count, so a very frequent
    value is combined inside each task before the shuffle.
    """
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each distinct non-NULL value outside ``values``, with its row count."""
    return (df.where(outside_values(column, values))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def in_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive range."""
    return df.where(out_of_range(column, lo, hi))


def zero_revenue_condition(as_of: dt.date, days: int = 7) -> F.Column:
    return ((F.col("date") >= F.date_sub(F.lit(as_of), days))
            & (F.col("total_revenue") == 0))


def zero_revenue_days(kpis: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """KPI days on or after ``as_of - days`` whose revenue is exactly zero.

    Later dates qualify too; the NULL-date row and calendar days without
    orders (which have no KPI row) never do.
    """
    return kpis.where(zero_revenue_condition(as_of, days)).select("date", "total_revenue")


def row_count_check(df: DataFrame, table_name: str, check_name: str = "row_count",
                    threshold=0) -> DataFrame:
    """One log row: 'pass' only when the row count is strictly above ``threshold``."""
    thr = F.lit(Decimal(str(threshold))).cast("decimal(38,6)")
    n = F.count(F.lit(1)).cast("decimal(38,6)")
    return df.agg(
        F.lit(check_name).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        n.alias("metric_value"),
        thr.alias("threshold"),
        F.when(n > thr, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )
