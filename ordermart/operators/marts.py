"""The three marts: order fact, customer dimension and daily KPIs.

Scale notes:

* ``customer_order_stats`` and ``daily_totals`` are hash aggregations with a
  map-side partial step, so a hot customer or a busy day is combined inside
  each task before the shuffle; the shuffle carries one partial row per key
  per task, never a whole group.
* The distinct-customer count of a day is the only distinct aggregate in its
  ``agg``, so Spark plans it as a two-level aggregation on (day, customer)
  then day, with no row expansion.
* The rolling means run over the *daily* table, one row per calendar day (a
  few thousand rows for a decade), so their single, unpartitioned window is
  bounded by the calendar, not by the order volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numeric import count_where, exact_mean, percent_rounded
from ordermart.operators.enrich import ORDERS_ENRICHED_SQL
from ordermart.operators.staging import STG_CUSTOMERS_SQL
from ordermart.schemas import FCT_ORDERS_COLUMNS

# Lifetime-value bounds of the customer segments.
SEGMENT_HIGH = 1000
SEGMENT_MEDIUM = 300
# Rows (not calendar days) in the rolling KPI window.
ROLLING_ROWS = 7


def order_facts(enriched: DataFrame) -> DataFrame:
    """The order fact: every enriched row, columns in mart order, no filter."""
    return enriched.select(*FCT_ORDERS_COLUMNS)


def customer_order_stats(fct: DataFrame) -> DataFrame:
    """Per-customer order statistics; NULL customer_id forms its own group."""
    status = F.col("status")
    return finish_customer_stats(
        fct.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("revenue").alias("_ltv"),
            F.sum("amount").alias("_amount_sum"),
            F.min("order_date_day").alias("first_order_date"),
            F.max("order_date_day").alias("last_order_date"),
            count_where(status == "cancelled").alias("cancelled_orders"),
            count_where(status == "refunded").alias("refunded_orders"),
        )
    )


def finish_customer_stats(sums: DataFrame, *keep: str) -> DataFrame:
    """Turn sums per customer (``_ltv`` and ``_amount_sum`` of money) into statistics."""
    return sums.select(
        "customer_id",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.coalesce(F.col("_ltv"), F.lit(0)).cast("decimal(20,2)").alias("lifetime_value"),
        exact_mean(F.coalesce(F.col("_amount_sum"), F.lit(0).cast("decimal(20,2)")),
                   F.col("total_orders")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.col("cancelled_orders").cast("long"),
        F.col("refunded_orders").cast("long"),
        *keep,
    )


def customer_segment(ltv) -> F.Column:
    """'high' from 1000, 'medium' from 300, otherwise 'low'."""
    return (F.when(ltv >= SEGMENT_HIGH, F.lit("high"))
            .when(ltv >= SEGMENT_MEDIUM, F.lit("medium"))
            .otherwise(F.lit("low")))


def customer_dimension(stg_customers: DataFrame, stats: DataFrame) -> DataFrame:
    """Staged customers with their statistics and value segment.

    The statistics are aggregated *before* the join, so the join sees at
    most one stats row per customer id and the dimension keeps one row per
    staged customer row. Customers without orders get zeros; statistics of
    ids missing from staging (and of NULL) are dropped by the left join.
    """
    c = stg_customers.select("customer_id", "customer_name", "email", "country", "signup_date")
    return finish_customer_dimension(c.join(stats, on="customer_id", how="left"))


def finish_customer_dimension(joined: DataFrame, *keep: str) -> DataFrame:
    """Staged customers joined to their statistics, if any, in mart form."""
    ltv = F.coalesce(F.col("lifetime_value"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    return joined.select(
        "customer_id", "customer_name", "email", "country", "signup_date",
        F.coalesce(F.col("total_orders"), F.lit(0).cast("long")).alias("total_orders"),
        ltv.alias("lifetime_value"),
        F.coalesce(F.col("avg_order_value"), F.lit(0).cast("decimal(24,6)"))
        .cast("decimal(24,6)").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("cancelled_orders"), F.lit(0).cast("long")).alias("cancelled_orders"),
        F.coalesce(F.col("refunded_orders"), F.lit(0).cast("long")).alias("refunded_orders"),
        customer_segment(ltv).alias("customer_segment"),
        *keep,
    )


def daily_partials(fct: DataFrame) -> DataFrame:
    """Additive per-day sums: the part of the daily totals that can be merged.

    Shared by the batch mart and the streaming mart, which adds up partials
    of many micro-batches.
    """
    status = F.col("status")
    return fct.groupBy(F.col("order_date_day").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("amount").cast("decimal(20,2)").alias("amount_sum"),
        F.sum("quantity").cast("long").alias("total_items_sold"),
        count_where(status == "cancelled").cast("long").alias("cancelled_orders"),
        count_where(status == "refunded").cast("long").alias("refunded_orders"),
        count_where(status == "pending").cast("long").alias("pending_orders"),
    )


def finish_daily_totals(partials: DataFrame, *keep: str) -> DataFrame:
    """Turn merged per-day sums (plus ``unique_customers``) into daily totals."""
    return partials.select(
        "date",
        "total_orders",
        F.col("unique_customers").cast("long").alias("unique_customers"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_revenue"),
        exact_mean(F.coalesce("amount_sum", F.lit(0).cast("decimal(20,2)")),
                   F.col("total_orders")).alias("avg_order_value"),
        "total_items_sold",
        "cancelled_orders",
        "refunded_orders",
        "pending_orders",
        percent_rounded(F.col("cancelled_orders"), F.col("total_orders")).alias("cancellation_rate_pct"),
        *keep,
    )


def daily_totals(fct: DataFrame) -> DataFrame:
    """One row per order day (the NULL day too) with counts, money and rates.

    Only revenue is limited to completed orders; the mean order value, items
    and counts include every status.
    """
    status = F.col("status")
    agg = fct.groupBy(F.col("order_date_day").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("amount").alias("amount_sum"),
        F.sum("quantity").cast("long").alias("total_items_sold"),
        count_where(status == "cancelled").cast("long").alias("cancelled_orders"),
        count_where(status == "refunded").cast("long").alias("refunded_orders"),
        count_where(status == "pending").cast("long").alias("pending_orders"),
    )
    return finish_daily_totals(agg)


def with_rolling(daily: DataFrame, rows: int = ROLLING_ROWS, by: Sequence[str] = ()) -> DataFrame:
    """Add 7-row rolling means of revenue and orders (rows, not days).

    Ordered by date ascending with the NULL date last, so the NULL-date row
    averages with the latest days. Means are exact decimal quotients. Rows that share
    the ``by`` columns are a daily table of their own.
    """
    w = Window.partitionBy(*by).orderBy(F.col("date").asc_nulls_last()).rowsBetween(-(rows - 1), 0)
    n = F.count(F.lit(1)).over(w)
    rev_sum = F.sum("total_revenue").over(w)
    ord_sum = F.sum(F.col("total_orders").cast("decimal(20,0)")).over(w)
    return daily.select(
        "*",
        exact_mean(rev_sum, n).alias("revenue_7d_avg"),
        exact_mean(ord_sum, n).alias("orders_7d_avg"),
    )


def newest_first(kpis: DataFrame) -> DataFrame:
    """The mart's read order: date descending, NULL date first."""
    return kpis.orderBy(F.col("date").desc_nulls_first())


def daily_kpis(fct: DataFrame) -> DataFrame:
    """The daily KPI mart, newest first."""
    return newest_first(with_rolling(daily_totals(fct)))


# ------------------------------------------------------- reference SQL (DuckDB)
# Exact rounding in SQL: a decimal mean s/n to 6 places is
# sign(s) * floor((2*|s|*10^6 + n) / (2n)) millionths, and a percentage to
# 2 places is floor((20000*c + n) / (2n)) hundredths.
FCT_ORDERS_SQL = f"""
select {", ".join(FCT_ORDERS_COLUMNS)} from ({ORDERS_ENRICHED_SQL}) e
"""


def _sql_mean(s: str, n: str) -> str:
    return (f"cast(cast(sign({s}) * ((abs(cast({s} * 1000000 as hugeint)) * 2 + {n}) "
            f"// (2 * {n})) as decimal(38,0)) * 0.000001 as decimal(24,6))")


CUSTOMER_ORDER_STATS_SQL = f"""
with fct as ({FCT_ORDERS_SQL}),
g as (
  select customer_id, count(*) as n, sum(revenue) as ltv, sum(amount) as s,
         min(order_date_day) as first_order_date,
         max(order_date_day) as last_order_date,
         count(*) filter (where status = 'cancelled') as cancelled_orders,
         count(*) filter (where status = 'refunded') as refunded_orders
  from fct group by customer_id
)
select customer_id, cast(n as bigint) as total_orders,
       cast(coalesce(ltv, 0) as decimal(20,2)) as lifetime_value,
       {_sql_mean("coalesce(s, 0)", "n")} as avg_order_value,
       first_order_date, last_order_date,
       cast(cancelled_orders as bigint) as cancelled_orders,
       cast(refunded_orders as bigint) as refunded_orders
from g
"""

DIM_CUSTOMERS_SQL = f"""
with stats as ({CUSTOMER_ORDER_STATS_SQL}),
c as ({STG_CUSTOMERS_SQL})
select c.customer_id, c.customer_name, c.email, c.country, c.signup_date,
       cast(coalesce(s.total_orders, 0) as bigint) as total_orders,
       cast(coalesce(s.lifetime_value, 0) as decimal(20,2)) as lifetime_value,
       cast(coalesce(s.avg_order_value, 0) as decimal(24,6)) as avg_order_value,
       s.first_order_date, s.last_order_date,
       cast(coalesce(s.cancelled_orders, 0) as bigint) as cancelled_orders,
       cast(coalesce(s.refunded_orders, 0) as bigint) as refunded_orders,
       case when coalesce(s.lifetime_value, 0) >= 1000 then 'high'
            when coalesce(s.lifetime_value, 0) >= 300 then 'medium'
            else 'low' end as customer_segment
from c left join stats s on c.customer_id = s.customer_id
"""

DAILY_TOTALS_SQL = f"""
with fct as ({FCT_ORDERS_SQL}),
g as (
  select order_date_day as date, count(*) as n,
         count(distinct customer_id) as uc, sum(revenue) as rev,
         sum(amount) as s, sum(quantity) as items,
         count(*) filter (where status = 'cancelled') as c,
         count(*) filter (where status = 'refunded') as r,
         count(*) filter (where status = 'pending') as p
  from fct group by order_date_day
)
select date, cast(n as bigint) as total_orders, cast(uc as bigint) as unique_customers,
       cast(coalesce(rev, 0) as decimal(20,2)) as total_revenue,
       {_sql_mean("coalesce(s, 0)", "n")} as avg_order_value,
       cast(items as bigint) as total_items_sold,
       cast(c as bigint) as cancelled_orders, cast(r as bigint) as refunded_orders,
       cast(p as bigint) as pending_orders,
       cast(((20000 * c + n) // (2 * n)) * 0.01 as decimal(5,2)) as cancellation_rate_pct
from g
"""

AGG_DAILY_KPIS_SQL = f"""
with d as ({DAILY_TOTALS_SQL}),
w as (
  select *,
    sum(total_revenue) over win as rs,
    sum(total_orders) over win as os,
    count(*) over win as wn
  from d
  window win as (order by date asc nulls last rows between 6 preceding and current row)
)
select date, total_orders, unique_customers, total_revenue, avg_order_value,
       total_items_sold, cancelled_orders, refunded_orders, pending_orders,
       cancellation_rate_pct,
       {_sql_mean("rs", "wn")} as revenue_7d_avg,
       {_sql_mean("cast(os as decimal(38,0))", "wn")} as orders_7d_avg
from w
order by date desc nulls first
"""
