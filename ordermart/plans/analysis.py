"""Reports on late loads, repeated orders, category sales and drifting KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators import marts, staging
from ordermart.plans.models import build_models
from ordermart.sources.tables import read_source_table

LATE_DAYS = 2
KPI_DRIFT = "0.5"


def _staged_with_load_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders; their load time is that of the raw row."""
    return staging.stage_orders(read_source_table(spark, source_dir, "raw_orders"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day, the rows loaded two or more days after their order day and their completed revenue.

    Shows how much revenue still moves into days that were already reported.
    """
    staged = _staged_with_load_time(spark, source_dir).withColumn("load_day", F.to_date("loaded_at"))
    late = F.coalesce(F.datediff("load_day", "order_date_day") >= LATE_DAYS, F.lit(False))
    revenue = F.sum(F.when(late & (F.col("status") == "completed"), F.col("amount")))
    return staged.groupBy("load_day").agg(
        F.count_if(late).alias("late_orders"), F.coalesce(revenue, F.lit(0)).cast("decimal(20,2)").alias("late_revenue"))


def duplicate_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versions of every order id that occurs more than once, and whether its status changed.

    Versions are numbered by load time. The first and the latest load are compared
    by their sets of statuses, so an exact reload changes nothing.
    """
    order = Window.partitionBy("order_id")
    versions = _staged_with_load_time(spark, source_dir).groupBy("order_id", "loaded_at", "status").agg(F.count(F.lit(1)).alias("copies"))
    versions = versions.select(
        "*", F.dense_rank().over(order.orderBy("loaded_at")).cast("bigint").alias("version"), F.sum("copies").over(order).alias("rows"),
        F.min("loaded_at").over(order).alias("first"), F.max("loaded_at").over(order).alias("last")).where("rows > 1")

    def statuses(load: str):  # a struct keeps a NULL status in the set
        return F.sort_array(F.collect_set(F.when(F.col("loaded_at") == F.col(load), F.struct("status"))).over(order))

    return versions.select("order_id", "loaded_at", "status", "version", "copies", (statuses("first") != statuses("last")).alias("status_changed"))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported revenue of each order day, split by where it comes from.

    ``order_revenue`` is what the orders earned by their latest version, ``repeat_revenue``
    what further rows of the same orders added, and ``join_revenue`` what repeated customer
    and product rows added by multiplying orders. The three add up to ``reported_revenue``.
    """
    m = build_models(spark, source_dir)
    latest = m.stg_orders.groupBy("order_id").agg(F.max(F.struct("loaded_at", "order_date", "status", "amount")).alias("row")).select("row.*")

    def earned(rows: DataFrame, date: str, amount: F.Column, part: str) -> DataFrame:
        parts = ("reported", "staged", "orders")
        return rows.groupBy(F.col(date).cast("date").alias("date")).agg(F.sum(amount).alias("amount")).select(
            "date", *(F.when(F.lit(p == part), F.col("amount")).alias(p) for p in parts))

    completed = F.when(F.col("status") == "completed", F.col("amount"))
    daily = earned(m.fct_orders, "order_date_day", F.col("revenue"), "reported").unionAll(
        earned(m.stg_orders, "order_date", completed, "staged")).unionAll(earned(latest, "order_date", completed, "orders"))
    reported, staged, orders = (F.coalesce(F.sum(p), F.lit(0)) for p in ("reported", "staged", "orders"))
    return daily.groupBy("date").agg(*(value.cast("decimal(20,2)").alias(name) for name, value in {
        "reported_revenue": reported, "order_revenue": orders, "repeat_revenue": staged - orders, "join_revenue": reported - staged}.items()))


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, units, completed revenue and refunds per product category.

    Orders are summed per month and product before they meet the catalog, so neither
    a best-seller nor orders without a product land in one task.
    """
    m = build_models(spark, source_dir)
    sales = m.stg_orders.groupBy(F.trunc("order_date_day", "month").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
        F.sum(F.when(F.col("status") == "completed", F.col("amount"))).alias("revenue"),
        F.count_if(F.col("status") == "refunded").alias("refunded_orders"))
    category = F.lower(F.replace("category", F.lit("&amp;"), F.lit("&")))
    categories = m.stg_products.where("category is not null").select("product_id", category.alias("category")).distinct()
    return sales.join(categories, "product_id", "left").groupBy("month", "category").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"), F.sum("refunded_orders").alias("refunded_orders"))


def kpi_alerts(spark: SparkSession, source_dir: str, drift: str = KPI_DRIFT) -> DataFrame:
    """Days whose revenue or orders lie farther from their rolling mean than ``drift`` times it, and breaks without orders."""
    days = build_models(spark, source_dir).agg_daily_kpis().where("date is not null")
    money = "decimal(24,6)"

    def drifted(alert: str, value: str, mean: str) -> DataFrame:
        gap, allowed = F.abs(F.col(value).cast(money) - F.col(mean)), F.abs(F.col(mean)) * F.lit(drift).cast("decimal(6,3)")
        return days.where(gap > allowed).select(
            "date", F.lit(alert).alias("alert"), F.col(value).cast(money).alias("observed"), F.col(mean).cast(money).alias("expected"),
            F.lit(1).cast("bigint").alias("days"))

    following = F.lead("date").over(Window.orderBy("date"))  # one row per day
    breaks = days.select("date", (F.datediff(following, "date") - 1).cast("bigint").alias("days")).where("days > 0").select(
        F.date_add("date", 1).alias("date"), F.lit("no_orders").alias("alert"), F.lit(0).cast(money).alias("observed"),
        F.lit(None).cast(money).alias("expected"), "days")
    return (drifted("revenue_drift", "total_revenue", "revenue_7d_avg")
            .unionByName(drifted("orders_drift", "total_orders", "orders_7d_avg")).unionByName(breaks))


# ------------------------------------------------------- reference SQL (DuckDB)
# Staged orders keep the load time of their raw row.
LATE_ARRIVAL_REPORT_SQL = f"""
with s as ({staging.STG_ORDERS_SQL}),
r as (select cast(loaded_at as date) as load_day, status, amount,
             coalesce(cast(loaded_at as date) - order_date_day >= {LATE_DAYS}, false) as late from s)
select load_day, count(*) filter (where late) as late_orders,
       cast(coalesce(sum(amount) filter (where late and status = 'completed'), 0) as decimal(20,2)) as late_revenue
from r group by load_day
"""
DUPLICATE_ORDER_VERSIONS_SQL = f"""
with s as ({staging.STG_ORDERS_SQL}),
repeated as (select order_id, min(loaded_at) as first, max(loaded_at) as last from s group by order_id having count(*) > 1),
changed as (
  select r.order_id, list_sort(list(distinct coalesce(status, '~')) filter (where loaded_at = first))
         <> list_sort(list(distinct coalesce(status, '~')) filter (where loaded_at = last)) as status_changed
  from repeated r join s using (order_id) group by r.order_id),
versions as (select order_id, loaded_at, status, count(*) as copies from s group by all)
select order_id, loaded_at, status, dense_rank() over (partition by order_id order by loaded_at) as version, copies, status_changed
from versions join changed using (order_id)
"""
CATEGORY_SALES_SQL = f"""
with o as ({staging.STG_ORDERS_SQL}), p as ({staging.STG_PRODUCTS_SQL}),
c as (select distinct product_id, lower(replace(category, '&amp;', '&')) as category from p where category is not null)
select cast(date_trunc('month', order_date_day) as date) as month, c.category, count(*) as orders, sum(quantity) as units,
       cast(coalesce(sum(amount) filter (where status = 'completed'), 0) as decimal(20,2)) as revenue,
       count(*) filter (where status = 'refunded') as refunded_orders
from o left join c on o.product_id = c.product_id group by 1, 2
"""
KPI_ALERTS_SQL = f"""
with k as (select * from ({marts.AGG_DAILY_KPIS_SQL}) m where date is not null),
n as (select date, lead(date) over (order by date) - date - 1 as days from k)
select date, 'revenue_drift' as alert, cast(total_revenue as decimal(24,6)) as observed, cast(revenue_7d_avg as decimal(24,6)) as expected, 1 as days
from k where abs(total_revenue - revenue_7d_avg) > {KPI_DRIFT} * abs(revenue_7d_avg)
union all
select date, 'orders_drift', total_orders, orders_7d_avg, 1 from k where abs(total_orders - orders_7d_avg) > {KPI_DRIFT} * abs(orders_7d_avg)
union all
select date + 1, 'no_orders', 0, null, days from n where days > 0
"""

REVENUE_RECONCILIATION_SQL = f"""
with o as ({staging.STG_ORDERS_SQL}),
k as (select date, total_revenue from ({marts.AGG_DAILY_KPIS_SQL}) x),
c as (select * from o qualify row_number() over (partition by order_id order by loaded_at desc nulls last, order_date desc nulls last,
        status desc nulls last, amount desc nulls last) = 1),
s as (select order_date_day as date, sum(amount) as v from o where status = 'completed' group by all),
l as (select order_date_day as date, sum(amount) as v from c where status = 'completed' group by all)
select k.date, k.total_revenue as reported_revenue, cast(coalesce(l.v, 0) as decimal(20,2)) as order_revenue,
       cast(coalesce(s.v, 0) - coalesce(l.v, 0) as decimal(20,2)) as repeat_revenue,
       cast(k.total_revenue - coalesce(s.v, 0) as decimal(20,2)) as join_revenue
from k left join s on k.date is not distinct from s.date left join l on k.date is not distinct from l.date
"""
