"""Reports on customers and their checks: sign-up cohorts, people behind several ids, check incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators import staging
from ordermart.operators.components import connected_components
from ordermart.sources.tables import read_source_table


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and lifetime value of each sign-up month's customers in every later month with orders.

    Orders are summed per customer and month before they meet the customers, so an
    account with very many orders is one row a month by then.
    """
    customers = staging.stage_customers(read_source_table(spark, source_dir, "raw_customers"))
    signed_up = customers.groupBy("customer_id").agg(F.to_date(F.date_trunc("month", F.min("signup_date"))).alias("signup_month")).where("signup_month is not null")
    orders = staging.stage_orders(read_source_table(spark, source_dir, "raw_orders"))
    monthly = orders.where("order_date_day is not null").groupBy(
        "customer_id", F.trunc("order_date_day", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.when(F.col("status") == "completed", F.col("amount"))).alias("revenue"))
    active = monthly.join(signed_up, "customer_id").groupBy("signup_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))

    months = monthly.agg(F.collect_set("order_month")).scalar()  # one value per calendar month
    cohorts = signed_up.groupBy("signup_month").agg(F.count(F.lit(1)).alias("customers")).withColumn("order_month", months)
    cohorts = cohorts.withColumn("order_month", F.explode("order_month")).where("order_month >= signup_month")
    rows = cohorts.join(active, ["signup_month", "order_month"], "left").select(
        "signup_month", "order_month", "customers", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("active_customers", "orders")),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    so_far = Window.partitionBy("signup_month").orderBy("order_month")
    return rows.withColumn("lifetime_value", F.sum("revenue").over(so_far).cast("decimal(20,2)"))


#: Spans of active customers, in days with orders.
ACTIVE_SPANS = (7, 30, 90)


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers over the latest 7, 30 and 90 days with orders, for every such day.

    Within a span a customer counts on its latest day only. So each of a customer's days
    counts from then until the customer's next day, or until the span has moved past it: one
    up and one down on the calendar, whatever the length of the span. Their running sum is the
    exact count, and no customer is compared with another or held in a set.
    """
    orders = staging.stage_orders(read_source_table(spark, source_dir, "raw_orders")).where("order_date_day is not null")
    # One row per calendar day, so this table and its windows are small.
    days = orders.select(F.col("order_date_day").alias("date")).distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))
    seen = orders.where("customer_id is not null").select("customer_id", F.col("order_date_day").alias("date")).distinct().join(F.broadcast(days), "date")
    after = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    names = [f"customers_{span}" for span in ACTIVE_SPANS]
    until = seen.select("day", *(F.least(F.col("day") + span, after).alias(name) for span, name in zip(ACTIVE_SPANS, names)))
    steps = F.array(
        F.struct(F.col("day"), *(F.lit(1).alias(name) for name in names)),
        *(F.struct(F.col(ends).alias("day"), *(F.lit(-1 if name == ends else 0).alias(name) for name in names)) for ends in names))
    changes = until.select(F.inline(steps)).groupBy("day").agg(*(F.sum(name).alias(name) for name in names))
    so_far = Window.orderBy("day")
    return days.join(changes, "day", "left").select("date", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names))


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind each customer id: ids that share an e-mail address, directly or through others, are one.

    All ids of an address are linked to its smallest one, never pair by pair.
    """
    customers = staging.stage_customers(read_source_table(spark, source_dir, "raw_customers"))
    ids = customers.select("customer_id").distinct()
    held = customers.where("email <> ''").select("email", "customer_id").distinct()
    first = held.groupBy("email").agg(F.min("customer_id").alias("a"))
    roots = connected_components(held.join(first, "email").select("a", F.col("customer_id").alias("b")))
    people = ids.join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_ids"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "person_ids")


def check_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken runs of failures of each table's checks, with the pass that ended them.

    An incident's fails all follow the same number of passes. Passes are counted per
    day first, so that the long history of one check spreads over many tasks.
    """
    status = F.lower("status")
    log = read_source_table(spark, source_dir, "anomaly_log").where(status.isin("pass", "fail") & F.col("detected_at").isNotNull()).select(
        "id", "table_name", F.lower("check_name").alias("check_name"), "detected_at",
        F.to_date("detected_at").alias("day"), (status == "pass").cast("bigint").alias("passed"))
    check = ["table_name", "check_name"]
    days = log.groupBy(*check, "day").agg(F.sum("passed").alias("passes")).select(
        *(F.col(c).alias(f"d_{c}") for c in [*check, "day"]),
        F.coalesce(F.sum("passes").over(Window.partitionBy(*check).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    same = F.expr("table_name <=> d_table_name and check_name <=> d_check_name and day = d_day")
    today = Window.partitionBy(*check, "day").orderBy("detected_at", "id").rowsBetween(Window.unboundedPreceding, -1)
    run = F.col("before") + F.coalesce(F.sum("passed").over(today), F.lit(0))
    failed = F.col("passed") == 0
    first = F.min(F.when(failed, F.struct("detected_at", "id")))
    return log.join(days, same).withColumn("run", run).groupBy(*check, "run").agg(
        first.alias("first"), F.max(F.when(~failed, F.col("detected_at"))).alias("recovered_at"), F.count_if(failed).alias("failed_checks")
    ).where("failed_checks > 0").select(
        F.col("first.id").alias("first_id"), "table_name", "check_name", F.col("first.detected_at").alias("started_at"), "recovered_at", "failed_checks")


# ------------------------------------------------------- reference SQL (DuckDB)
CUSTOMER_COHORTS_SQL = f"""
with s as (select customer_id, cast(date_trunc('month', min(signup_date)) as date) as signup_month
           from ({staging.STG_CUSTOMERS_SQL}) c group by 1 having min(signup_date) is not null),
o as (select *, cast(date_trunc('month', order_date_day) as date) as order_month from ({staging.STG_ORDERS_SQL}) x where order_date_day is not null),
g as (select signup_month, order_month, customers
      from (select signup_month, count(*) as customers from s group by 1) a, (select distinct order_month from o) b where order_month >= signup_month),
r as (select g.signup_month, g.order_month, g.customers, count(distinct j.customer_id) as active_customers, count(j.customer_id) as orders,
             coalesce(sum(j.amount) filter (where j.status = 'completed'), 0) as revenue
      from g left join (select * from o join s using (customer_id)) j on j.signup_month = g.signup_month and j.order_month = g.order_month
      group by all)
select *, sum(revenue) over (partition by signup_month order by order_month) as lifetime_value from r
"""
CUSTOMER_IDENTITIES_SQL = f"""
with recursive c as (select distinct customer_id, email from ({staging.STG_CUSTOMERS_SQL}) x),
link as (select distinct a.customer_id as a, b.customer_id as b from c a join c b on a.email = b.email and a.email <> ''),
reach as (select customer_id as id, customer_id as other from c union select r.id, l.b from reach r join link l on l.a = r.other)
select id, min(other), count(distinct other) from reach group by id
"""
CHECK_INCIDENTS_SQL = """
with l as (select id, table_name, lower(check_name) as check_name, detected_at, lower(status) = 'fail' as failed
           from anomaly_log where lower(status) in ('pass', 'fail') and detected_at is not null),
r as (select *, count(*) filter (where not failed) over w as passes from l
      window w as (partition by table_name, check_name order by detected_at, id))
select arg_min(id, (detected_at, id)), table_name, check_name, min(detected_at),
       (select min_by(p.detected_at, (p.detected_at, p.id)) from r p where not p.failed and p.passes = r.passes + 1
        and p.table_name is not distinct from r.table_name and p.check_name is not distinct from r.check_name) as recovered_at, count(*)
from r where failed group by table_name, check_name, passes
"""

ACTIVE_CUSTOMERS_SQL = f"""
with o as (select distinct order_date_day as date, customer_id from ({staging.STG_ORDERS_SQL}) s where order_date_day is not null),
d as (select date, row_number() over (order by date) as day from (select distinct date from o) x),
seen as (select day, customer_id from o join d using (date))
select d.date, count(distinct customer_id) filter (where s.day > d.day - 7) as customers_7,
       count(distinct customer_id) filter (where s.day > d.day - 30) as customers_30, count(distinct customer_id) as customers_90
from d join seen s on s.day <= d.day and s.day > d.day - 90 group by d.date
"""
