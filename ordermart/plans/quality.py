"""Data-quality jobs over a source folder: single checks and whole suites.

The single-check functions run the declared instance of each check (for
example NULL amounts of raw orders); the suite functions run every check
declared for a layer and return one row per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import checks, suites
from ordermart.operators.marts import AGG_DAILY_KPIS_SQL, DIM_CUSTOMERS_SQL, FCT_ORDERS_SQL
from ordermart.operators.staging import STG_CUSTOMERS_SQL, STG_ORDERS_SQL, STG_PRODUCTS_SQL
from ordermart.plans.models import Models, build_models, with_stored_measures
from ordermart.session import settle
from ordermart.sources.tables import read_present_columns, read_source_table

# The day the nightly transform checks recent revenue against.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
RAW_LABELS = {"raw_orders": "raw.orders", "raw_customers": "raw.customers", "raw_products": "raw.products"}


def _orders(spark, source_dir):
    return read_present_columns(spark, source_dir, "raw_orders")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders whose amount is NULL."""
    return checks.not_null(_orders(spark, source_dir), "amount")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer e-mails held by more than one row."""
    return checks.unique(read_source_table(spark, source_dir, "raw_customers"), "email")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order statuses outside the four accepted values."""
    return checks.accepted_values(_orders(spark, source_dir), "status", checks.ORDER_STATUSES)


def check_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders whose amount lies outside 0 to 100,000."""
    return checks.in_range(_orders(spark, source_dir), "amount", 0, 100_000)


def _expectation(df: DataFrame, check: suites.Check, columns: list[str]) -> DataFrame:
    res = suites.run_suite(suites.Suite("ingest", (check,)), {check.table: df})
    return res.select(*columns)


def expect_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders hold between 1 and 10,000,000 rows."""
    chk = suites.Check(suites.ROW_COUNT_BETWEEN, "raw.orders", None, {"lo": 1, "hi": 10_000_000})
    return _expectation(_orders(spark, source_dir), chk, ["element_count", "success"])


def expect_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders have an order_id column."""
    chk = suites.Check(suites.COLUMN_EXISTS, "raw.orders", "order_id")
    return _expectation(_orders(spark, source_dir), chk, ["column_name", "success"])


def expect_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL customer ids among all raw orders."""
    chk = suites.Check(suites.EXPECT_NOT_NULL, "raw.orders", "customer_id")
    return _expectation(_orders(spark, source_dir), chk,
                        ["element_count", "missing_count", "success"])


def expect_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows whose order id repeats."""
    chk = suites.Check(suites.EXPECT_UNIQUE, "raw.orders", "order_id")
    return _expectation(_orders(spark, source_dir), chk,
                        ["element_count", "missing_count", "failures", "success"])


def expect_in_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows whose status is outside the accepted set."""
    chk = suites.Check(suites.EXPECT_IN_SET, "raw.orders", "status",
                       {"values": checks.ORDER_STATUSES})
    return _expectation(_orders(spark, source_dir), chk,
                        ["element_count", "missing_count", "failures", "success"])


def expect_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """At least 98% of non-NULL raw amounts lie within 0 to 100,000."""
    chk = suites.Check(suites.EXPECT_BETWEEN, "raw.orders", "amount",
                       {"lo": 0, "hi": 100_000, "mostly": "0.98"})
    return _expectation(_orders(spark, source_dir), chk,
                        ["element_count", "missing_count", "failures", "success"])


def expect_unique_proportion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw order ids make up at least 99% of non-NULL ids."""
    chk = suites.Check(suites.EXPECT_UNIQUE_PROPORTION, "raw.orders", "order_id", {"lo": "0.99"})
    return _expectation(_orders(spark, source_dir), chk,
                        ["element_count", "missing_count", "observed_value", "success"])


def ingest_results(raw_orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return suites.run_suite(suites.ingest_suite(), {"raw.orders": raw_orders}, by=by)


def sources_results(m: Models) -> DataFrame:
    return suites.run_suite(suites.sources_suite(), {
        "raw.orders": m.raw.orders, "raw.customers": m.raw.customers,
        "raw.products": m.raw.products})


def staging_results(m: Models) -> DataFrame:
    return suites.run_suite(suites.staging_suite(), {
        "staging.stg_orders": m.stg_orders, "staging.stg_customers": m.stg_customers,
        "staging.stg_products": m.stg_products})


def marts_results(fct: DataFrame | None, dim: DataFrame | None, kpis: DataFrame | None,
                  as_of: dt.date = DEFAULT_AS_OF, watched: Mapping[str, Observation] | None = None) -> DataFrame:
    """The mart checks of the given marts; those of a mart that is None are left out."""
    tables = {"marts.fct_orders": fct, "marts.dim_customers": dim, "marts.agg_daily_kpis": kpis}
    tables = {name: df for name, df in tables.items() if df is not None}
    suite = suites.marts_suite(as_of)
    return suites.run_suite(suites.Suite(suite.name, tuple(c for c in suite.checks if c.table in tables)), tables, watched)


def suite_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten ingest expectations on raw orders."""
    return ingest_results(_orders(spark, source_dir))


def suite_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 checks of the raw tables; a column that a table's files lack fails its checks."""
    return suites.run_suite(suites.sources_suite(), {
        label: read_present_columns(spark, source_dir, name) for name, label in RAW_LABELS.items()})


def suite_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 13 checks of the staged tables."""
    return staging_results(build_models(spark, source_dir))


def suite_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart checks and the recent zero-revenue test."""
    m = with_stored_measures(build_models(spark, source_dir))
    # Several checks read each mart, so each is built once.
    return marts_results(m.fct_orders, settle(m.dim_customers(), "customers"), settle(m.agg_daily_kpis(), "kpis"))


def zero_revenue_days(spark: SparkSession, source_dir: str,
                      as_of: dt.date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Recent KPI days with zero revenue (the mart's revenue test)."""
    return checks.zero_revenue_days(build_models(spark, source_dir).agg_daily_kpis(), as_of, days)


def row_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-count check of the order fact at threshold 0, as a log row."""
    fct = build_models(spark, source_dir).fct_orders
    return checks.row_count_check(fct, "marts.fct_orders", "row_count", 0)


# ------------------------------------------------------- reference SQL (DuckDB)
CHECK_NOT_NULL_SQL = "select * from raw_orders where amount is null"
CHECK_UNIQUE_SQL = """
select email as value, count(*) as n_records from raw_customers
where email is not null group by email having count(*) > 1
"""
CHECK_ACCEPTED_VALUES_SQL = """
select status as value, count(*) as n_records from raw_orders
where status is not null and status not in ('completed','pending','cancelled','refunded')
group by status
"""
CHECK_IN_RANGE_SQL = "select * from raw_orders where amount < 0 or amount > 100000"
EXPECT_ROW_COUNT_SQL = """
select count(*) as element_count, count(*) between 1 and 10000000 as success from raw_orders
"""
EXPECT_COLUMN_SQL = "select 'order_id' as column_name, true as success"
EXPECT_NOT_NULL_SQL = """
select count(*) as element_count, count(*) filter (where customer_id is null) as missing_count,
       count(*) filter (where customer_id is null) = 0 as success from raw_orders
"""
EXPECT_UNIQUE_SQL = """
with f as (select order_id, count(*) as c from raw_orders group by order_id)
select sum(c) as element_count, coalesce(sum(c) filter (where order_id is null), 0) as missing_count,
       coalesce(sum(c) filter (where order_id is not null and c > 1), 0) as failures,
       coalesce(sum(c) filter (where order_id is not null and c > 1), 0) = 0 as success
from f
"""
EXPECT_IN_SET_SQL = """
select count(*) as element_count, count(*) filter (where status is null) as missing_count,
       count(*) filter (where status not in ('completed','pending','cancelled','refunded')) as failures,
       count(*) filter (where status not in ('completed','pending','cancelled','refunded')) = 0 as success
from raw_orders
"""
EXPECT_BETWEEN_SQL = """
with m as (
  select count(*) as n, count(amount) as nn,
         count(*) filter (where amount < 0 or amount > 100000) as bad from raw_orders)
select n as element_count, n - nn as missing_count, bad as failures,
       (nn = 0 or (nn - bad) * 100 >= 98 * nn) as success from m
"""
EXPECT_UNIQUE_PROPORTION_SQL = """
with m as (select count(*) as n, count(order_id) as nn, count(distinct order_id) as d from raw_orders)
select n as element_count, n - nn as missing_count,
       case when nn > 0 then d / nn else 0.0 end as observed_value,
       case when nn > 0 then d * 100 >= 99 * nn else false end as success from m
"""
ZERO_REVENUE_DAYS_SQL = f"""
select date, total_revenue from ({AGG_DAILY_KPIS_SQL}) k
where date >= date '2026-06-24' and total_revenue = 0
"""
ROW_COUNT_CHECK_SQL = f"""
select 'row_count' as check_name, 'marts.fct_orders' as table_name,
       cast(count(*) as decimal(38,6)) as metric_value, cast(0 as decimal(38,6)) as threshold,
       case when count(*) > 0 then 'pass' else 'fail' end as status
from ({FCT_ORDERS_SQL}) f
"""


def _suite_sql(suite: suites.Suite, sources: dict[str, str]) -> str:
    """Reference SQL of a suite: one independent SELECT per check."""
    parts = []
    for chk in suite.checks:
        src = f"({sources[chk.table]})"
        col = chk.column
        head = f"'{suite.name}' as suite, '{chk.table}' as table_name, '{chk.label}' as check_name, " + \
               (f"'{col}'" if col else "cast(null as varchar)") + " as column_name"
        nulls = f"count(*) filter (where {col} is null)"
        if chk.kind == suites.NOT_NULL:
            body = f"count(*), {nulls}, {nulls}, null, {nulls} = 0 from {src} t"
        elif chk.kind in (suites.UNIQUE, suites.ACCEPTED_VALUES):
            if chk.kind == suites.UNIQUE:
                cond = "c > 1"
            else:
                vals = ", ".join(f"'{v}'" for v in chk.params["values"])
                cond = f"v not in ({vals})"
            body = (f"sum(c), coalesce(sum(c) filter (where v is null), 0), "
                    f"count(*) filter (where v is not null and {cond}), null, "
                    f"count(*) filter (where v is not null and {cond}) = 0 "
                    f"from (select {col} as v, count(*) as c from {src} t group by {col}) g")
        elif chk.kind == suites.IN_RANGE:
            cond = f"{col} < {chk.params['lo']} or {col} > {chk.params['hi']}"
            body = (f"count(*), {nulls}, count(*) filter (where {cond}), null, "
                    f"count(*) filter (where {cond}) = 0 from {src} t")
        elif chk.kind == suites.ZERO_REVENUE_DAYS:
            as_of = chk.params["as_of"] - dt.timedelta(days=chk.params.get("days", 7))
            cond = f"date >= date '{as_of.isoformat()}' and total_revenue = 0"
            body = (f"count(*), {nulls}, count(*) filter (where {cond}), null, "
                    f"count(*) filter (where {cond}) = 0 from {src} t")
        else:
            raise ValueError(chk.kind)
        parts.append(
            f"select {head}, * from (select {body}) x(element_count, missing_count, failures, observed_value, success)")
    return "\nunion all\n".join(
        f"select suite, table_name, check_name, column_name, cast(element_count as bigint) as element_count, "
        f"cast(missing_count as bigint) as missing_count, cast(failures as bigint) as failures, "
        f"cast(observed_value as double) as observed_value, success from ({p})" for p in parts)


SUITE_SOURCES_SQL = _suite_sql(suites.sources_suite(), {
    "raw.orders": "select * from raw_orders", "raw.customers": "select * from raw_customers",
    "raw.products": "select * from raw_products"})
SUITE_STAGING_SQL = _suite_sql(suites.staging_suite(), {
    "staging.stg_orders": STG_ORDERS_SQL, "staging.stg_customers": STG_CUSTOMERS_SQL,
    "staging.stg_products": STG_PRODUCTS_SQL})
SUITE_MARTS_SQL = _suite_sql(suites.marts_suite(DEFAULT_AS_OF), {
    "marts.fct_orders": FCT_ORDERS_SQL, "marts.dim_customers": DIM_CUSTOMERS_SQL,
    "marts.agg_daily_kpis": AGG_DAILY_KPIS_SQL})
SUITE_INGEST_SQL = f"""
with o as (select * from raw_orders),
ids as (select order_id as v, count(*) as c from o group by order_id),
m as (
  select count(*) as n,
         count(*) filter (where order_id is null) as n_oid,
         count(*) filter (where customer_id is null) as n_cid,
         count(*) filter (where order_date is null) as n_od,
         count(*) filter (where status is null) as n_st,
         count(*) filter (where status not in ('completed','pending','cancelled','refunded')) as bad_st,
         count(*) filter (where amount is null) as n_am,
         count(*) filter (where amount < 0 or amount > 100000) as bad_am,
         count(*) filter (where quantity is null) as n_q,
         count(*) filter (where quantity < 1 or quantity > 1000) as bad_q
  from o),
u as (select coalesce(sum(c) filter (where v is not null and c > 1), 0) as dup_rows,
             count(*) filter (where v is not null) as dv from ids)
select 'ingest' as suite, 'raw.orders' as table_name, check_name, column_name,
       cast(element_count as bigint) as element_count, cast(missing_count as bigint) as missing_count,
       cast(failures as bigint) as failures, cast(observed_value as double) as observed_value, success
from m, u, (values
  ('row_count_between', null), ('column_exists', 'order_id'), ('not_null', 'order_id'),
  ('not_null', 'customer_id'), ('not_null', 'order_date'), ('unique', 'order_id'),
  ('in_set', 'status'), ('between', 'amount'), ('between', 'quantity'),
  ('unique_proportion', 'order_id')) as k(check_name, column_name),
lateral (select
  case when check_name = 'column_exists' then null else n end as element_count,
  case check_name when 'not_null' then
         case column_name when 'order_id' then n_oid when 'customer_id' then n_cid else n_od end
       when 'unique' then n_oid when 'in_set' then n_st when 'unique_proportion' then n_oid
       when 'between' then case column_name when 'amount' then n_am else n_q end
       else null end as missing_count,
  case check_name when 'unique' then dup_rows when 'in_set' then bad_st
       when 'between' then case column_name when 'amount' then bad_am else bad_q end
       else null end as failures,
  case check_name when 'row_count_between' then n
       when 'unique_proportion' then case when n - n_oid > 0 then dv / (n - n_oid) else 0 end
       else null end as observed_value,
  case check_name when 'row_count_between' then n between 1 and 10000000
       when 'column_exists' then true
       when 'not_null' then (case column_name when 'order_id' then n_oid
                                 when 'customer_id' then n_cid else n_od end) = 0
       when 'unique' then dup_rows = 0 when 'in_set' then bad_st = 0
       when 'between' then case column_name
            when 'amount' then (n - n_am = 0 or (n - n_am - bad_am) * 100 >= 98 * (n - n_am))
            else (n - n_q = 0 or (n - n_q - bad_q) >= (n - n_q)) end
       else (n - n_oid > 0 and dv * 100 >= 99 * (n - n_oid)) end as success)
"""
