"""Staging models: clean and standardise each raw table.

Staging only filters rows that cannot be keyed and normalises text; it never
deduplicates, so repeated raw rows stay visible to the uniqueness checks.
All three are narrow transformations (no shuffle) and their filters reach
the Parquet scan. Further columns named in ``keep`` stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import clean_lower, clean_upper, trim_spaces


def order_day(order_date: str) -> Column:
    """The calendar day of an order."""
    return F.col(order_date).cast("date")


def stage_orders(raw_orders: DataFrame, *keep: str) -> DataFrame:
    """Staged orders: rows with an order_id, status and country normalised.

    A missing amount counts as 0.00 and a missing quantity as 1; negative,
    zero and large values stay. Customer and product ids keep their case and
    spaces, so an id that differs only in case does not join later.
    """
    o = raw_orders
    return o.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        order_day("order_date").alias("order_date_day"),
        clean_lower("status").alias("status"),
        F.coalesce("amount", F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)").alias("amount"),
        F.coalesce("quantity", F.lit(1)).cast("int").alias("quantity"),
        clean_upper("country").alias("country"),
        "loaded_at",
        *keep,
    )


def stage_customers(raw_customers: DataFrame, *keep: str) -> DataFrame:
    """Staged customers: rows with both an id and an e-mail.

    An empty or blank e-mail stays. E-mails are trimmed and lower-cased so
    that addresses differing only in case or outer spaces become equal.
    """
    c = raw_customers
    return c.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull()).select(
        "customer_id",
        trim_spaces("name").alias("customer_name"),
        clean_lower("email").alias("email"),
        "signup_date",
        F.col("signup_date").cast("date").alias("signup_date_day"),
        clean_upper("country").alias("country"),
        "loaded_at",
        *keep,
    )


def stage_products(raw_products: DataFrame, *keep: str) -> DataFrame:
    """Staged products: rows with an id and a positive price.

    Names and categories are trimmed but keep their case.
    """
    p = raw_products
    return p.where(F.col("product_id").isNotNull() & (F.col("price") > 0)).select(
        "product_id",
        trim_spaces("name").alias("product_name"),
        trim_spaces("category").alias("category"),
        F.col("price").alias("unit_price"),
        "loaded_at",
        *keep,
    )


# Reference SQL of the staging models over the raw tables, used by the tests
# to check the DataFrame code against an independent engine (DuckDB).
STG_ORDERS_SQL = """
select order_id, customer_id, product_id, order_date,
       cast(order_date as date) as order_date_day,
       lower(trim(status, ' ')) as status,
       cast(coalesce(amount, 0) as decimal(10,2)) as amount,
       cast(coalesce(quantity, 1) as integer) as quantity,
       upper(trim(country, ' ')) as country,
       loaded_at
from raw_orders
where order_id is not null
"""

STG_CUSTOMERS_SQL = """
select customer_id, trim(name, ' ') as customer_name,
       lower(trim(email, ' ')) as email, signup_date,
       cast(signup_date as date) as signup_date_day,
       upper(trim(country, ' ')) as country, loaded_at
from raw_customers
where customer_id is not null and email is not null
"""

STG_PRODUCTS_SQL = """
select product_id, trim(name, ' ') as product_name,
       trim(category, ' ') as category, price as unit_price, loaded_at
from raw_products
where product_id is not null and price > 0
"""
