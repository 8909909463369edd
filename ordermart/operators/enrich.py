"""The intermediate model: orders joined to their customer and product.

Both joins are left equi-joins on exact keys, so an order never disappears;
a repeated dimension key multiplies the order, exactly like the SQL model.

Scale: the order table is the big side. Neither join is forced into a
broadcast: a customer table grows with the business, and the catalog may too.
Both go through :func:`ordermart.operators.joins.dimension_join`, which deals
out orders without a key and leaves hot keys to adaptive execution. The customer,
whose columns are the widest, is joined last, so no later step has to move them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import dimension_join
from ordermart.operators.staging import STG_CUSTOMERS_SQL, STG_ORDERS_SQL, STG_PRODUCTS_SQL, order_day


def expected_amount(quantity, unit_price):
    """Quantity times list price, ``decimal(21,2)``; NULL without a product."""
    return (quantity.cast("int") * unit_price).cast("decimal(21,2)")


def amount_discrepancy(amount, expected):
    """Absolute gap between charged and expected amount, ``decimal(22,2)``."""
    return F.abs(amount - expected).cast("decimal(22,2)")


def revenue(status, amount):
    """The amount of a completed order, otherwise 0.00 (a refund is 0)."""
    return F.when(status == F.lit("completed"), amount).otherwise(
        F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)")


def enrich_orders(stg_orders: DataFrame, stg_customers: DataFrame,
                  stg_products: DataFrame, join: Callable[..., DataFrame] = dimension_join,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Staged orders with customer and product attributes and derived money.

    Columns follow the intermediate model: the order's country becomes
    ``order_country`` and the customer's ``customer_country``. Another ``join`` may
    match rows by further columns that all three tables ``keep``.
    """
    o = stg_orders.select(
        "order_id", "order_date", "status", "amount",
        "quantity", F.col("country").alias("order_country"), "customer_id",
        "product_id", *keep,
    )
    c = stg_customers.select(
        "customer_id", "customer_name", "email", "signup_date",
        F.col("country").alias("customer_country"), *keep,
    )
    p = stg_products.select("product_id", "product_name", "category", "unit_price", *keep)
    joined = join(o, p, "product_id", spread_by="order_id")
    joined = join(joined, c, "customer_id", spread_by="order_id")
    exp = expected_amount(F.col("quantity"), F.col("unit_price"))
    return joined.select(
        "order_id", "order_date", order_day("order_date").alias("order_date_day"), "status", "amount",
        "quantity", "order_country", "customer_id", "customer_name", "email",
        "signup_date", "customer_country", "product_id", "product_name",
        "category", "unit_price",
        exp.alias("expected_amount"),
        amount_discrepancy(F.col("amount"), exp).alias("amount_discrepancy"),
        revenue(F.col("status"), F.col("amount")).alias("revenue"),
        *keep,
    )


# Reference SQL of the intermediate model over the raw tables (DuckDB).
ORDERS_ENRICHED_SQL = f"""
with stg_orders as ({STG_ORDERS_SQL}),
stg_customers as ({STG_CUSTOMERS_SQL}),
stg_products as ({STG_PRODUCTS_SQL})
select o.order_id, o.order_date, o.order_date_day, o.status, o.amount,
       o.quantity, o.country as order_country, o.customer_id,
       c.customer_name, c.email, c.signup_date, c.country as customer_country,
       o.product_id, p.product_name, p.category, p.unit_price,
       cast(o.quantity * p.unit_price as decimal(21,2)) as expected_amount,
       cast(abs(o.amount - o.quantity * p.unit_price) as decimal(22,2)) as amount_discrepancy,
       cast(case when o.status = 'completed' then o.amount else 0 end as decimal(10,2)) as revenue
from stg_orders o
left join stg_customers c on o.customer_id = c.customer_id
left join stg_products p on o.product_id = p.product_id
"""
