"""Declared schemas of every raw, monitoring and model table.

Inputs are always read with these schemas, never inferred, so a file that
drifts from its declared layout fails loudly instead of silently changing types.
Timestamps carry no time zone (``timestamp_ntz``), which keeps every result
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
INT = T.IntegerType()
LONG = T.LongType()
BOOL = T.BooleanType()
DOUBLE = T.DoubleType()
MONEY = T.DecimalType(10, 2)
METRIC = T.DecimalType(38, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- raw layer
RAW_ORDERS = _struct(
    ("order_id", S), ("customer_id", S), ("order_date", TS), ("status", S),
    ("amount", MONEY), ("product_id", S), ("quantity", INT), ("country", S),
    ("loaded_at", TS),
)
RAW_CUSTOMERS = _struct(
    ("customer_id", S), ("name", S), ("email", S), ("signup_date", TS),
    ("country", S), ("loaded_at", TS),
)
RAW_PRODUCTS = _struct(
    ("product_id", S), ("name", S), ("category", S), ("price", MONEY),
    ("loaded_at", TS),
)
CSV_LINES = _struct(("file_name", S), ("line_no", LONG), ("line", S))

# Maximum string lengths of the raw tables; a longer value fails the load.
RAW_LENGTH_LIMITS = {
    "orders": {"order_id": 50, "customer_id": 50, "status": 30,
               "product_id": 50, "country": 50},
    "customers": {"customer_id": 50, "name": 100, "email": 100, "country": 50},
    "products": {"product_id": 50, "name": 100, "category": 50},
}

RAW_SCHEMAS = {
    "raw_orders": RAW_ORDERS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
}

# --------------------------------------------------------- monitoring layer
ANOMALY_LOG = _struct(
    ("id", LONG), ("check_name", S), ("table_name", S), ("metric_value", METRIC),
    ("threshold", METRIC), ("status", S), ("detected_at", TS),
)
INGEST_RUNS = _struct(
    ("id", LONG), ("dag_id", S), ("run_id", S), ("status", S),
    ("rows_loaded", INT), ("started_at", TS), ("finished_at", TS),
)

# ------------------------------------------------------------- model layer
STG_ORDERS = _struct(
    ("order_id", S), ("customer_id", S), ("product_id", S), ("order_date", TS),
    ("order_date_day", DATE), ("status", S), ("amount", MONEY),
    ("quantity", INT), ("country", S), ("loaded_at", TS),
)
STG_CUSTOMERS = _struct(
    ("customer_id", S), ("customer_name", S), ("email", S), ("signup_date", TS),
    ("signup_date_day", DATE), ("country", S), ("loaded_at", TS),
)
STG_PRODUCTS = _struct(
    ("product_id", S), ("product_name", S), ("category", S),
    ("unit_price", MONEY), ("loaded_at", TS),
)
ORDERS_ENRICHED = _struct(
    ("order_id", S), ("order_date", TS), ("order_date_day", DATE), ("status", S),
    ("amount", MONEY), ("quantity", INT), ("order_country", S),
    ("customer_id", S), ("customer_name", S), ("email", S), ("signup_date", TS),
    ("customer_country", S), ("product_id", S), ("product_name", S),
    ("category", S), ("unit_price", MONEY),
    ("expected_amount", T.DecimalType(21, 2)),
    ("amount_discrepancy", T.DecimalType(22, 2)), ("revenue", MONEY),
)
FCT_ORDERS_COLUMNS = [
    "order_id", "order_date", "order_date_day", "status", "amount", "quantity",
    "revenue", "expected_amount", "amount_discrepancy", "order_country",
    "customer_id", "customer_name", "email", "signup_date", "customer_country",
    "product_id", "product_name", "category", "unit_price",
]
FCT_ORDERS = T.StructType([ORDERS_ENRICHED[c] for c in FCT_ORDERS_COLUMNS])

CUSTOMER_ORDER_STATS = _struct(
    ("customer_id", S), ("total_orders", LONG),
    ("lifetime_value", T.DecimalType(20, 2)),
    ("avg_order_value", T.DecimalType(24, 6)), ("first_order_date", DATE),
    ("last_order_date", DATE), ("cancelled_orders", LONG),
    ("refunded_orders", LONG),
)
DIM_CUSTOMERS = _struct(
    ("customer_id", S), ("customer_name", S), ("email", S), ("country", S),
    ("signup_date", TS), ("total_orders", LONG),
    ("lifetime_value", T.DecimalType(20, 2)),
    ("avg_order_value", T.DecimalType(24, 6)), ("first_order_date", DATE),
    ("last_order_date", DATE), ("cancelled_orders", LONG),
    ("refunded_orders", LONG), ("customer_segment", S),
)
DAILY_TOTALS = _struct(
    ("date", DATE), ("total_orders", LONG), ("unique_customers", LONG),
    ("total_revenue", T.DecimalType(20, 2)),
    ("avg_order_value", T.DecimalType(24, 6)), ("total_items_sold", LONG),
    ("cancelled_orders", LONG), ("refunded_orders", LONG),
    ("pending_orders", LONG), ("cancellation_rate_pct", T.DecimalType(5, 2)),
)
AGG_DAILY_KPIS = T.StructType(
    list(DAILY_TOTALS.fields)
    + [T.StructField("revenue_7d_avg", T.DecimalType(24, 6), True),
       T.StructField("orders_7d_avg", T.DecimalType(24, 6), True)]
)

# Result row of every check suite.
SUITE_RESULT = _struct(
    ("suite", S), ("table_name", S), ("check_name", S), ("column_name", S),
    ("element_count", LONG), ("missing_count", LONG), ("failures", LONG),
    ("observed_value", DOUBLE), ("success", BOOL),
)

# One row per table built (or skipped) by a transform job.
JOB_TABLE_RESULT = _struct(
    ("table_name", S), ("built", BOOL), ("row_count", LONG),
    ("failed_checks", LONG),
)
INGEST_BATCH_RESULT = _struct(
    ("batch_date", DATE), ("status", S), ("orders_loaded", LONG),
    ("customers_loaded", LONG), ("products_loaded", LONG),
    ("failed_checks", LONG),
)
MERGE_RESULT = _struct(
    ("batch_date", DATE), ("kind", S), ("good_lines", LONG), ("quarantined_lines", LONG),
    ("new_ids", LONG), ("replaced_ids", LONG), ("table_rows", LONG),
)

MART_SCHEMAS = {
    "fct_orders": FCT_ORDERS,
    "dim_customers": DIM_CUSTOMERS,
    "agg_daily_kpis": AGG_DAILY_KPIS,
}
