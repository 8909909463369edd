"""Model jobs over a source folder of raw tables.

Each function takes a session and the folder holding ``raw_orders``,
``raw_customers`` and ``raw_products`` and returns the model as a lazy
DataFrame. ``build_models`` wires the whole graph once so callers that need
several models share one plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import enrich, marts, staging
from ordermart.session import settle
from ordermart.sources.tables import RawTables, read_raw


@dataclass(frozen=True)
class Models:
    """Every model derived from one set of raw tables."""

    raw: RawTables
    stg_orders: DataFrame
    stg_customers: DataFrame
    stg_products: DataFrame
    orders_enriched: DataFrame
    fct_orders: DataFrame

    def customer_order_stats(self) -> DataFrame:
        return marts.customer_order_stats(self.fct_orders)

    def dim_customers(self) -> DataFrame:
        return marts.customer_dimension(self.stg_customers, self.customer_order_stats())

    def daily_totals(self) -> DataFrame:
        return marts.daily_totals(self.fct_orders)

    def agg_daily_kpis(self) -> DataFrame:
        return marts.daily_kpis(self.fct_orders)


def models_from_raw(raw: RawTables, fct_orders: DataFrame | None = None) -> Models:
    """Build the model graph; ``fct_orders`` may be a stored copy to reuse."""
    so = staging.stage_orders(raw.orders)
    sc = staging.stage_customers(raw.customers)
    sp = staging.stage_products(raw.products)
    enriched = enrich.enrich_orders(so, sc, sp)
    fct = fct_orders if fct_orders is not None else marts.order_facts(enriched)
    return Models(raw, so, sc, sp, enriched, fct)


#: The columns of the fact that the other marts and the checks of all marts read.
MEASURES = ("order_id", "customer_id", "order_date", "order_date_day", "status", "amount", "quantity", "revenue")


def with_stored_measures(m: Models) -> Models:
    """The same models over a stored fact that has its ``MEASURES`` only.

    Results that read the fact several times then run its joins once.
    """
    return models_from_raw(m.raw, settle(m.fct_orders.select(*MEASURES), "measures"))


def build_models(spark: SparkSession, source_dir: str) -> Models:
    return models_from_raw(read_raw(spark, source_dir))


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders: every raw row with an order id."""
    return build_models(spark, source_dir).stg_orders


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers: every raw row with an id and an e-mail."""
    return build_models(spark, source_dir).stg_customers


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned products: rows with an id and a positive price."""
    return build_models(spark, source_dir).stg_products


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to customers and products, with derived money columns."""
    return build_models(spark, source_dir).orders_enriched


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact mart."""
    return build_models(spark, source_dir).fct_orders


def customer_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer counts, lifetime value, mean amount and order-day range."""
    return build_models(spark, source_dir).customer_order_stats()


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with value segments."""
    return build_models(spark, source_dir).dim_customers()


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day order totals from the fact."""
    return build_models(spark, source_dir).daily_totals()


def agg_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily KPI mart with 7-row rolling means, newest first."""
    return build_models(spark, source_dir).agg_daily_kpis()
