"""Merged deliveries, old versions and single layers, on lines and tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import data_dir
from ordermart.plans import storage
from test_deliveries import GOOD

FIRST, SECOND = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
DELIVERIES = {
    "orders/2026-06-01/a.csv": [GOOD, GOOD.replace("10.50", "n/a"), GOOD.replace("ORD-000001", "ORD-000002")],
    "orders/2026-06-01/b.csv": [GOOD.replace("completed", "refunded"), GOOD.replace("ORD-000001", "")],
    "products/2026-06-01/p.csv": ["PROD-0001,Lamp,Toys"],
    "orders/2026-06-02/a.csv": [GOOD.replace("completed", "pending"), GOOD.replace("ORD-000001", "X" * 51)],
    "returns/2026-06-02/r.csv": ["1"],
    "orders/someday/a.csv": [GOOD]}


def test_each_layer_is_rebuilt_alone(spark):
    rows = storage.layer_rebuild(spark, data_dir("sf0.001"))
    counts = {(r.layer, r.table_name): r.row_count for r in rows.collect()}
    assert len(counts) == 21
    assert {r.table_name for r in rows.where("rebuilt and layer = 'marts'").collect()} == {
        "marts.fct_orders", "marts.dim_customers", "marts.agg_daily_kpis"}
    given = {r.mart_name: r.row_count for r in storage.mart_materialize(spark, data_dir("sf0.001")).collect()}
    for name, count in given.items():  # the marts keep the given tables' rows until their own turn
        assert counts["staging", f"marts.{name}"] == counts["intermediate", f"marts.{name}"] == count
    assert counts["marts", "marts.fct_orders"] == counts["staging", "intermediate.int_orders_enriched"] != given["fct_orders"]
