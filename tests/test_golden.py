"""Hand-worked values on a tiny order set covering every cleaning branch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ordermart import schemas
from ordermart.operators import checks, reports, suites
from ordermart.plans.models import models_from_raw
from ordermart.sources.tables import RawTables

LOAD = dt.datetime(2024, 3, 13, 2, 0)


def ts(day, h=0, m=0):
    return dt.datetime(2024, *day, h, m)


CUSTOMERS = [
    ("C1", "  Ada ", " ADA@Example.COM ", dt.datetime(2023, 1, 5, 10, 30), " de ", LOAD),
    ("C2", "Bo", "bo@example.com", dt.datetime(2023, 2, 1), "FR", LOAD),
    ("C3", "Cy", None, dt.datetime(2023, 3, 1), "NL", LOAD),
    ("C4", "Di", "ada@example.com", dt.datetime(2023, 4, 1), "AT", LOAD),
    ("C5", "Ed", "ed@example.com", dt.datetime(2023, 5, 1), "IT", LOAD),
    (None, "Fy", "fy@example.com", dt.datetime(2023, 6, 1), "ES", LOAD),
]
PRODUCTS = [
    ("P1", " Lamp ", "Home ", D("100.00"), LOAD),
    ("P2", "Book", "Books", D("12.50"), LOAD),
    ("P3", "Sample", "Toys", D("0.00"), LOAD),
    ("P4", "Draft", "Toys", None, LOAD),
]
ORDERS = [
    ("O1", "C1", ts((3, 1), 9), " Completed ", D("600.00"), "P1", 6, " de", LOAD),
    ("O2", "C1", ts((3, 1), 23, 59), "completed", D("400.00"), "P1", 3, "DE", LOAD),
    ("O3", "C2", ts((3, 1)), "cancelled", D("25.00"), "P2", 2, "FR", LOAD),
    ("O4", "C2", ts((3, 2)), "completed", D("300.00"), "P2", None, "FR", LOAD),
    ("O5", "C3", ts((3, 3)), "completed", D("50.00"), "P3", 1, "NL", LOAD),
    ("O6", "C5", ts((3, 4)), "completed", None, "P1", 1, "IT", LOAD),
    ("O7", "C5", ts((3, 5)), "completed", D("299.99"), "P1", 3, "IT", LOAD),
    ("O8", "C9", ts((3, 10)), "UNKNOWN", D("80.00"), "P9", 0, "PL", LOAD),
    ("O9", None, ts((3, 11)), "pending", D("10.00"), "P2", 1, "ES", LOAD),
    ("O10", "C1", ts((3, 12)), "refunded", D("100.00"), "P1", 1, "DE", LOAD),
    (None, "C1", ts((3, 12)), "completed", D("999.00"), "P1", 1, "DE", LOAD),
]


def build(spark, orders=ORDERS, customers=CUSTOMERS, products=PRODUCTS):
    raw = RawTables(spark.createDataFrame(orders, schemas.RAW_ORDERS),
                    spark.createDataFrame(customers, schemas.RAW_CUSTOMERS),
                    spark.createDataFrame(products, schemas.RAW_PRODUCTS))
    return models_from_raw(raw)


def test_staging_keeps_expected_rows(spark):
    m = build(spark)
    assert sorted(r[0] for r in m.stg_customers.select("customer_id").collect()) == ["C1", "C2", "C4", "C5"]
    assert sorted(r[0] for r in m.stg_products.select("product_id").collect()) == ["P1", "P2"]
    assert m.stg_orders.count() == 10
    c1 = m.stg_customers.where("customer_id = 'C1'").first()
    assert (c1.customer_name, c1.email, c1.country) == ("Ada", "ada@example.com", "DE")


def test_fact_values(spark):
    fct = {r.order_id: r for r in build(spark).fct_orders.collect()}
    expected = {
        "O1": (D("600.00"), D("600.00"), D("0.00"), "Ada"),
        "O2": (D("400.00"), D("300.00"), D("100.00"), "Ada"),
        "O3": (D("0.00"), D("25.00"), D("0.00"), "Bo"),
        "O4": (D("300.00"), D("12.50"), D("287.50"), "Bo"),
        "O5": (D("50.00"), None, None, None),
        "O6": (D("0.00"), D("100.00"), D("100.00"), "Ed"),
        "O7": (D("299.99"), D("300.00"), D("0.01"), "Ed"),
        "O8": (D("0.00"), None, None, None),
        "O9": (D("0.00"), D("12.50"), D("2.50"), None),
        "O10": (D("0.00"), D("100.00"), D("0.00"), "Ada"),
    }
    assert set(fct) == set(expected)
    for oid, (rev, exp, disc, name) in expected.items():
        r = fct[oid]
        assert (r.revenue, r.expected_amount, r.amount_discrepancy, r.customer_name) == (rev, exp, disc, name), oid


def test_customer_dimension(spark):
    dim = {r.customer_id: r for r in build(spark).dim_customers().collect()}
    assert set(dim) == {"C1", "C2", "C4", "C5"}
    c1, c2, c4, c5 = dim["C1"], dim["C2"], dim["C4"], dim["C5"]
    assert (c1.total_orders, c1.lifetime_value, c1.avg_order_value) == (3, D("1000.00"), D("366.666667"))
    assert (c1.first_order_date, c1.last_order_date) == (dt.date(2024, 3, 1), dt.date(2024, 3, 12))
    assert (c1.refunded_orders, c1.customer_segment) == (1, "high")
    assert (c2.total_orders, c2.lifetime_value, c2.avg_order_value, c2.cancelled_orders,
            c2.customer_segment) == (2, D("300.00"), D("162.500000"), 1, "medium")
    assert (c4.total_orders, c4.lifetime_value, c4.avg_order_value, c4.first_order_date,
            c4.customer_segment) == (0, D("0.00"), D("0.000000"), None, "low")
    assert (c5.lifetime_value, c5.avg_order_value, c5.customer_segment) == (D("299.99"), D("149.995000"), "low")


def test_daily_kpis(spark):
    rows = build(spark).agg_daily_kpis().collect()
    assert [r.date.day for r in rows] == [12, 11, 10, 5, 4, 3, 2, 1]
    by = {r.date.day: r for r in rows}
    expect = {
        1: (3, 2, "1000.00", "341.666667", 11, 1, 0, 0, "33.33", "1000.000000", "3.000000"),
        2: (1, 1, "300.00", "300.000000", 1, 0, 0, 0, "0.00", "650.000000", "2.000000"),
        3: (1, 1, "50.00", "50.000000", 1, 0, 0, 0, "0.00", "450.000000", "1.666667"),
        4: (1, 1, "0.00", "0.000000", 1, 0, 0, 0, "0.00", "337.500000", "1.500000"),
        5: (1, 1, "299.99", "299.990000", 3, 0, 0, 0, "0.00", "329.998000", "1.400000"),
        10: (1, 1, "0.00", "80.000000", 0, 0, 0, 0, "0.00", "274.998333", "1.333333"),
        11: (1, 0, "0.00", "10.000000", 1, 0, 0, 1, "0.00", "235.712857", "1.285714"),
        12: (1, 1, "0.00", "100.000000", 1, 0, 1, 0, "0.00", "92.855714", "1.000000"),
    }
    for day, e in expect.items():
        r = by[day]
        got = (r.total_orders, r.unique_customers, str(r.total_revenue), str(r.avg_order_value),
               r.total_items_sold, r.cancelled_orders, r.refunded_orders, r.pending_orders,
               str(r.cancellation_rate_pct), str(r.revenue_7d_avg), str(r.orders_7d_avg))
        assert got == e, day


def test_fact_revenue_exceeds_lifetime_value_of_kept_customers(spark):
    m = build(spark)
    fact_rev = m.fct_orders.agg({"revenue": "sum"}).first()[0]
    ltv = m.dim_customers().agg({"lifetime_value": "sum"}).first()[0]
    assert (fact_rev, ltv) == (D("1649.99"), D("1599.99"))
    daily = m.daily_totals().agg({"total_revenue": "sum"}).first()[0]
    assert daily == fact_rev


def test_checks_on_fixture(spark):
    m = build(spark)
    raw_c = m.raw.customers
    assert checks.unique(raw_c, "email").count() == 0
    dup = checks.unique(m.stg_customers, "email").collect()
    assert [(r.value, r.n_records) for r in dup] == [("ada@example.com", 2)]
    raw_bad = {r.value for r in checks.accepted_values(m.raw.orders, "status", checks.ORDER_STATUSES).collect()}
    assert raw_bad == {" Completed ", "UNKNOWN"}
    stg_bad = {r.value for r in checks.accepted_values(m.stg_orders, "status", checks.ORDER_STATUSES).collect()}
    assert stg_bad == {"unknown"}
    assert checks.in_range(m.raw.products, "price", 0, 100_000).count() == 0
    assert checks.not_null(m.raw.products, "price").count() == 1
    kpis = m.agg_daily_kpis()
    days = sorted(r.date.day for r in checks.zero_revenue_days(kpis, dt.date(2024, 3, 11), 7).collect())
    assert days == [4, 10, 11, 12]
    days = sorted(r.date.day for r in checks.zero_revenue_days(kpis, dt.date(2024, 3, 12), 7).collect())
    assert days == [10, 11, 12]
    assert checks.row_count_check(m.fct_orders, "marts.fct_orders", "row_count", 9).first().status == "pass"
    assert checks.row_count_check(m.fct_orders, "marts.fct_orders", "row_count", 10).first().status == "fail"


def test_repeated_customer_multiplies_fact(spark):
    m = build(spark, customers=CUSTOMERS + [CUSTOMERS[1]])
    assert m.fct_orders.count() == 12
    c2 = m.dim_customers().where("customer_id = 'C2'").collect()
    assert [(r.total_orders, r.lifetime_value) for r in c2] == [(4, D("600.00"))] * 2


def test_null_order_date_row(spark):
    extra = ("O11", "C2", None, "completed", D("5.00"), "P2", 1, "FR", LOAD)
    kpis = build(spark, orders=ORDERS + [extra]).agg_daily_kpis().collect()
    assert kpis[0].date is None
    # The NULL-date row is last in the window order, so it averages with the
    # 6 latest days: (5.00 + 0 + 0 + 0 + 299.99 + 0 + 50.00) / 7.
    assert kpis[0].revenue_7d_avg == D("50.712857")
    assert kpis[0].total_orders == 1


def test_cancellation_rate_exact_rounding(spark):
    rows = [(f"X{i}", "C2", ts((3, 20)), "cancelled" if i < 23 else "completed", D("1.00"), "P2", 1, "FR", LOAD)
            for i in range(160)]
    r = build(spark, orders=rows).daily_totals().first()
    assert str(r.cancellation_rate_pct) == "14.38"


def test_status_with_tab_is_not_trimmed(spark):
    rows = [("T1", "C2", ts((3, 20)), "completed\t", D("9.00"), "P2", 1, "FR", LOAD)]
    r = build(spark, orders=rows).fct_orders.first()
    assert (r.status, r.revenue) == ("completed\t", D("0.00"))


@pytest.mark.parametrize("bad,ok", [(2, True), (3, False)])
def test_mostly_threshold(spark, bad, ok):
    amounts = [D("100000.01")] * bad + [D("5.00")] * (100 - bad)
    rows = [(f"M{i}", "C1", ts((3, 1)), "completed", a, "P1", 1, "DE", LOAD) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, schemas.RAW_ORDERS)
    chk = suites.Check(suites.EXPECT_BETWEEN, "t", "amount", {"lo": 0, "hi": 100_000, "mostly": "0.98"})
    r = suites.run_suite(suites.Suite("s", (chk,)), {"t": df}).first()
    assert (r.failures, r.success) == (bad, ok)


def test_no_orders(spark):
    m = build(spark, orders=[])
    assert m.fct_orders.count() == 0
    assert m.agg_daily_kpis().count() == 0
    assert {r.customer_segment for r in m.dim_customers().collect()} == {"low"}
    card = reports.kpi_cards(m.agg_daily_kpis()).collect()
    assert len(card) == 1 and card[0].revenue == 0 and card[0].orders == 0
    assert card[0].revenue_label == "€0" and card[0].cancel_label == "0.0%"
    assert checks.row_count_check(m.fct_orders, "marts.fct_orders").first().status == "fail"


def test_suites_have_declared_sizes(spark):
    from ordermart.operators.suites import ingest_suite, marts_suite, sources_suite, staging_suite
    assert [len(s.checks) for s in (ingest_suite(), sources_suite(), staging_suite(),
                                    marts_suite(dt.date(2024, 3, 12)))] == [10, 18, 13, 16]


def test_missing_column_fails_its_check(spark):
    df = spark.createDataFrame([(1,)], "a int")
    res = suites.run_suite(suites.Suite("s", (suites.Check(suites.NOT_NULL, "t", "b"),
                                               suites.Check(suites.COLUMN_EXISTS, "t", "b"))), {"t": df})
    assert [r.success for r in res.collect()] == [False, False]


def test_orders_without_a_key_are_dealt_out_and_match_nothing(spark):
    from ordermart.operators.joins import dimension_join
    big = spark.createDataFrame([(i, None if i % 2 else "a") for i in range(200)], "n int, k string")
    small = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("", 4)], "k string, v int")
    joined = dimension_join(big, small, "k", spread_by="n")
    assert joined.columns == ["n", "k", "v"]
    assert sorted((r.k or "", r.v or 0) for r in joined.collect()) == [("", 0)] * 100 + [("a", 1)] * 100 + [("a", 2)] * 100
