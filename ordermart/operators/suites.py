"""Check suites: many checks over several tables, one result row per check.

The runner never issues one query per check. For each table it builds

* one global aggregation holding every row-level metric (NULL counts,
  out-of-range rows, values outside a set, row counts), i.e. one scan, and
* one ``groupBy(column).count()`` per column that needs value frequencies
  (uniqueness, accepted values, unique proportion), shared by all checks
  on that column; its partial aggregation runs map-side.

Each of these yields a single row of metrics that ``inline`` turns into one
result row per check; the pieces are unioned, so a suite is one small,
bounded DataFrame that callers may collect.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermart.functions.numeric import count_where
from ordermart.operators.checks import (
    CUSTOMER_SEGMENTS,
    ORDER_STATUSES,
    out_of_range,
    outside_values,
    zero_revenue_condition,
)
from ordermart.schemas import SUITE_RESULT

# Model checks (failures = offending rows or values).
NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
IN_RANGE = "in_range"
ZERO_REVENUE_DAYS = "zero_revenue_days"
# Ingest expectations (metrics and a success flag).
ROW_COUNT_BETWEEN = "row_count_between"
COLUMN_EXISTS = "column_exists"
EXPECT_NOT_NULL = "expect_not_null"
EXPECT_UNIQUE = "expect_unique"
EXPECT_IN_SET = "expect_in_set"
EXPECT_BETWEEN = "expect_between"
EXPECT_UNIQUE_PROPORTION = "expect_unique_proportion"

_GROUPED = {UNIQUE, ACCEPTED_VALUES, EXPECT_UNIQUE, EXPECT_UNIQUE_PROPORTION}
_LABELS = {
    EXPECT_NOT_NULL: "not_null",
    EXPECT_UNIQUE: "unique",
    EXPECT_IN_SET: "in_set",
    EXPECT_BETWEEN: "between",
    EXPECT_UNIQUE_PROPORTION: "unique_proportion",
}


@dataclass(frozen=True)
class Check:
    """One declarative check of a column (or of a whole table)."""

    kind: str
    table: str
    column: str | None = None
    params: Mapping = field(default_factory=dict)

    @property
    def label(self) -> str:
        return _LABELS.get(self.kind, self.kind)


@dataclass(frozen=True)
class Suite:
    name: str
    checks: tuple[Check, ...]


def _dec(v) -> Column:
    return F.lit(Decimal(str(v)))


def _row(suite: str, chk: Check, element=None, missing=None, failures=None,
         observed=None, success=None) -> Column:
    def val(x, t):
        return (x if isinstance(x, Column) else F.lit(x)).cast(t)
    return F.struct(
        F.lit(suite).alias("suite"),
        F.lit(chk.table).alias("table_name"),
        F.lit(chk.label).alias("check_name"),
        F.lit(chk.column).cast("string").alias("column_name"),
        val(element, "long").alias("element_count"),
        val(missing, "long").alias("missing_count"),
        val(failures, "long").alias("failures"),
        val(observed, "double").alias("observed_value"),
        val(success, "boolean").alias("success"),
    )


def _mostly_ok(good: Column, nonnull: Column, mostly) -> Column:
    """At least ``mostly`` of the non-NULL values pass, compared exactly."""
    return (nonnull == 0) | (good.cast("decimal(38,0)") >= _dec(mostly) * nonnull.cast("decimal(38,0)"))


def _row_level(suite: str, columns: Sequence[str], checks: Sequence[Check]) -> tuple[list[Column], list[Column]]:
    """``(metrics, rows)``: aggregates over one table, and a result row per check made of them."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    structs = []
    n = F.col("n")
    for i, chk in enumerate(checks):
        col = chk.column
        if col is not None and col not in columns:
            structs.append(_row(suite, chk, success=False))
            continue
        if chk.kind == COLUMN_EXISTS:
            structs.append(_row(suite, chk, success=True))
            continue
        if chk.kind == ROW_COUNT_BETWEEN:
            lo, hi = chk.params.get("lo", 1), chk.params.get("hi", 10_000_000)
            structs.append(_row(suite, chk, element=n, observed=n,
                                success=(n >= lo) & (n <= hi)))
            continue
        nulls = F.col(f"m{i}_null")
        aggs.append(count_where(F.col(col).isNull()).alias(f"m{i}_null"))
        bad = F.col(f"m{i}_bad")
        if chk.kind in (NOT_NULL,):
            structs.append(_row(suite, chk, n, nulls, nulls, None, nulls == 0))
        elif chk.kind == EXPECT_NOT_NULL:
            structs.append(_row(suite, chk, n, nulls, None, None, nulls == 0))
        elif chk.kind in (IN_RANGE, EXPECT_BETWEEN):
            aggs.append(count_where(out_of_range(col, chk.params["lo"], chk.params["hi"]))
                        .alias(f"m{i}_bad"))
            if chk.kind == IN_RANGE:
                ok = bad == 0
            else:
                ok = _mostly_ok(n - nulls - bad, n - nulls, chk.params.get("mostly", 1))
            structs.append(_row(suite, chk, n, nulls, bad, None, ok))
        elif chk.kind == EXPECT_IN_SET:
            aggs.append(count_where(outside_values(col, chk.params["values"])).alias(f"m{i}_bad"))
            structs.append(_row(suite, chk, n, nulls, bad, None, bad == 0))
        elif chk.kind == ZERO_REVENUE_DAYS:
            aggs.append(count_where(zero_revenue_condition(chk.params["as_of"],
                                                           chk.params.get("days", 7)))
                        .alias(f"m{i}_bad"))
            structs.append(_row(suite, chk, n, nulls, bad, None, bad == 0))
        else:
            raise ValueError(f"unknown check kind {chk.kind}")
    return aggs, structs


def _needs_groups(check: Check, columns: Sequence[str]) -> bool:
    return check.kind in _GROUPED and check.column in columns


def watch_rows(suite: Suite, table: str, df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with the row-level checks of ``table`` measured by whatever action runs on it.

    ``run_suite`` takes the observation in place of a scan of its own.
    """
    observation = Observation()
    metrics, _ = _row_level(suite.name, df.columns, [c for c in suite.checks if c.table == table and not _needs_groups(c, df.columns)])
    return df.observe(observation, *metrics), observation


def _grouped_piece(suite: str, df: DataFrame, column: str,
                   checks: Sequence[Check], by: Sequence[str] = ()) -> DataFrame:
    """Frequency-based checks of one column: one shared ``groupBy``."""
    freq = df.groupBy(*by, F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    v, c = F.col("v"), F.col("c")
    aggs: list[Column] = [
        F.sum(c).alias("n"),
        F.coalesce(F.sum(F.when(v.isNull(), c)), F.lit(0)).alias("nulls"),
        count_where(v.isNotNull() & (c > 1)).alias("dup_values"),
        F.coalesce(F.sum(F.when(v.isNotNull() & (c > 1), c)), F.lit(0)).alias("dup_rows"),
        count_where(v.isNotNull()).alias("distinct_values"),
    ]
    structs = []
    n, nulls = F.coalesce(F.col("n"), F.lit(0)), F.col("nulls")
    for i, chk in enumerate(checks):
        if chk.kind == UNIQUE:
            d = F.col("dup_values")
            structs.append(_row(suite, chk, n, nulls, d, None, d == 0))
        elif chk.kind == EXPECT_UNIQUE:
            d = F.col("dup_rows")
            structs.append(_row(suite, chk, n, nulls, d, None, d == 0))
        elif chk.kind == ACCEPTED_VALUES:
            aggs.append(count_where(v.isNotNull() & ~v.isin(list(chk.params["values"])))
                        .alias(f"bad{i}"))
            b = F.col(f"bad{i}")
            structs.append(_row(suite, chk, n, nulls, b, None, b == 0))
        elif chk.kind == EXPECT_UNIQUE_PROPORTION:
            nonnull = n - nulls
            dv = F.col("distinct_values")
            observed = F.when(nonnull > 0, dv.cast("double") / nonnull.cast("double")).otherwise(F.lit(0.0))
            ok = F.when(nonnull > 0,
                        dv.cast("decimal(38,0)") >= _dec(chk.params.get("lo", 0.99)) * nonnull.cast("decimal(38,0)")
                        ).otherwise(F.lit(0) >= _dec(chk.params.get("lo", 0.99)))
            structs.append(_row(suite, chk, n, nulls, None, observed, ok))
        else:
            raise ValueError(f"unknown grouped check kind {chk.kind}")
    return freq.groupBy(*by).agg(*aggs).select(*by, F.inline(F.array(*structs)))


def run_suite(suite: Suite, tables: Mapping[str, DataFrame], watched: Mapping[str, Observation] | None = None,
              by: Sequence[str] = ()) -> DataFrame:
    """Run every check of ``suite``; ``tables`` maps table labels to data.

    The row-level checks of ``watched`` tables were measured when those were written
    (see ``watch_rows``); only checks of value frequencies read them again.

    Result columns: suite, table_name, check_name, column_name,
    element_count, missing_count, failures, observed_value, success. A check
    on a missing column yields a failed row.

    With ``by`` the rows that share these columns are checked as a table of their own, all
    in the same scans; the columns come first in the result.
    """
    pieces: list[DataFrame] = []
    order: list[tuple[str, str, str | None]] = []
    by_table: dict[str, list[Check]] = {}
    for chk in suite.checks:
        by_table.setdefault(chk.table, []).append(chk)
        order.append((chk.table, chk.label, chk.column))
    for table, checks in by_table.items():
        df = tables[table]
        scalar = [c for c in checks if not _needs_groups(c, df.columns)]
        grouped: dict[str, list[Check]] = {}
        for c in checks:
            if _needs_groups(c, df.columns):
                grouped.setdefault(c.column, []).append(c)
        if scalar:
            metrics, rows = _row_level(suite.name, df.columns, scalar)
            found = watched[table].get if watched and table in watched else None
            if found:
                measured = df.sparkSession.createDataFrame([tuple(found.values())], ", ".join(f"`{name}` long" for name in found))
            else:
                measured = df.groupBy(*by).agg(*metrics)
            pieces.append(measured.select(*by, F.inline(F.array(*rows))))
        for column, cs in grouped.items():
            pieces.append(_grouped_piece(suite.name, df, column, cs, by))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.select(*by, *(F.col(f.name).cast(f.dataType) for f in SUITE_RESULT.fields))


def failed_checks(results: DataFrame) -> DataFrame:
    """Failed-check count per table of a suite result."""
    return results.groupBy("table_name").agg(count_where(~F.col("success")).alias("failed_checks"))


# ---------------------------------------------------------- the four suites
def ingest_suite() -> Suite:
    """The ten expectations validated on raw orders after each load."""
    t = "raw.orders"
    return Suite("ingest", (
        Check(ROW_COUNT_BETWEEN, t, None, {"lo": 1, "hi": 10_000_000}),
        Check(COLUMN_EXISTS, t, "order_id"),
        Check(EXPECT_NOT_NULL, t, "order_id"),
        Check(EXPECT_NOT_NULL, t, "customer_id"),
        Check(EXPECT_NOT_NULL, t, "order_date"),
        Check(EXPECT_UNIQUE, t, "order_id"),
        Check(EXPECT_IN_SET, t, "status", {"values": ORDER_STATUSES}),
        Check(EXPECT_BETWEEN, t, "amount", {"lo": 0, "hi": 100_000, "mostly": "0.98"}),
        Check(EXPECT_BETWEEN, t, "quantity", {"lo": 1, "hi": 1_000, "mostly": 1}),
        Check(EXPECT_UNIQUE_PROPORTION, t, "order_id", {"lo": "0.99"}),
    ))


def sources_suite() -> Suite:
    """The 18 checks declared on the raw tables."""
    o, c, p = "raw.orders", "raw.customers", "raw.products"
    return Suite("sources", (
        *(Check(NOT_NULL, o, col) for col in
          ("order_id", "customer_id", "order_date", "status", "amount", "quantity")),
        Check(UNIQUE, o, "order_id"),
        Check(ACCEPTED_VALUES, o, "status", {"values": ORDER_STATUSES}),
        Check(IN_RANGE, o, "amount", {"lo": 0, "hi": 100_000}),
        Check(IN_RANGE, o, "quantity", {"lo": 1, "hi": 1_000}),
        Check(NOT_NULL, c, "customer_id"), Check(UNIQUE, c, "customer_id"),
        Check(NOT_NULL, c, "email"), Check(UNIQUE, c, "email"),
        Check(NOT_NULL, p, "product_id"), Check(NOT_NULL, p, "price"),
        Check(UNIQUE, p, "product_id"),
        Check(IN_RANGE, p, "price", {"lo": 0, "hi": 100_000}),
    ))


def staging_suite() -> Suite:
    """The 13 checks declared on the staged tables."""
    o, c, p = "staging.stg_orders", "staging.stg_customers", "staging.stg_products"
    return Suite("staging", (
        *(Check(NOT_NULL, o, col) for col in ("order_id", "customer_id", "amount", "order_date")),
        Check(UNIQUE, o, "order_id"),
        Check(ACCEPTED_VALUES, o, "status", {"values": ORDER_STATUSES}),
        Check(NOT_NULL, c, "customer_id"), Check(UNIQUE, c, "customer_id"),
        Check(NOT_NULL, c, "email"), Check(UNIQUE, c, "email"),
        Check(NOT_NULL, p, "product_id"), Check(UNIQUE, p, "product_id"),
        Check(IN_RANGE, p, "unit_price", {"lo": 0, "hi": 100_000}),
    ))


def marts_suite(as_of: dt.date) -> Suite:
    """The 15 mart checks plus the zero-revenue test of recent days."""
    f, d, k = "marts.fct_orders", "marts.dim_customers", "marts.agg_daily_kpis"
    return Suite("marts", (
        *(Check(NOT_NULL, f, col) for col in ("order_id", "customer_id", "order_date")),
        Check(UNIQUE, f, "order_id"),
        Check(ACCEPTED_VALUES, f, "status", {"values": ORDER_STATUSES}),
        Check(IN_RANGE, f, "amount", {"lo": 0, "hi": 100_000}),
        Check(IN_RANGE, f, "revenue", {"lo": 0, "hi": 100_000}),
        Check(NOT_NULL, d, "customer_id"), Check(UNIQUE, d, "customer_id"),
        Check(ACCEPTED_VALUES, d, "customer_segment", {"values": CUSTOMER_SEGMENTS}),
        Check(IN_RANGE, d, "lifetime_value", {"lo": 0, "hi": 1_000_000}),
        Check(NOT_NULL, k, "date"), Check(UNIQUE, k, "date"),
        Check(IN_RANGE, k, "total_revenue", {"lo": 0, "hi": 10_000_000}),
        Check(IN_RANGE, k, "cancellation_rate_pct", {"lo": 0, "hi": 100}),
        Check(ZERO_REVENUE_DAYS, k, "total_revenue", {"as_of": as_of, "days": 7}),
    ))
