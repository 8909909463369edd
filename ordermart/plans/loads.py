"""Load jobs: CSV deliveries in, CSV exports out, raw tables refreshed.

Deliveries arrive as lines (``csv_lines``: file_name, line_no, line). These
jobs parse them with the declared raw schemas, reject whole batches that
hold a bad line, and publish accepted batches to a warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources import csv_files, csv_lines
from ordermart.sources.tables import read_source_table

# When the nightly load runs: the latest delivery is loaded on this morning.
NIGHTLY_LOAD_TIME = dt.datetime(2026, 7, 1, 2, 0, 0)


def _lines(spark, source_dir):
    return read_source_table(spark, source_dir, "csv_lines")


def csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines of every batch whose lines all parse."""
    return csv_lines.load_kind(_lines(spark, source_dir), "orders")


def csv_load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed customer lines of every batch whose lines all parse."""
    return csv_lines.load_kind(_lines(spark, source_dir), "customers")


def csv_load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed product lines of every batch whose lines all parse."""
    return csv_lines.load_kind(_lines(spark, source_dir), "products")


def conform_load(spark: SparkSession, source_dir: str,
                 now: dt.datetime = NIGHTLY_LOAD_TIME) -> DataFrame:
    """Order lines of every batch that parses and fits the raw length limits,
    stamped with one load time."""
    rows = csv_lines.load_kind(_lines(spark, source_dir), "orders", conform=True)
    return csv_lines.conform(rows, now)


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders as lines of headerless CSV, written as text files and returned."""
    from ordermart.session import scratch_folder
    folder = scratch_folder(spark, "csv-export")
    orders = read_source_table(spark, source_dir, "raw_orders")
    return csv_files.write_orders_csv(orders, folder)


# ------------------------------------------------------- reference SQL (DuckDB)
# The load format's rules, stated for DuckDB on their own.
_SQL_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_SQL_TIMESTAMP = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_SQL_INTEGER = r"\s*[+-]?\d+\s*"


def _kind_sql(kind: str, conform: bool) -> str:
    """DuckDB SQL re-deriving the typed rows of one kind with the same rules."""
    def parsed(k):
        cols = csv_lines.KIND_COLUMNS[k]
        pat = ','.join([_SQL_FIELD] * len(cols))
        fields, bads, lens = [], [], []
        limits = csv_lines.RAW_LENGTH_LIMITS[k]
        for i, (name, t) in enumerate(cols, start=1):
            raw = f"regexp_extract(line, '{pat}', {i})"
            text = (f"(case when not regexp_full_match(line, '{pat}') then null when {raw} = '' then null "
                    f"when starts_with({raw}, '\"') then replace({raw}[2:-2], '\"\"', '\"') else {raw} end)")
            if t == "string":
                fields.append(f"{text} as {name}")
            elif t == "timestamp_ntz":
                fields.append(f"try_cast({text} as timestamp) as {name}")
                bads.append(f"({text} is not null and (not regexp_full_match({text}, "
                            f"'{_SQL_TIMESTAMP}') or try_cast({text} as timestamp) is null))")
            elif t == "int":
                fields.append(f"try_cast(trim({text}) as integer) as {name}")
                bads.append(f"({text} is not null and (not regexp_full_match({text}, "
                            f"'{_SQL_INTEGER}') or try_cast(trim({text}) as integer) is null))")
            else:
                fields.append(f"try_cast({text} as {t}) as {name}")
                bads.append(f"({text} is not null and (try_cast({text} as {t}) is null "
                            f"or try_cast({text} as {t}) <> try_cast({text} as decimal(38,18))))")
            if name in limits:
                lens.append(f"coalesce(length({text}), 0) > {limits[name]}")
        bad = " or ".join([f"not regexp_full_match(line, '{pat}')"] + bads)
        lenbad = " or ".join(lens) if lens else "false"
        return (f"select try_strptime(split_part(file_name, '/', 2), '%Y-%m-%d')::date as batch_date, "
                f"file_name, line_no, {', '.join(fields)}, ({bad}) as bad_parse, ({lenbad}) as bad_length "
                f"from csv_lines where split_part(file_name, '/', 1) = '{k}'")

    verdict_col = "(bad_parse or bad_length)" if conform else "bad_parse"
    bad_batches = " union all ".join(
        f"select batch_date from ({parsed(k)}) where {verdict_col}" for k in csv_lines.KINDS)
    names = ", ".join(n for n, _ in csv_lines.KIND_COLUMNS[kind])
    return (f"select batch_date, file_name, line_no, {names} from ({parsed(kind)}) p "
            f"where batch_date is not null and batch_date not in "
            f"(select batch_date from ({bad_batches}) b where batch_date is not null)")


CSV_LOAD_SQL = _kind_sql("orders", conform=False)
CSV_LOAD_CUSTOMERS_SQL = _kind_sql("customers", conform=False)
CSV_LOAD_PRODUCTS_SQL = _kind_sql("products", conform=False)
CONFORM_LOAD_SQL = (f"select *, timestamp '{NIGHTLY_LOAD_TIME.isoformat(sep=' ')}' as loaded_at "
                    f"from ({_kind_sql('orders', conform=True)}) c")


def _csv_field_sql(x: str) -> str:
    return (f"(case when {x} is null then '' when {x} = '' then '\"\"' "
            f"when {x} like '%,%' or {x} like '%\"%' or {x} like '%' || chr(10) || '%' "
            f"or {x} like '%' || chr(13) || '%' "
            f"then '\"' || replace({x}, '\"', '\"\"') || '\"' else {x} end)")


CSV_EXPORT_SQL = f"""
select {_csv_field_sql('order_id')} || ',' || {_csv_field_sql('customer_id')} || ',' ||
       coalesce(strftime(order_date, '%Y-%m-%d %H:%M:%S.%f'), '') || ',' ||
       {_csv_field_sql('status')} || ',' || coalesce(cast(amount as varchar), '') || ',' ||
       {_csv_field_sql('product_id')} || ',' || coalesce(cast(quantity as varchar), '') || ',' ||
       {_csv_field_sql('country')} as line
from raw_orders
"""

