"""Parsing of headerless CSV deliveries held as lines.

Each delivery file is named ``<kind>/<delivery date>/<file>`` where kind is
``orders``, ``customers`` or ``products``. All files sharing a delivery date
form one *batch*, and a batch loads all-or-nothing: one bad line of any kind
rejects the whole batch.

Parsing is JVM-side: one regular expression cuts a line into its fields, which
are well formed exactly if they make up the whole line again, so no Python runs
per line. An empty unquoted field is NULL, ``""`` is the empty string, doubled
quotes inside a quoted field become one, and spaces are kept.

The batch verdict is a tiny aggregation (one row per delivery date), joined
back to the lines; a whole batch is never gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.moments import stamp
from ordermart.schemas import RAW_LENGTH_LIMITS

# A field is either quoted (inner quotes doubled) or an unquoted run without
# commas or quotes. Possessive repeats keep the matcher from backtracking, whose
# stack a long field would exhaust.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

# Columns of each delivery kind, in file order (the raw table without loaded_at).
KIND_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "orders": [("order_id", "string"), ("customer_id", "string"),
               ("order_date", "timestamp_ntz"), ("status", "string"),
               ("amount", "decimal(10,2)"), ("product_id", "string"),
               ("quantity", "int"), ("country", "string")],
    "customers": [("customer_id", "string"), ("name", "string"), ("email", "string"),
                  ("signup_date", "timestamp_ntz"), ("country", "string")],
    "products": [("product_id", "string"), ("name", "string"), ("category", "string"),
                 ("price", "decimal(10,2)")],
}
KINDS = tuple(KIND_COLUMNS)


def kind_of(file_name: Column) -> Column:
    return F.split(file_name, "/").getItem(0)


def batch_date_of(file_name: Column) -> Column:
    return F.try_to_date(F.split(file_name, "/").getItem(1), "yyyy-MM-dd")


def parse_fields(line: Column) -> tuple[Column, Column]:
    """``(fields, complete)``: the raw field texts and whether they make up the line."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return fields, F.array_join(fields, ",") == line


def field_value(raw: Column) -> Column:
    """The text of a raw field: NULL if empty, without its quotes if quoted."""
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), inner).when(raw != "", raw)


def _typed(text: Column, type_name: str) -> tuple[Column, Column]:
    """``(value, bad)``: the typed value and whether a non-NULL text failed."""
    if type_name == "string":
        return text, F.lit(False)
    if type_name == "timestamp_ntz":
        v = text.try_cast("timestamp_ntz")
        bad = text.isNotNull() & (~text.rlike(TIMESTAMP_TEXT) | v.isNull())
        return F.when(~bad, v), bad
    if type_name == "int":
        v = F.trim(text).try_cast("int")
        bad = text.isNotNull() & (~text.rlike(INTEGER_TEXT) | v.isNull())
        return F.when(~bad, v), bad
    if type_name.startswith("decimal"):
        v = text.try_cast(type_name)
        # A third decimal place does not fit: it is an error, not to be rounded away.
        bad = text.isNotNull() & (v.isNull() | (v != text.try_cast("decimal(38,18)")))
        return v, bad
    raise ValueError(type_name)


def _cut(lines: DataFrame) -> DataFrame:
    fields, complete = parse_fields(F.col("line"))
    return lines.select(
        batch_date_of(F.col("file_name")).alias("batch_date"), kind_of(F.col("file_name")).alias("kind"),
        "file_name", "line_no", "line", fields.alias("fields"), complete.alias("complete"))


def _judge(kind: str) -> tuple[list[Column], Column, Column]:
    """``(typed values, bad_parse, bad_length)`` of a cut line of the given kind."""
    columns, limits = KIND_COLUMNS[kind], RAW_LENGTH_LIMITS[kind]
    bad_parse = ~F.col("complete") | (F.size("fields") != len(columns))
    values, bad_length = [], F.lit(False)
    for i, (name, type_name) in enumerate(columns):
        text = F.when(F.col("complete"), field_value(F.get("fields", F.lit(i))))
        value, bad = _typed(text, type_name)
        values.append(value.alias(name))
        bad_parse = bad_parse | bad
        if name in limits:
            bad_length = bad_length | (F.coalesce(F.length(text), F.lit(0)) > limits[name])
    return values, bad_parse, bad_length


def parse_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of every line of one kind, with per-line verdicts.

    Columns: batch_date, file_name, line_no, the kind's fields, then
    ``bad_parse`` (wrong field count, bad quoting or a value that does not
    parse) and ``bad_length`` (a text longer than the raw table allows).
    """
    values, bad_parse, bad_length = _judge(kind)
    return _cut(lines.where(kind_of(F.col("file_name")) == kind)).select(
        "batch_date", "file_name", "line_no", *values, bad_parse.alias("bad_parse"), bad_length.alias("bad_length"))


def judged_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of every line of one kind with the reason to refuse it, NULL for a good line.

    Columns: batch_date, file_name, line_no, line, the kind's fields, reason. A line
    is refused if it does not parse, has a text longer than the raw table allows,
    lacks its id, or lies in a folder whose name is no delivery date.
    """
    values, bad_parse, bad_length = _judge(kind)
    judged = _cut(lines.where(kind_of(F.col("file_name")) == kind)).select(
        "batch_date", "file_name", "line_no", "line", *values, bad_parse.alias("bad_parse"), bad_length.alias("bad_length"))
    reason = (F.when(F.col("batch_date").isNull(), "no delivery date").when(F.col("bad_parse"), "does not parse")
              .when(F.col("bad_length"), "too long").when(F.col(KIND_COLUMNS[kind][0][0]).isNull(), "no id"))
    return judged.withColumn("reason", reason).drop("bad_parse", "bad_length")


def batch_verdicts(lines: DataFrame) -> DataFrame:
    """One row per batch: line counts per kind and whether any line is bad.

    Columns: batch_date, orders_lines, customers_lines, products_lines,
    parse_ok (every line parses), conform_ok (also within length limits).
    All kinds are judged in one scan.
    """
    bad_parse = bad = F.lit(False)
    for kind in KINDS:
        _, parse, length = _judge(kind)
        is_kind = F.col("kind") == kind
        bad_parse, bad = bad_parse | (is_kind & parse), bad | (is_kind & (parse | length))
    judged = _cut(lines).where(F.col("kind").isin(*KINDS)).select("batch_date", "kind", bad_parse.alias("bad_parse"), bad.alias("bad"))
    return judged.groupBy("batch_date").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in KINDS],
        (~F.max("bad_parse")).alias("parse_ok"), (~F.max("bad")).alias("conform_ok"))


def load_kind(lines: DataFrame, kind: str, conform: bool = False) -> DataFrame:
    """Typed rows of one kind from every batch in which no line is bad.

    With ``conform`` the length limits of the raw tables also reject a batch.
    """
    verdict = batch_verdicts(lines)
    ok_col = "conform_ok" if conform else "parse_ok"
    good = verdict.where(F.col(ok_col)).select("batch_date")
    rows = parse_kind(lines, kind).drop("bad_parse", "bad_length")
    return rows.join(good, "batch_date", "left_semi")


def conform(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Add the load timestamp, one value for the whole load."""
    return rows.withColumn("loaded_at", stamp(now))
