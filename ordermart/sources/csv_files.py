"""CSV lines in the load format: headerless, NULL as an empty field.

Inner quotes are doubled, the empty string is ``""``, white space stays, and
timestamps have microseconds. A value with a comma, quote or line break is
quoted, so one row is one record even where it spans several lines of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_CSV_COLUMNS = ["order_id", "customer_id", "order_date", "status", "amount",
                     "product_id", "quantity", "country"]


def csv_field(value: Column, type_name: str) -> Column:
    """One field of a line."""
    text = value.cast("string")
    if type_name == "timestamp_ntz":  # the cast leaves out trailing zeros
        text = F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike('[,"\\n\\r]'), quoted).otherwise(text)


def csv_lines(df: DataFrame) -> DataFrame:
    """``line`` for every row of ``df``, with all its columns in order."""
    return df.select(F.concat_ws(",", *(csv_field(F.col(name), kind) for name, kind in df.dtypes)).alias("line"))


def write_orders_csv(orders: DataFrame, folder: str) -> DataFrame:
    """Write raw orders, without loaded_at, as text files; returns the lines."""
    lines = csv_lines(orders.select(*ORDER_CSV_COLUMNS))
    lines.write.mode("errorifexists").text(folder)
    return lines
