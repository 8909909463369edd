"""Synthetic customers, products and orders at any row count, for load tests.

Every value is a pure function of (seed, field, row number) through
``xxhash64``, so the same parameters give the same rows whatever the
partitioning or cluster size, and generation is embarrassingly parallel
(``spark.range``, no shuffle). Order keys are computed, not joined, so no
generated order is orphaned.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.moments import stamp

# Countries and categories of generated rows.
COUNTRIES = ["DE", "AT", "CH", "FR", "NL", "PL", "ES", "IT"]
CATEGORIES = ["Electronics", "Clothing", "Home & Garden", "Sports", "Books", "Toys"]
# Status weights: completed 3 of 6, pending, cancelled and refunded 1 of 6 each.
STATUS_BY_SIXTH = ["completed", "completed", "completed", "pending", "cancelled", "refunded"]
# Syllables invented names are built from.
SYLLABLES = ["al", "ba", "cor", "da", "el", "fen", "ga", "hal", "is", "jo", "ka", "lin",
             "mar", "no", "or", "pet", "quin", "ros", "sa", "tor", "ul", "ven", "wil", "yan"]
# Words product names are built from.
PRODUCT_WORDS = ["lamp", "chair", "kettle", "jacket", "racket", "novel", "puzzle", "speaker",
                 "blanket", "bottle", "helmet", "camera", "garden", "travel", "classic", "smart"]
MAIL_DOMAINS = ["mail.example", "post.example", "inbox.test"]


def _h(seed: int, field: str, idx: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), idx)


def _pick(seed: int, field: str, idx: Column, values: list[str]) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(_h(seed, field, idx), F.lit(len(values))) + 1).cast("int"))


def _uniform(seed: int, field: str, idx: Column, n: int) -> Column:
    """Integer in [0, n)."""
    return F.pmod(_h(seed, field, idx), F.lit(n))


def _word(seed: int, field: str, idx: Column) -> Column:
    return F.initcap(F.concat(_pick(seed, field + "1", idx, SYLLABLES),
                              _pick(seed, field + "2", idx, SYLLABLES)))


def _days_before(as_of: dt.datetime, days: Column) -> Column:
    return stamp(as_of) - F.make_dt_interval(days=days.cast("int"))


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", "i")


def generate_customers(spark: SparkSession, as_of: dt.datetime, n: int = 500,
                       seed: int = 42) -> DataFrame:
    """``n`` customers CUST-00001.. with name, e-mail, sign-up day and country."""
    i = F.col("i")
    first, last = _word(seed, "first", i), _word(seed, "last", i)
    return _ids(spark, n).select(
        F.format_string("CUST-%05d", i).alias("customer_id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.lower(F.concat(first, F.lit("."), last, _uniform(seed, "mailno", i, 1000).cast("string"),
                         F.lit("@"), _pick(seed, "domain", i, MAIL_DOMAINS))).alias("email"),
        _days_before(as_of, _uniform(seed, "signup", i, 731)).alias("signup_date"),
        _pick(seed, "country", i, COUNTRIES).alias("country"),
    )


def generate_products(spark: SparkSession, n: int = 80, seed: int = 42) -> DataFrame:
    """``n`` products PROD-0001.. with a title-cased name, category and price."""
    i = F.col("i")
    name = F.initcap(F.concat_ws(" ", _pick(seed, "adj", i, PRODUCT_WORDS),
                                 _pick(seed, "noun", i, PRODUCT_WORDS)))
    cents = F.lit(500) + _uniform(seed, "price", i, 49500)
    return _ids(spark, n).select(
        F.format_string("PROD-%04d", i).alias("product_id"),
        name.alias("name"),
        _pick(seed, "category", i, CATEGORIES).alias("category"),
        (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)").alias("price"),
    )


def generate_orders(spark: SparkSession, as_of: dt.datetime, n: int = 3000,
                    customers: int = 500, products: int = 80, seed: int = 42) -> DataFrame:
    """``n`` orders ORD-000001.. over ``customers`` customers and ``products`` products."""
    i = F.col("i")
    cents = F.lit(1000) + _uniform(seed, "amount", i, 99000)
    return _ids(spark, n).select(
        F.format_string("ORD-%06d", i).alias("order_id"),
        F.format_string("CUST-%05d", _uniform(seed, "customer", i, customers) + 1).alias("customer_id"),
        _days_before(as_of, _uniform(seed, "order_day", i, 366)).alias("order_date"),
        _pick(seed, "status", i, STATUS_BY_SIXTH).alias("status"),
        (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)").alias("amount"),
        F.format_string("PROD-%04d", _uniform(seed, "product", i, products) + 1).alias("product_id"),
        (_uniform(seed, "quantity", i, 10) + 1).cast("int").alias("quantity"),
        _pick(seed, "country", i, COUNTRIES).alias("country"),
    )


# ------------------------------------------------------------ exact samples
_BUCKETS = 4096
_SMALL = 100_000


def _big(v: int) -> Column:
    """An integer literal that may exceed the long range."""
    return F.lit(Decimal(v)).cast("decimal(20,0)")


def exact_sample_flag(df: DataFrame, key: str, seed: int, field: str, k: int,
                      flag: str) -> DataFrame:
    """Add boolean ``flag``: true on exactly ``k`` rows, chosen by a salted hash.

    The chosen rows are those with the ``k`` smallest (hash, key) pairs. The
    cut-off is found by counting rows per hash bucket (at most 4096 counts
    per round, never a sort of the table) and narrowing to the bucket that
    holds the cut-off until it holds at most 100,000 rows; only those are
    ranked. ``key`` must be unique.
    """
    u = (_h(seed, field, F.col(key)).cast("decimal(20,0)") + _big(2 ** 63)).alias("_u")
    base = df.select(F.col(key), u)
    lo, width, need = 0, 2 ** 64, k
    chosen = None
    while need > 0:
        in_range = base.where((F.col("_u") >= _big(lo)) & (F.col("_u") < _big(lo + width)))
        total = in_range.count()
        if total <= _SMALL or width <= _BUCKETS:
            ranked = in_range.orderBy("_u", key).limit(need).select(F.col(key))
            chosen = ranked
            break
        step = -(-width // _BUCKETS)
        counts = (in_range.groupBy(F.floor((F.col("_u") - _big(lo)) / _big(step)).alias("b"))
                  .count().orderBy("b").collect())
        before = 0
        for r in counts:
            if before + r["count"] >= need:
                lo, width, need = lo + int(r["b"]) * step, step, need - before
                break
            before += r["count"]
    cut = F.col("_u") < _big(lo)
    flagged = df.withColumn("_u", u).withColumn(flag, cut)
    if chosen is not None:
        chosen = chosen.withColumn("_pick", F.lit(True))
        flagged = (flagged.join(F.broadcast(chosen), on=key, how="left")
                   .withColumn(flag, F.col(flag) | F.coalesce(F.col("_pick"), F.lit(False)))
                   .drop("_pick"))
    return flagged.drop("_u")


def exact_count(rate: float | str, n: int) -> int:
    """``round(rate * n)``, halves rounded up."""
    return int((Decimal(str(rate)) * n).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def inject_defects(orders: DataFrame, n: int, null_amount: float | str = "0.02",
                   bad_status: float | str = "0.01", seed: int = 42) -> DataFrame:
    """Set exactly round(null_amount*n) amounts to NULL and exactly
    round(bad_status*n) statuses to 'UNKNOWN'; the two samples are drawn
    independently and may overlap. ``n`` is the row count of ``orders``."""
    cols = orders.columns
    df = exact_sample_flag(orders, "order_id", seed, "null_amount",
                           exact_count(null_amount, n), "_null_amount")
    df = exact_sample_flag(df, "order_id", seed, "bad_status",
                           exact_count(bad_status, n), "_bad_status")
    return df.select([
        F.when(F.col("_null_amount"), F.lit(None).cast("decimal(10,2)")).otherwise(F.col(c)).alias(c)
        if c == "amount" else
        F.when(F.col("_bad_status"), F.lit("UNKNOWN")).otherwise(F.col(c)).alias(c)
        if c == "status" else F.col(c)
        for c in cols])
