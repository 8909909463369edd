"""Exact decimal arithmetic for money, means and rates.

Spark's ``avg`` and integer ``/`` go through doubles; the marts instead
round exact decimal quotients half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_TYPE = "decimal(24,6)"
COUNT_DECIMAL = "decimal(20,0)"


def exact_mean(total: Column, n: Column, result_type: str = MEAN_TYPE) -> Column:
    """``total / n`` rounded half away from zero to the scale of ``result_type``.

    ``total`` must be a decimal. Spark divides decimals exactly to at least
    eight places and then rounds half up; the second rounding can only
    differ from a single exact rounding when ``n`` exceeds 10**7 for eight
    places (10**15 for twenty), far beyond any group here. ``n`` of 0 gives
    NULL.
    """
    return F.try_divide(total, n.cast(COUNT_DECIMAL)).cast(result_type)


def percent_rounded(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 places.

    Computed on integers, (20000*part + whole) div (2*whole) hundredths, so
    the rounding is exact for any count (23 of 160 gives 14.38, not 14.37).
    Only meaningful for ``part >= 0``; NULL when ``whole`` is 0.
    """
    num = part.cast("decimal(38,0)") * F.lit(20000) + whole.cast("decimal(38,0)")
    den = whole.cast("decimal(38,0)") * F.lit(2)
    # num - num % den is an exact multiple of den, so this quotient is exact.
    hundredths = F.when(whole > 0, ((num - num % den) / den).cast("decimal(38,0)"))
    return (hundredths / F.lit(100)).cast("decimal(5,2)")


def money(c: Column) -> Column:
    """Cast to the money type of the raw tables, ``decimal(10,2)``."""
    return c.cast("decimal(10,2)")


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0, never NULL, when none are."""
    return F.count(F.when(cond, F.lit(1)))
