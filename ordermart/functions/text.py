"""String cleaning as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, no-break spaces and other white space are kept, so a status such
    as ``'completed\\t'`` stays distinct from ``'completed'``.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c)


def clean_lower(c: Column | str) -> Column:
    """Trim spaces, then lower-case (Unicode default case mapping)."""
    return F.lower(trim_spaces(c))


def clean_upper(c: Column | str) -> Column:
    """Trim spaces, then upper-case (Unicode default case mapping)."""
    return F.upper(trim_spaces(c))
