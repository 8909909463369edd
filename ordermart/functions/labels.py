"""Display labels for the dashboard's headline cards.

Numbers get comma thousands separators and are rounded half to even, as
``format_number`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EURO = "€"


def euro_label(c: Column, places: int) -> Column:
    """``'€12,346'`` style money label."""
    return F.concat(F.lit(EURO), F.format_number(c, places))


def count_label(c: Column) -> Column:
    """``'1,234'`` style count label."""
    return F.format_number(c, 0)


def percent_label(c: Column, places: int = 1) -> Column:
    """``'14.4%'`` style rate label for a value already in percent."""
    return F.concat(F.format_number(c, places), F.lit("%"))
