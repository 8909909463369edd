"""Timestamps without a time zone from Python values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def stamp(moment: dt.datetime) -> Column:
    """The wall-clock time of ``moment``, whatever the session's time zone.

    A Python datetime given to Spark directly is read in the zone of the driver
    process and shifted to that of the session; text is not.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
