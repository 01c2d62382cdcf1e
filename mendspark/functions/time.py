"""Time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), ts)


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000)).cast("bigint")


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")
