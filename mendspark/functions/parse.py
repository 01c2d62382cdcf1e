"""Strict conversions of text fields that never fail the job.

Spark runs in ANSI mode, where a failing ``cast`` aborts the query; these helpers return NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ISO_DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """The text as a date when it is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    well_formed = text.rlike(ISO_DATE_TEXT) & (F.date_format(parsed, "yyyy-MM-dd") == text)
    return F.when(well_formed, parsed)


def strict_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Surrounding white space ignored, a plain decimal with an optional leading minus and at most
    ``scale`` fraction digits as ``decimal(precision, scale)``; anything else (or an overflow) is NULL."""
    trimmed = F.regexp_replace(text, "^\\s+|\\s+$", "")
    pattern = "^-?[0-9]+(\\.[0-9]{1,%d})?$" % scale if scale else "^-?[0-9]+$"
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(DecimalType(precision, scale)))
