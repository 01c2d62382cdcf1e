"""Typed loading of price sheets that arrive as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendspark.functions.parse import strict_date, strict_decimal


def parse_price_sheet(price_rev: DataFrame) -> DataFrame:
    """Convert ``valid_from`` and ``unit_price`` text to typed columns, keeping every row.

    ``errors`` lists (ascending) the columns whose text was present but did not convert; a NULL source
    value is no error and a negative price converts without error.  Bad text never stops the job.
    """
    valid_from = strict_date(F.col("valid_from"))
    unit_price = strict_decimal(F.col("unit_price"))
    errors = F.array_compact(F.array(
        F.when(F.col("unit_price").isNotNull() & unit_price.isNull(), F.lit("unit_price")),
        F.when(F.col("valid_from").isNotNull() & valid_from.isNull(), F.lit("valid_from"))))
    return price_rev.select(
        "item_id", valid_from.alias("valid_from"), unit_price.alias("unit_price"), "currency", "seq",
        "source_file", "loaded_at", errors.alias("errors"))
