"""Mask personal data so that equal values stay equal, for copies of production data used in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def masked(df: DataFrame, columns: list[str], secret: str) -> DataFrame:
    """``df`` with the text ``columns`` replaced by keyed hashes; NULL stays NULL.

    Within a column equal values have equal masks and different values different ones, and the same secret always gives
    the same masks.  Without the secret nobody can mask a guessed value to recognize it.  The secret comes from a one-row table
    rather than a literal, so that it shows in no query plan or event log.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    key = df.sparkSession.createDataFrame([(secret,)], "key string").scalar()

    def mask(column: str):
        inner = F.sha2(F.concat(key, F.lit(f"{column}:"), F.col(column)), 256)
        return F.sha2(F.concat(key, inner), 256)

    return df.withColumns({column: mask(column) for column in columns})
