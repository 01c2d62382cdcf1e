"""Text standardization for master data.

All helpers are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width forms U+FF01..U+FF5E and the ASCII characters U+0021..U+007E they stand for (same order).
FULL_WIDTH_FORMS = "".join(chr(code) for code in range(0xFF01, 0xFF5F))
ASCII_FORMS = "".join(chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F))

# White space for standardization: space, tab, line feed, carriage return and the ideographic space.
WHITE_SPACE_RUN = "[ \t\n\r　]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize(c: Column | str) -> Column:
    """Full-width forms to ASCII, white-space runs to one space, trimmed, empty text to NULL.

    Case and every other character (CJK included) are kept.  Applying it twice changes nothing.
    """
    text = F.translate(_col(c), FULL_WIDTH_FORMS, ASCII_FORMS)
    text = F.trim(F.regexp_replace(text, WHITE_SPACE_RUN, " "))
    return F.nullif(text, F.lit(""))


def match_name(c: Column | str) -> Column:
    """The standardized text lower-cased: the form names are compared in when matching duplicates."""
    return F.lower(standardize(c))


def words(c: Column | str) -> Column:
    """Lower-cased text split on runs of white space, without empty words."""
    return F.array_remove(F.split(F.lower(_col(c)), "\\s+"), "")
