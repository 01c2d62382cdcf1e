"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def or_empty(text: Column) -> Column:
    """``text`` with NULL read as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text``: the runs between ASCII white space, none for an empty text."""
    return F.array_remove(F.split(text, WORD_BREAKS), "")


def unsigned_hex(value: Column) -> Column:
    """A 64-bit value as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_grams(words: Column, size: int, result=lambda gram, position: gram) -> Column:
    """``result(hash, position)`` for each run of ``size`` words; for fewer words, one run of all of them."""
    count = F.greatest(F.size(words) - (size - 1), F.least(F.size(words), F.lit(1)))
    return F.slice(F.transform(words, lambda word, i: result(
        F.xxhash64(word, *(F.get(words, i + k) for k in range(1, size))), i)), F.lit(1), count)
