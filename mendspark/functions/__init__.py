"""Column-level helpers shared by the operators."""

from mendspark.functions.parse import strict_date, strict_decimal
from mendspark.functions.text import match_name, standardize, words
from mendspark.functions.time import epoch_micros, month_start, whole_seconds

__all__ = ["epoch_micros", "match_name", "month_start", "standardize", "strict_date", "strict_decimal",
           "whole_seconds", "words"]
