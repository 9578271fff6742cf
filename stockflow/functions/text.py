"""Parsing and sorting helpers for numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or return null. A plain cast would also accept `NaN`, `inf` and `2d`."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def numeric_first_sort_keys(code: Column) -> list[Column]:
    """Return sort keys that order all-digit codes of any length numerically, then the rest lexicographically."""
    digits = F.when(code.rlike(r"\A\d+\z"), F.ltrim(code, F.lit("0")))
    return [F.length(digits).asc_nulls_last(), digits, code]
