"""Numeric parsers that return null on invalid input, and numerical checks for statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, when

# A decimal number with an optional exponent. A plain Spark cast would also accept "1f" and "0x1p3".
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,3})? *\z"
_SHORT_INTEGER_PATTERN = r"^-?\d{1,18}\z"


def lenient_double(text: Column) -> Column:
    """Parse a finite decimal number, or return null. NaN and infinity are rejected as they would corrupt averages."""
    parsed = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(parsed) < float("inf")), parsed)


def lenient_long(text: Column) -> Column:
    """Parse an integer in decimal or scientific notation: "5.0" and "5e0" return 5, "5.5" returns null."""
    decimal_value = text.try_cast("decimal(38,19)")
    is_integer = (lenient_double(text) % 1 == 0) & (decimal_value % 1 == 0)
    return when(text.rlike(_SHORT_INTEGER_PATTERN), text.cast("long")).when(
        is_integer, decimal_value.try_cast("long")
    )


def has_variance(column: Column | str) -> Column:
    """Return an aggregate that checks whether a group's values differ by more than floating-point error.

    Means of identical values can differ by rounding error, and a fit to that noise is meaningless.
    """
    min_value = F.min(column)
    max_value = F.max(column)
    return max_value - min_value > 1e-13 * greatest(F.abs(min_value), F.abs(max_value))
