"""Numeric conversions and the two rounding rules of the feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double(col: Column) -> Column:
    """Numeric text (or any number) to double; anything else gives NULL."""
    return col.try_cast("double")


def r3(col: Column) -> Column:
    """Round to 3 decimals, ties away from zero (the enriched-row rule)."""
    return F.round(col, 3)


def r2(col: Column) -> Column:
    """Round to 2 decimals, ties to even on the exact binary value of the double.

    ``format_number`` formats the exact binary value with HALF_EVEN, so
    2.675 -> 2.67, 0.125 -> 0.12 and 0.008997 -> 0.01.  ``bround`` would round
    the shortest decimal text instead and differs on values like 2.675.
    """
    text = F.regexp_replace(F.call_function("format_number", col, F.lit("0.00")), ",", "")
    return F.when(col.isNull() | F.isnan(col), col).otherwise(text.try_cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """Division where a zero divisor gives NULL."""
    return F.try_divide(num, den)
