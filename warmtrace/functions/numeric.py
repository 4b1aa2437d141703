"""Missing value handling, rounding and strict numeric parsing."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import SupportsFloat

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nanvl, rint, when

# Spark's built-in casts also accept "1.5d", "inf" and padded strings, which are not valid measurements.
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Compare values at this many decimal places so that floating-point error does not affect ties or bin assignment.
COMPARISON_DECIMALS = 9


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise average it, forward-fill it and sort it above all numbers."""
    return nanvl(value, lit(None))


def double_array(values: Iterable[SupportsFloat]) -> Column:
    """Build an ``array<double>`` literal from finite numbers.

    ``lit`` would make a JVM call per element and leave an empty array untyped.
    """
    literals = ", ".join(f"{float(value)!r}d" for value in values)
    return expr(f"array({literals})" if literals else "cast(array() as array<double>)")


def denoise(value: Column | str) -> Column:
    """Round a value to remove floating-point noise before a comparison.

    This is many times faster than ``round``, which converts through a decimal string.
    Values too large to carry this precision are returned unchanged.
    """
    value = col(value) if isinstance(value, str) else value
    scale = 10.0**COMPARISON_DECIMALS
    without_negative_zero = rint(value * scale) / scale + 0.0
    return when(F.abs(value) < 2**52 / scale, without_negative_zero).otherwise(value)


def parse_integer(text: Column) -> Column:
    """Parse an integer with an optional sign and up to nine digits; return null for any other input."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent; return null for any other input."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)
