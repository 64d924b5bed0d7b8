"""Exact arithmetic on 64-bit amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from tillhouse.functions import ColumnOrName


def widen_to_decimal(value: Column) -> Column:
    """Cast an integer to ``decimal(38, 0)`` so that the product of two 64-bit values cannot overflow."""
    return value.cast("decimal(38, 0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def percent_to_one_decimal(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` to one decimal place, rounding half away from zero.

    The denominator must be positive. Uses integer arithmetic because values such as 34.95 are not exactly
    representable as doubles, and the result is compared against thresholds.
    """
    tenths = integer_divide(
        F.abs(widen_to_decimal(numerator)) * 2000 + denominator,
        widen_to_decimal(denominator) * 2,
    )
    return when(numerator < 0, -tenths).otherwise(tenths) / 10
