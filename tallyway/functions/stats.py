"""Statistical and numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate function: return the mean of `value_col` weighted by `weight_col`."""
    return F.expr(f"sum({value_col} * {weight_col}) / sum({weight_col})")


def standard_error(value_col: str) -> Column:
    """Aggregate function: return the population standard deviation divided by sqrt(count); 0 for a single value."""
    return F.expr(f"try_divide(stddev_pop({value_col}), sqrt(count({value_col})))")


def relative_change(value_col: str, base_col: str) -> Column:
    """Return `value_col / base_col - 1`, or null if the base is 0."""
    return F.expr(f"try_divide({value_col}, {base_col}) - 1")


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is 0.

    Integer arithmetic handles ties exactly, unlike rounding a floating-point quotient.
    """
    doubled_quotient = F.call_function("div", numerator * 2, F.nullifzero(denominator))
    return doubled_quotient - F.call_function("div", doubled_quotient, F.lit(2))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
