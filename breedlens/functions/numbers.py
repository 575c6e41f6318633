"""Exact integer arithmetic, safe division and numeric vector validation."""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend + (divisor - 1), divisor)


def widen_count(count: Column) -> Column:
    """Cast a count to decimal so that the product of two counts can't overflow."""
    return count.cast("decimal(18,0)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def format_decimal(unscaled: Column, scale: int) -> Column:
    """Format ``unscaled / 10**scale`` as a locale-independent fixed-point string."""
    fraction = F.lpad((unscaled % 10**scale).cast("string"), scale, "0")
    return F.concat_ws(".", floor_div(unscaled, 10**scale), fraction)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < inf


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def is_valid_vector(vector: Column, length: int) -> Column:
    """Check that ``vector`` consists of exactly ``length`` finite numbers. Never returns null.

    Null elements are detected by ``array_contains`` returning null. This avoids a higher-order
    function, which would disable whole-stage code generation.
    """
    neg_inf = F.lit(-inf).cast("float")
    all_finite = (F.array_max(vector) < inf) & ~F.array_contains(vector, neg_inf)
    return ((F.size(vector) == length) & all_finite).eqNullSafe(True)


def argmax(vector: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")
