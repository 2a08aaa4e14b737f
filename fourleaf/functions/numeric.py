"""Numeric expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The product of two row counts can overflow 64 bits, so exact ratios are computed in this type.
WIDE_INTEGER = "decimal(38,0)"


def log_amount(value: Column) -> Column:
    """Return ln(1 + value), clipping negative amounts to 0."""
    return F.log1p(F.greatest(value, F.lit(0.0)))


def signed_log(value: Column) -> Column:
    """Return sign(value) * ln(1 + |value|), a strictly increasing transform that compresses both tails."""
    return F.signum(value) * F.log1p(F.abs(value))


def right_closed_bin(value: Column, bins: Sequence[tuple[float, str]]) -> Column:
    """Return the label of the first (upper bound, label) bin whose bound is at least the value."""
    return F.coalesce(
        *(F.when(value <= upper_bound, label) for upper_bound, label in bins)
    )


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Floor-divide non-negative integers without converting to floating point."""
    return F.call_function("div", numerator, denominator)


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integers in exact arithmetic, rounding half up."""
    return integer_divide(numerator * 2 + denominator, denominator * 2)


def prorate_half_even(count: Column, numerator: Column, denominator: Column) -> Column:
    """Compute count * numerator / denominator in exact arithmetic, rounding half to even."""
    product = count.cast(WIDE_INTEGER) * numerator
    is_half_above_even = (product * 2) % (denominator * 4) == denominator
    return divide_half_up(product, denominator) - is_half_above_even.cast("long")


def array_median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty. Even sizes average the two middle values."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation, or null instead of failing if either column is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
