"""Numeric expressions that safely handle empty groups and zero denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, or 0 if `whole` is zero or either is null.

    Divides before multiplying. The reverse order can differ in the last bit, which would make
    new quality scores compare unequal to equivalent stored scores.
    """
    return F.coalesce(F.try_divide(part, whole) * 100, F.lit(0.0))


def divide_if_positive(part: Column, whole: Column) -> Column:
    """Return `part / whole` if `whole` is positive, otherwise null."""
    return F.when(whole > 0, F.try_divide(part, whole))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if all of them are null."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def array_median(values: Column) -> Column:
    """Return a small array's median (mean of the middle two for even sizes), or null if empty."""
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1)) / 2
        + F.get(ordered, F.shiftright(size, 1)) / 2
    )
