"""Array expressions and lookups in small constant arrays."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass `value` to `func`, evaluating it once per row instead of per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array without the per-element JVM calls that `lit` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def count_not_above(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending `bounds` that are <= `value` using binary search; 0 for null."""
    bounds_array = long_array(bounds)
    steps = long_array([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        candidate = count + step.cast("int")
        return F.when(F.get(bounds_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)
