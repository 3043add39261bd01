"""Helpers for grouping keys."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_hash_prefix(*keys: str) -> list[Column | str]:
    """Prefix the keys with their hash, which gives the same groups but sorts about twice as fast.

    Windows and collect aggregates sort by their keys, and Spark's sort is fast only when the
    8-byte sort prefix distinguishes rows. That is not the case for codes like 'CU00-0009623'.
    """
    return [F.xxhash64(*keys), *keys]


def all_not_null(*columns: str) -> Column:
    """Check that all the columns are non-null.

    Unlike `dropna`, this builds one predicate per column, so Spark can push each down to its scan
    and convert outer joins to inner joins.
    """
    return reduce(and_, map(F.isnotnull, columns))
