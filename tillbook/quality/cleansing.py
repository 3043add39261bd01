"""Cleanse the source tables as if their key constraints were enforced.

The daily job publishes its sources as is. This module repairs the violations reported by
`integrity` to build a summary that can be compared with the published one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import fold_ascii
from tillbook.operators.joins import join_null_safe
from tillbook.operators.versioning import get_latest_per_key
from tillbook.sales.star import select_item_categories, select_sale_dates, summarize


def build_cleansed_summary(
    facts: DataFrame, items: DataFrame, times: DataFrame
) -> DataFrame:
    """Build the daily summary with normalized join keys, counting each fact exactly once.

    Keys are trimmed and ASCII case-folded, and blank keys become null. Dimensions are deduplicated
    by keeping the maximum category or date per key, which prevents join fan-out.
    """
    lines = _normalize_keys(facts, "customer_key", "item_key", "time_key")
    for key, dimension in (
        ("item_key", select_item_categories(items)),
        ("time_key", select_sale_dates(times)),
    ):
        normalized = _normalize_keys(dimension, key).filter(F.isnotnull(key))
        lines = join_null_safe(lines, get_latest_per_key(normalized, [key]), [key])
    return summarize(lines)


def _normalize_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.withColumns(
        {key: F.when(F.trim(key) != "", fold_ascii(key)) for key in keys}
    )
