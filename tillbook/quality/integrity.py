"""Check key constraints that the source does not enforce and measure the impact of violations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import fold_ascii
from tillbook.operators.joins import union_all
from tillbook.schemas import DIMENSION_KEYS
from tillbook.scratch import materialize
from tillbook.session import tasks_sized_for

_KEY = ["dimension", "key_value"]


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign keys missing from their dimension, with the affected row count and revenue.

    An orphan is `repairable` if it matches a dimension key after trimming and ASCII case folding.
    """
    dim_keys = union_all(
        _with_dimension_key(name, df).select(_KEY) for name, df in dimensions.items()
    )
    dim_keys = dim_keys.distinct()
    normalized_key = fold_ascii("key_value").alias("folded")
    normalized_lookup = (
        dim_keys.select("dimension", normalized_key)
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return (
        _aggregate_key_usage(facts, dimensions)
        .join(dim_keys, _KEY, "left_anti")
        .select("*", normalized_key)
        .join(normalized_lookup, ["dimension", "folded"], "left")
        .select(*_KEY, "fact_rows", "revenue", F.isnotnull("found").alias("repairable"))
    )


def find_duplicate_dimension_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return duplicate dimension keys, with the rows and revenue that join fan-out would add.

    `variants` counts the distinct rows per key; 1 means they are exact duplicates.
    """
    variants = union_all(
        _with_dimension_key(name, df.groupBy(df.columns).count()).select(*_KEY, "count")
        for name, df in dimensions.items()
    )
    duplicates = (
        variants.groupBy(_KEY)
        .agg(F.sum("count").alias("dimension_rows"), F.count("*").alias("variants"))
        .filter(F.col("dimension_rows") > 1)
    )
    extra_copies = F.col("dimension_rows") - 1
    return duplicates.join(
        _aggregate_key_usage(facts, dimensions), _KEY, "left"
    ).select(
        *duplicates.columns,
        F.zeroifnull("fact_rows").alias("fact_rows"),
        (F.zeroifnull("fact_rows") * extra_copies).alias("extra_rows"),
        (F.zeroifnull("revenue") * extra_copies).alias("extra_revenue"),
    )


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return duplicate sale lines, with the number of `copies` and the overcounted revenue."""
    copies = F.col("copies")
    row_counts = facts.groupBy(facts.columns).agg(F.count("*").alias("copies"))
    with tasks_sized_for(facts.sparkSession, facts.count()):
        duplicates = materialize(row_counts.filter(copies > 1))
    return duplicates.withColumn("surplus_revenue", F.col("total_price") * (copies - 1))


def _with_dimension_key(dimension: str, df: DataFrame) -> DataFrame:
    key = F.col(DIMENSION_KEYS[dimension])
    key_exprs = {"dimension": F.lit(dimension), "key_value": key}
    return df.filter(key.isNotNull()).withColumns(key_exprs)


def _aggregate_key_usage(facts: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Aggregate row count and revenue per dimension key in one scan, collapsing hot keys."""
    keys = [F.col(DIMENSION_KEYS[name]).alias(name) for name in dimensions]
    return (
        facts.unpivot("total_price", keys, *_KEY)
        .filter(F.isnotnull("key_value"))
        .groupBy(_KEY)
        .agg(F.count("*").alias("fact_rows"), F.sum("total_price").alias("revenue"))
    )
