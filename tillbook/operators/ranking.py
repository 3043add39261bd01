"""Exact global ranking without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.arrays import long_array
from tillbook.operators.running import sum_before, with_running_aggregates
from tillbook.scratch import materialize

# Log-scale chunks group values within a relative difference of about 1/64, giving fewer than
# 6,000 chunks over the full 64-bit integer range.
_CHUNKS_PER_LOG_UNIT = 64


class Ranking(NamedTuple):
    """A ranked DataFrame with its row count and total weight."""

    rows: DataFrame
    size: int
    total: int


def rank_rows(
    df: DataFrame, order_by: Sequence[Column], weight: str | None = None
) -> Ranking:
    """Add a 1-based `position` and `weight_before`, the cumulative weight of preceding rows.

    Only identical rows may tie in `order_by`. Weights are integers and default to 1. Rows are range
    partitioned and ranked in parallel; only one count and one sum per partition are collected.
    """
    weight_col = F.col(weight) if weight else F.lit(1)
    # Range boundaries are sampled, so materialize to keep the partitions stable across retries.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)

    totals = (
        partitioned.groupBy("_range").agg(F.count("*"), F.sum(weight_col)).collect()
    )
    stats_by_id = {
        partition_id: (count, weight_sum) for partition_id, count, weight_sum in totals
    }
    partition_stats = [
        stats_by_id.get(i, (0, 0)) for i in range(max(stats_by_id, default=0) + 1)
    ]
    *row_offsets, row_count = accumulate(
        (count for count, _ in partition_stats), initial=0
    )
    *weight_offsets, total_weight = accumulate(
        (weight_sum for _, weight_sum in partition_stats), initial=0
    )

    window = Window.partitionBy("_range").orderBy(*order_by)
    running_weight = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = partitioned.repartitionById(len(partition_stats), "_range").select(
        *df.columns,
        (long_array(row_offsets)[F.col("_range")] + F.row_number().over(window)).alias(
            "position"
        ),
        (
            long_array(weight_offsets)[F.col("_range")] + running_weight - weight_col
        ).alias("weight_before"),
    )
    return Ranking(ranked, row_count, total_weight)


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], row_count: int, tiles: int
) -> dict[str, list[int]]:
    """Return the `tiles - 1` exact quantile cutoffs for each integer column.

    Cutoff k is the smallest value with at least k / tiles of the rows at or below it. The columns
    must not contain nulls. Cutoffs are computed from value counts, so ties add no cost.
    """
    value_counts = (
        df.select([F.col(name).cast("long") for name in columns])
        .unpivot([], list(columns), "column", "value")
        .groupBy("column", "value")
        .count()
    )
    value = F.col("value")
    log_scaled = (
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _CHUNKS_PER_LOG_UNIT
    )
    running_counts = with_running_aggregates(
        value_counts,
        ["column"],
        "value",
        log_scaled.cast("int"),
        below=sum_before(F.col("count")),
    )
    scaled_rank = (F.col("below") + F.col("count")) * tiles
    cutoffs = [
        F.min(F.when(scaled_rank >= k * row_count, value)) for k in range(1, tiles)
    ]
    cutoffs_by_column = dict(
        running_counts.groupBy("column").agg(F.array(*cutoffs)).collect()
    )
    return {name: cutoffs_by_column.get(name, []) for name in columns}
