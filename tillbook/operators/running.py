"""Running aggregates over series that may be too large for one task.

A window partitioned by a key sends all rows of that key to one task. To handle skew, this module
splits each series into consecutive chunks. Each chunk is scanned independently, and a second,
small scan over the per-chunk aggregates carries in the contribution of the other chunks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import with_hash_prefix
from tillbook.scratch import materialize

SHORT_SERIES_ROWS = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly preceding, or following, each row in a series."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def scan(
        self, value: Column, partition_by: Sequence[Column | str], order: str
    ) -> Column:
        """Apply the aggregate to `value` within each partition."""
        # Reverse the sort order to look ahead: Spark evaluates an expanding frame in linear time,
        # but recomputes a shrinking frame for every row.
        sort_order = F.desc(order) if self.looks_ahead else F.asc(order)
        window = Window.partitionBy(*partition_by).orderBy(sort_order)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, defaulting to 0."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over the following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def chunk_if_needed(df: DataFrame, keys: Sequence[str], chunk: Column) -> Column | None:
    """Return `chunk` if any key has more than `SHORT_SERIES_ROWS` rows, otherwise None.

    Counting rows per key is much cheaper than unnecessary chunking in `with_running_aggregates`.
    """
    hot_keys = df.groupBy(*keys).count().filter(F.col("count") > SHORT_SERIES_ROWS)
    return chunk if hot_keys.count() else None


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed within each series identified by `keys`.

    `order` must be unique within a series, and `chunk` must be non-decreasing in `order`, e.g. the
    week of a timestamp. If `chunk` is None, each series is a single window partition. Null keys
    are treated like any other value.
    """
    if chunk is None:
        return df.withColumns(
            {
                name: agg.combine(F.lit(None), agg.scan(agg.value, keys, order))
                for name, agg in aggregates.items()
            }
        )

    # Wrapping the keys in a struct makes the join null-safe. The hash prefix speeds up sorting.
    chunk_keys = ["_hash", "_chunk"]
    chunked = materialize(df).withColumn(
        "_chunk", F.struct(*keys, chunk.alias("_number"))
    )
    chunked = chunked.withColumn("_hash", F.xxhash64("_chunk"))
    series_keys = with_hash_prefix(*(f"_chunk.{key}" for key in keys))

    chunk_aggs, carry_exprs, result_exprs = [], [], {}
    for name, agg in aggregates.items():
        chunk_aggs.append(agg.aggregate(agg.value).alias(name))
        carry_exprs.append(
            agg.scan(F.col(name), series_keys, "_chunk._number").alias(name)
        )
        local_scan = agg.scan(agg.value, chunk_keys, order)
        result_exprs[name] = agg.combine(F.col("_carried")[name], local_scan)

    carry_df = chunked.groupBy(chunk_keys).agg(*chunk_aggs)
    carry_df = carry_df.select(*chunk_keys, F.struct(*carry_exprs).alias("_carried"))
    return (
        chunked.join(carry_df, chunk_keys)
        .withColumns(result_exprs)
        .drop(*chunk_keys, "_carried")
    )
