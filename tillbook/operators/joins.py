"""Joins and unions.

The item, customer and time dimensions all grow with the business, so a dimension is broadcast only
if its size is within the session's threshold. Larger dimensions use a shuffle join, where adaptive
query execution (AQE) splits skewed partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import shuffle_partitions

MAX_BROADCAST_ROWS = 500_000
# A task's hash table cannot spill, so use a sort-merge join above this many rows per task.
MAX_HASHED_ROWS_PER_TASK = 2_000_000
_MAX_CELL_SKEW = 3


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold` and `MAX_BROADCAST_ROWS`.

    Spark estimates the size of compressed files, which alone could hide millions of rows.
    """
    return _estimate_fits_broadcast(df) and df.count() <= MAX_BROADCAST_ROWS


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def apply_join_hint(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Hint a shuffle hash join if `df` is too large to broadcast but fits the per-task row limit.

    This avoids sorting or spilling the facts. If given, `source` is counted instead of `df`; it
    should have at least as many rows and be cheaper to count.
    """
    if _estimate_fits_broadcast(df):
        return df
    rows_per_task = (df if source is None else source).count() / shuffle_partitions(
        df.sparkSession
    )
    return df.hint("shuffle_hash") if rows_per_task <= MAX_HASHED_ROWS_PER_TASK else df


def join_star(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join facts to each dimension in order. `dimensions` maps join keys to DataFrames.

    All facts are preserved: null or unmatched keys produce null attributes, and duplicate dimension
    keys fan out the matching facts. Of the dimensions that are too large to broadcast, the two
    smallest share a single shuffle of the facts when that is cheaper.
    """
    row_counts = {
        key: df.count()
        for key, df in dimensions.items()
        if not _estimate_fits_broadcast(df)
    }
    grid_candidates = {
        key: row_counts[key] for key in sorted(row_counts, key=row_counts.get)[:2]
    }
    # Equal keys produce the same hash only if their data types match.
    fact_types = dict(facts.dtypes)
    types_match = all(
        (key, fact_types.get(key)) in dimensions[key].dtypes for key in grid_candidates
    )
    grid = (
        _plan_grid_partitions(facts, grid_candidates)
        if len(grid_candidates) == 2 and types_match
        else None
    )
    columns, pending = facts.columns, {}
    for key, dimension in dimensions.items():
        columns = [key, *(name for name in columns + dimension.columns if name != key)]
        if grid and key in grid_candidates:
            pending[key] = dimension
            if len(pending) == 2:
                facts = _grid_join(facts, pending, grid).select(columns)
        else:
            facts = facts.join(apply_join_hint(dimension), key, "left")
    return facts


def _plan_grid_partitions(
    facts: DataFrame, row_counts: Mapping[str, int]
) -> dict[str, int] | None:
    """Choose hash bucket counts for two dimensions, with one grid cell (task) per bucket pair.

    Returns None if the replicated dimension rows would be at least as many as the facts, or if hot
    keys overload a cell. Separate joins then perform better, as AQE can split their partitions.
    """
    bucket_counts = dict.fromkeys(row_counts, 1)
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    while True:
        split_key = max(
            row_counts, key=lambda key: row_counts[key] / bucket_counts[key]
        )
        num_cells = prod(bucket_counts.values())
        if (
            num_cells >= parallelism
            and row_counts[split_key] / bucket_counts[split_key]
            <= MAX_HASHED_ROWS_PER_TASK
        ):
            break
        bucket_counts[split_key] += 1
    fact_count = facts.count()
    if (
        sum(size * num_cells / bucket_counts[key] for key, size in row_counts.items())
        >= fact_count
    ):
        return None
    max_cell_rows = (
        facts.groupBy(_cell(bucket_counts)).count().agg(F.max("count")).first()[0]
    )
    return (
        bucket_counts
        if max_cell_rows <= _MAX_CELL_SKEW * fact_count / num_cells
        else None
    )


def _grid_join(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    bucket_counts: Mapping[str, int],
) -> DataFrame:
    """Partition facts by grid cell, replicate dimension rows to their bucket's cells, and join."""
    num_cells = prod(bucket_counts.values())
    facts = facts.withColumn("_cell", _cell(bucket_counts)).repartitionById(
        num_cells, "_cell"
    )
    for key, dimension in dimensions.items():
        (other_key,) = bucket_counts.keys() - {key}
        cell_ids = F.array(
            *(
                _cell(bucket_counts, {other_key: bucket})
                for bucket in range(bucket_counts[other_key])
            )
        )
        replicated = dimension.withColumn("_cell", F.explode(cell_ids)).repartitionById(
            num_cells, "_cell"
        )
        facts = facts.join(replicated.hint("shuffle_hash"), ["_cell", key], "left")
    return facts.drop("_cell")


def _cell(
    bucket_counts: Mapping[str, int], fixed_buckets: Mapping[str, int] | None = None
) -> Column:
    """Compute a row's grid cell ID, hashing each key that has no entry in `fixed_buckets`."""
    cell_id = F.lit(0)
    for key, count in bucket_counts.items():
        cell_id = cell_id * count + (fixed_buckets or {}).get(
            key, F.pmod(F.hash(key), F.lit(count))
        )
    return cell_id


def deduplicate_with_counts(dimension: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences in `_copies`.

    The result can be passed directly to `join_with_multiplicity`.
    """
    if "_copies" in dimension.columns:
        return dimension
    return dimension.groupBy(dimension.columns).agg(F.count("*").alias("_copies"))


def join_with_multiplicity(
    facts: DataFrame, dimension: DataFrame, key: str, measures: Iterable[str]
) -> DataFrame:
    """Left-join, scaling `measures` by each dimension row's duplicate count instead of fanning out.

    Sums of the measures and distinct counts match those of a regular join. Identical dimension
    rows are deduplicated first, so a key that is hot on both sides does not produce a Cartesian
    product of its rows. Pass only the required dimension columns.
    """
    deduplicated = deduplicate_with_counts(dimension)
    if fits_broadcast(dimension):
        # Without the hint, AQE compares the aggregate's actual size with the facts' compressed
        # size, and may choose to broadcast the facts.
        deduplicated = F.broadcast(deduplicated)
    else:
        deduplicated = apply_join_hint(deduplicated, dimension)
    scaled_measures = {
        name: F.col(name) * F.coalesce("_copies", F.lit(1)) for name in measures
    }
    return (
        facts.join(deduplicated, key, "left")
        .withColumns(scaled_measures)
        .drop("_copies")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null keys match as they do in `groupBy`.

    Use this when one side was just grouped by the join key, or the result is about to be.
    A regular join would reuse that shuffle, which prevents AQE from splitting skewed partitions.
    A null-safe join hashes its keys differently, so it gets a separate shuffle.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(key_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, as_of: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest `history` record for its key with `valid_from` <= `as_of`.

    `history` must be unique on `key` and `valid_from`. Unmatched rows get nulls, and no row is
    dropped or duplicated. Consecutive unchanged records are merged first, so each row is compared
    with only a few validity periods.
    """
    value_columns = [name for name in history.columns if name not in (key, valid_from)]
    key_window = Window.partitionBy(key).orderBy(valid_from)
    state = F.struct(*value_columns)
    periods = (
        history.filter(F.isnotnull(key))
        .withColumn("_unchanged", state.eqNullSafe(F.lag(state).over(key_window)))
        .filter(~F.col("_unchanged"))
        .select(
            F.col(key).alias("_key"),
            F.col(valid_from).alias("_from"),
            F.lead(valid_from).over(key_window).alias("_until"),
            *value_columns,
        )
    )
    # Null-safe equality lets AQE split skewed partitions; see `join_null_safe`.
    conditions = [
        F.col(key).eqNullSafe(F.col("_key")),
        F.col(as_of) >= F.col("_from"),
        F.isnull("_until") | (F.col(as_of) < F.col("_until")),
    ]
    joined = df.join(apply_join_hint(periods, history), conditions, "left")
    return joined.drop("_key", "_from", "_until")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows.

    Missing columns are filled with nulls if `fill_missing` is set; otherwise they raise an error.
    """
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
