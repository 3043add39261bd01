"""Catalogue snapshot diffs, version history and point-in-time sales summaries.

Items are deduplicated to one row per snapshot before any window function runs, so window
partition size is bounded by the number of snapshots, even for heavily duplicated keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from tillbook.functions.text import clean_category
from tillbook.operators.joins import join_as_of
from tillbook.operators.versioning import get_latest_per_key
from tillbook.sales.star import with_transaction_date, summarize
from tillbook.scratch import materialize
from tillbook.session import tasks_sized_for

TRACKED_COLUMNS = ("desc", "unit_price", "supplier")

_BITS_PER_MASK = 64


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the items 'added', 'removed' or 'changed' between consecutive snapshots.

    A column counts as changed if its set of values for the key differs, so duplicate rows have no
    effect. All snapshot pairs are compared at once, using one bit per pair. Each value gets two
    bitmasks marking the pairs whose `earlier` or `later` snapshot contains it, and the column has
    changed wherever they differ. Most rows never change, so partial aggregation collapses their
    copies before the shuffle.
    """
    attributes = sorted(set(snapshots.columns) - {"run_date", "item_key"})
    snapshot_index = F.col("snapshot")
    comparisons = (
        _build_snapshot_calendar(snapshots)
        .filter(snapshot_index > 0)
        .withColumn("block", F.floor(snapshot_index / _BITS_PER_MASK))
        .withColumn("bit", F.expr(f"shiftleft(1L, snapshot % {_BITS_PER_MASK})"))
    )
    later_bits = comparisons.select("run_date", "block", F.lit(0), "bit")
    earlier_bits = comparisons.select("previous_run_date", "block", "bit", F.lit(0))
    snapshot_bits = later_bits.union(earlier_bits).toDF(
        "run_date", "block", "earlier", "later"
    )

    group_keys = ["item_key", "block"]
    masks = [F.bit_or(side).alias(side) for side in ("earlier", "later")]
    value_columns = [_cast_to_string(snapshots.schema[name]) for name in attributes]
    xor_mask = F.col("earlier").bitwiseXOR(F.col("later"))
    diff_masks = [
        F.bit_or(F.when(F.col("column") == name, xor_mask)).alias(name)
        for name in attributes
    ]
    item_masks = (
        _join_calendar(snapshots, snapshot_bits)
        .groupBy(*group_keys, *attributes)
        .agg(*masks)
        .unpivot([*group_keys, "earlier", "later"], value_columns, "column", "value")
        .groupBy(*group_keys, "column", "value")
        .agg(*masks)
        .groupBy(group_keys)
        .agg(*masks, *diff_masks)
    )

    def is_bit_set(mask_column: str) -> Column:
        return F.col(mask_column).bitwiseAND(F.col("bit")) != 0

    changed_columns = F.concat_ws(
        ",", *(F.when(is_bit_set(name), name) for name in attributes)
    )
    change_type = F.when(~is_bit_set("earlier"), "added").when(
        ~is_bit_set("later"), "removed"
    )
    has_changes = F.exists(F.array(*attributes), lambda mask: mask != 0)
    return (
        item_masks.filter(has_changes)
        .join(F.broadcast(comparisons), "block")
        .filter(changed_columns != "")
        .select(
            "run_date",
            "item_key",
            "previous_run_date",
            change_type.otherwise("changed").alias("change"),
            F.when(change_type.isNull(), changed_columns).alias("changed_columns"),
        )
    )


def build_version_history(
    snapshots: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 dimension with a new item version whenever a tracked column changes.

    `valid_to` is exclusive, and null for versions present in the latest snapshot. A version is
    closed when its item is missing from a snapshot. Duplicate keys within a snapshot resolve to
    the row that sorts highest.
    """
    states = _join_calendar(
        _deduplicate_snapshots(snapshots, tracked_columns),
        _build_snapshot_calendar(snapshots),
    )
    item_window = Window.partitionBy("item_key").orderBy("snapshot")
    tracked_values = F.struct(*tracked_columns)
    is_same_version = (F.lag("snapshot").over(item_window) == F.col("snapshot") - 1) & (
        F.lag(tracked_values).over(item_window) == tracked_values
    )
    version = F.count_if(~is_same_version.eqNullSafe(True)).over(item_window)
    return (
        states.withColumn("version", version.cast("int"))
        .groupBy("item_key", "version", *tracked_columns)
        .agg(
            F.min("run_date").alias("valid_from"),
            F.max_by("next_run_date", "snapshot").alias("valid_to"),
        )
    )


def summarize_as_of_sale(
    facts: DataFrame, times: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Build the daily summary using each item's category as of the transaction date.

    The category comes from the latest snapshot containing the item on or before that date. Sales
    with no date or no matching snapshot get a null category.
    """
    labels = _deduplicate_snapshots(snapshots, ["desc"])
    category = clean_category("desc").alias("item_category")
    categories = materialize(labels.select("item_key", "run_date", category))
    with tasks_sized_for(facts.sparkSession, facts.count()):
        sales = with_transaction_date(facts, times)
        sales = join_as_of(
            sales, categories, "item_key", "transaction_date", "run_date"
        )
        return materialize(summarize(sales))


def _deduplicate_snapshots(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    key_columns = ["item_key", "run_date"]
    return get_latest_per_key(snapshots.select(*key_columns, *columns), key_columns)


def _build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each run date with its zero-based `snapshot` index and previous and next run dates."""
    dates = snapshots.agg(F.sort_array(F.collect_set("run_date")).alias("dates"))
    indexed_dates = dates.select(
        "dates", F.posexplode("dates").alias("snapshot", "run_date")
    )
    adjacent_dates = {
        "previous_run_date": F.get("dates", F.col("snapshot") - 1),
        "next_run_date": F.get("dates", F.col("snapshot") + 1),
    }
    return indexed_dates.withColumns(adjacent_dates).drop("dates")


def _join_calendar(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Broadcast join rows with a non-null key to a calendar bounded by the number of run dates."""
    return snapshots.filter(F.isnotnull("item_key")).join(
        F.broadcast(calendar), "run_date"
    )


def _cast_to_string(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, FractionalType):
        # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
        value += 0.0
    return value.cast("string").alias(field.name)
