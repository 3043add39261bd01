"""Deduplication and upserts that keep the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import with_hash_prefix


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts highest by `order_cols`.

    Null keys are treated like any other value. Ties are broken deterministically by the highest
    values in the remaining columns, in column order, with nulls lowest and NaN highest.

    Uses an aggregate instead of a window to benefit from partial aggregation: each task shuffles
    one row per key, regardless of how many versions that key has.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_row = F.max(F.struct(*order_cols, *other_cols)).alias("_winner")
    deduplicated = df.groupBy(with_hash_prefix(*keys)).agg(latest_row)
    return deduplicated.select(*keys, "_winner.*").select(df.columns)


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Merge a batch into a table: insert new keys, replace older rows and keep all other keys.

    The batch takes precedence when versions are equal, so a corrected rerun takes effect and
    replaying the same batch is idempotent.
    """
    combined = target.withColumn("_in_batch", F.lit(False)).unionByName(
        batch.withColumn("_in_batch", F.lit(True))
    )
    return get_latest_per_key(combined, keys, version_col, "_in_batch").drop(
        "_in_batch"
    )
