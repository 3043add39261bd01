"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.scratch import materialize, materialize_and_observe, materialize_steps
from tillbook.session import temporary_settings

# A materialized table no longer needs its upstream shuffle files. Without this setting they stay
# on executor disks until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch table in shared storage and clean up the shuffle files."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def store_and_aggregate(rows: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Materialize `rows` like `store`, and also return the value of the aggregate `metric`."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_observe(rows, metric)


def store_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` like `store`, then drop intermediate scratch tables."""
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_steps(spark, build_df)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Build a document join key that handles null ids and ids shared by different texts."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version")
    )
