"""Catalogue history queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.items import history, labels
from tillbook.schemas import FACT_TABLE
from tillbook.scratch import materialize
from tillbook.sources.parquet import read_table, read_tables

SNAPSHOTS_TABLE = "item_snapshots"


def category_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw labels, past and present, that each reported category merges."""
    return labels.build_label_map(
        *read_tables(spark, data_dir, "dim_item", SNAPSHOTS_TABLE)
    )


def item_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's inserts, deletes and updates from each snapshot to the next."""
    return history.diff_snapshots(read_table(spark, data_dir, SNAPSHOTS_TABLE))


def item_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each item's versions with their validity periods to a table, and return it."""
    return materialize(
        history.build_version_history(read_table(spark, data_dir, SNAPSHOTS_TABLE))
    )


def summary_as_sold_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary under the category that each item had when it was sold."""
    return history.summarize_as_of_sale(
        *read_tables(spark, data_dir, FACT_TABLE, "dim_time", SNAPSHOTS_TABLE)
    )
