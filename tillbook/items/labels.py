"""Mapping from raw category labels to reporting categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import clean_category
from tillbook.operators.joins import join_null_safe


def build_label_map(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Map current and historical raw labels to categories, with the label count per category."""

    def select_labels(df: DataFrame, is_current: bool) -> DataFrame:
        return df.select(
            F.col("desc").alias("raw_label"), F.lit(is_current).alias("is_current")
        )

    labels = (
        select_labels(items, is_current=True)
        .unionByName(select_labels(snapshots, is_current=False))
        .filter(F.isnotnull("raw_label"))
        .groupBy("raw_label")
        .agg(
            F.count_if("is_current").alias("current_rows"),
            F.count_if(~F.col("is_current")).alias("snapshot_rows"),
        )
        .select(
            "raw_label",
            clean_category("raw_label").alias("item_category"),
            "current_rows",
            "snapshot_rows",
        )
    )
    label_counts = labels.groupBy("item_category").agg(
        F.count("*").alias("merged_labels")
    )
    return join_null_safe(labels, label_counts, ["item_category"])
