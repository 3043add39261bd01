"""K-means customer segmentation by the mix of categories purchased."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import all_not_null, with_hash_prefix
from tillbook.models.clustering import sparse_vector, with_cluster
from tillbook.operators.ranking import rank_rows
from tillbook.sales.star import with_item_category
from tillbook.scratch import materialize


class Segmentation(NamedTuple):
    """Each customer's `row_count` and `segment`, and each segment's `mean_share` per category."""

    customers: DataFrame
    mean_profiles: DataFrame


def segment_customers(
    facts: DataFrame, items: DataFrame, num_segments: int = 8, seed: int = 0
) -> Segmentation:
    """Cluster customers by their profile: the share of their sale lines in each category.

    Customers are weighted equally, regardless of purchase volume.
    """
    counts = materialize(
        with_item_category(facts, items)
        .filter(all_not_null("customer_key", "item_category"))
        .groupBy("customer_key", "item_category")
        .agg(F.sum("line_count").alias("count"))
    )
    clustered = with_cluster(
        _build_profile_vectors(counts), "segment", num_segments, seed=seed
    )
    customers = clustered.select("customer_key", "row_count", "segment")
    return Segmentation(customers, _compute_mean_profiles(counts, customers))


def _build_profile_vectors(counts: DataFrame) -> DataFrame:
    """Build a sparse vector of category shares per customer, with one dimension per category."""
    categories = rank_rows(
        counts.select("item_category").distinct(), [F.col("item_category")]
    )
    category_indices = categories.rows.select(
        "item_category", (F.col("position") - 1).alias("dimension")
    )
    shares = F.transform("cells.count", lambda count: count / F.col("row_count"))
    return (
        counts.join(category_indices, "item_category")
        .groupBy(with_hash_prefix("customer_key"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sort_array(F.collect_list(F.struct("dimension", "count"))).alias("cells"),
        )
        .withColumn(
            "features", sparse_vector(categories.size, F.col("cells.dimension"), shares)
        )
        .select("customer_key", "row_count", "features")
    )


def _compute_mean_profiles(counts: DataFrame, customers: DataFrame) -> DataFrame:
    segment_sizes = customers.groupBy("segment").agg(F.count("*").alias("customers"))
    return (
        counts.join(customers, "customer_key")
        .groupBy("segment", "item_category")
        .agg(F.sum(F.col("count") / F.col("row_count")).alias("shares"))
        .join(segment_sizes, "segment")
        .withColumn("mean_share", F.col("shares") / F.col("customers"))
        .drop("shares")
    )
