"""Market basket analysis. A basket is the sale lines with the same customer, time and store."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import all_not_null, with_hash_prefix
from tillbook.operators.graphs import page_rank
from tillbook.operators.joins import join_null_safe
from tillbook.operators.pairs import Groups
from tillbook.sales.star import BASKET_KEY, with_item_category
from tillbook.scratch import materialize_and_observe

BASKET_PERCENTILES = (50, 90, 99)
# Limits the rank error of an approximate percentile to 1 / 1000 of the basket count.
PERCENTILE_ACCURACY = 1000


def find_item_pairs(facts: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find item pairs that co-occur in at least `min_baskets` baskets, with confidence and lift."""
    baskets = Groups.of(facts, BASKET_KEY, "item_key")
    baskets_per_item = baskets.per_member()
    pairs = baskets.pairs(min_baskets).toDF("item_a", "item_b", "pair_baskets")
    for side in "ab":
        counts = baskets_per_item.toDF(f"item_{side}", f"baskets_{side}")
        pairs = join_null_safe(pairs, counts, [f"item_{side}"])
    confidence = F.col("pair_baskets") / F.col("baskets_a")
    lift = (F.col("pair_baskets") * float(baskets.count)) / (
        F.col("baskets_a").cast("double") * F.col("baskets_b")
    )
    return pairs.withColumns({"confidence": confidence, "lift": lift})


def rank_by_copurchase(
    facts: DataFrame, min_baskets: int = 2, iterations: int = 10
) -> DataFrame:
    """Rank items by weighted PageRank on the co-purchase graph to find the most central ones.

    An edge connects items that share at least `min_baskets` baskets, weighted by the shared count.
    """
    pairs = Groups.of(facts, BASKET_KEY, "item_key").pairs(min_baskets)
    ranks = page_rank(pairs.withColumnRenamed("shared", "weight"), iterations)
    return ranks.withColumnRenamed("node", "item_key")


def find_frequent_category_sets(
    facts: DataFrame,
    items: DataFrame,
    support_denominator: int = 500,
    min_baskets: int = 2,
) -> DataFrame:
    """Mine frequent category sets with FP-growth.

    A set needs a support of at least 1 / `support_denominator` and at least `min_baskets` baskets.
    Each basket is reduced to its distinct categories, so it stays small regardless of line count.
    """
    baskets, basket_count = materialize_and_observe(
        with_item_category(facts, items)
        .filter(all_not_null(*BASKET_KEY, "item_category"))
        .groupBy(with_hash_prefix(*BASKET_KEY))
        .agg(F.collect_set("item_category").alias("items"))
        .select("items"),
        F.count("*"),
    )
    min_count = max(min_baskets, ceil(basket_count / support_denominator))
    # FPGrowth uses ceil(minSupport * count); subtract 0.5 so it rounds up to exactly `min_count`.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(basket_count, min_count),
        numPartitions=facts.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(F.col("freq") >= min_count)
        .select(
            F.sort_array("items").alias("categories"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("baskets"),
            F.try_divide("freq", F.lit(basket_count)).alias("support"),
        )
    )


def estimate_basket_value_percentiles(facts: DataFrame) -> DataFrame:
    """Compute each store's basket count and approximate p50, p90 and p99 basket values.

    The estimates use mergeable sketches, which avoids sorting a store's baskets in a single task.
    """
    fractions = [percentile / 100 for percentile in BASKET_PERCENTILES]
    estimates = F.percentile_approx("value", fractions, PERCENTILE_ACCURACY)
    return (
        facts.filter(all_not_null(*BASKET_KEY, "total_price"))
        .groupBy(*BASKET_KEY)
        .agg(F.sum("total_price").alias("value"))
        .groupBy("store_key")
        .agg(
            F.count("*").alias("baskets"),
            *(
                estimates[i].alias(f"p{pct}")
                for i, pct in enumerate(BASKET_PERCENTILES)
            ),
        )
    )
