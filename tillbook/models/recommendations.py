"""Recommend items a customer has not yet bought, using item clusters learned from all purchases.

Items bought by the same customers are grouped into clusters (the `taste` column). An item's score
for a customer is its buyer count times the customer's affinity (`appetite`) for its cluster. All
customers therefore rank a cluster's items in the same order, so the exact top recommendations come
from the top of a few rankings. The cost is linear in purchases, as no item pairs are enumerated.

A regular customer's items form one array, which is averaged and scored within a single task. A
catch-all account may have bought most of the catalogue, so it keeps one row per item and is
processed with joins instead.
"""

from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import all_not_null
from tillbook.models.clustering import with_cluster
from tillbook.models.customer_blocks import CustomerBlocks
from tillbook.operators.joins import (
    fits_broadcast,
    join_null_safe,
    apply_join_hint,
    union_all,
)
from tillbook.operators.ranking import rank_rows
from tillbook.sales.star import select_sale_dates
from tillbook.scratch import materialize, materialize_and_observe
from tillbook.session import run_concurrently, shuffle_partitions

NUM_ITEM_CLUSTERS = 24
# Smoothing prior: pseudo-purchases added to every customer, distributed by overall popularity.
PRIOR_PURCHASES = 10

_EMBEDDING_COLUMNS = [f"axis_{i}" for i in range(16)]
_DIFFUSION_STEPS = 3
_POSITIONS_PER_CHUNK = 10_000
_MAX_LISTED_ITEMS = 2_000
_LISTS_PER_SLICE = 500
_GLOBAL_CLUSTER_ID = -1


def get_purchases_before(facts: DataFrame, times: DataFrame, cutoff: date) -> DataFrame:
    """Return facts dated before `cutoff` that have a customer, an item and a positive quantity."""
    time_keys = (
        select_sale_dates(times)
        .filter(F.col("transaction_date") < cutoff)
        .select("time_key")
    )
    is_purchase = all_not_null("customer_key", "item_key", "time_key") & (
        F.col("quantity") > 0
    )
    return join_null_safe(
        facts.filter(is_purchase), time_keys.distinct(), ["time_key"], "left_semi"
    )


def recommend(
    purchases: DataFrame, count: int = 10, tastes: int = NUM_ITEM_CLUSTERS
) -> DataFrame:
    """Return each customer's top `count` items among those bought only by other customers."""
    interactions, customers, items = _index_customers_and_items(purchases)
    catch_all_accounts = materialize(
        customers.filter(F.col("bought") > _MAX_LISTED_ITEMS)
    )
    regular_interactions = interactions.filter(all_not_null("customer_key")).join(
        catch_all_accounts, "customer_key", "anti"
    )
    blocks, catch_all_interactions = run_concurrently(
        purchases.sparkSession,
        lambda: CustomerBlocks.of(
            regular_interactions.join(apply_join_hint(items), "item_key"),
            interactions.count(),
        ),
        lambda: _encode_interactions(interactions, catch_all_accounts, items),
    )
    # Joins need fewer jobs than blocks, and shuffle little if all interactions can be broadcast.
    if fits_broadcast(interactions):
        embeddings = _compute_item_embeddings(
            items, _encode_interactions(interactions, customers, items)
        )
    else:
        embeddings = _compute_item_embeddings(items, catch_all_interactions, blocks)
    item_clusters = materialize(_cluster_items(embeddings, tastes))

    rankings = _build_cluster_rankings(item_clusters)
    ranking_stats, prior = _compute_ranking_stats(rankings)
    histories = blocks.with_tastes(blocks.copies(item_clusters.select("item", "taste")))
    affinities = _compute_cluster_affinities(
        catch_all_interactions, item_clusters, catch_all_accounts, ranking_stats, prior
    )
    catch_all_recs = (
        _recommend_with_joins(catch_all_interactions, affinities, rankings, count)
        .join(catch_all_accounts, "customer")
        .join(items, "item")
        .select("customer_key", "position", "item_key", "score")
    )
    recommend_batches = partial(
        _recommend_from_batches,
        _collect_top_candidates(rankings, ranking_stats, items, count),
        prior,
        count,
    )
    return histories.mapInArrow(recommend_batches, catch_all_recs.schema).union(
        catch_all_recs
    )


def _index_customers_and_items(
    purchases: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct customer-item pairs and numeric ID tables for customers and items.

    The `customer` ID is arbitrary; the `item` ID is the item's popularity rank.
    """
    interactions = materialize(purchases.select("customer_key", "item_key").distinct())

    def index_customers() -> DataFrame:
        counts = interactions.groupBy("customer_key").agg(F.count("*").alias("bought"))
        return materialize(
            counts.withColumn("customer", F.monotonically_increasing_id())
        )

    def index_items() -> DataFrame:
        counts = interactions.groupBy("item_key").agg(F.count("*").alias("buyers"))
        ranked = rank_rows(counts, [F.desc("buyers"), F.asc("item_key")], "buyers").rows
        return materialize(
            ranked.select("item_key", F.col("position").alias("item"), "buyers")
        )

    return interactions, *run_concurrently(
        purchases.sparkSession, index_customers, index_items
    )


def _encode_interactions(
    interactions: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Encode the given customers' interactions as pairs of numeric customer and item IDs."""
    encoded = interactions.join(customers, "customer_key").join(items, "item_key")
    return materialize(encoded.select("customer", "item"))


def _compute_item_embeddings(
    items: DataFrame, interactions: DataFrame, blocks: CustomerBlocks | None = None
) -> DataFrame:
    """Return each `item` with its `buyers` count and embedding.

    Embeddings are initialized randomly, then iteratively updated to the mean of the other items
    their buyers purchased, so items with shared buyers converge. Each customer must appear in
    either `interactions` or `blocks`, not both.
    """
    buyers = F.col("buyers")
    random_init = [
        (F.hash("item", F.lit(axis)) / 2**31 / F.sqrt(buyers)).alias(axis)
        for axis in _EMBEDDING_COLUMNS
    ]
    packed = F.array(*_EMBEDDING_COLUMNS).cast("array<float>").alias("point")
    unpacked = [
        F.col("pull")[i].alias(axis) for i, axis in enumerate(_EMBEDDING_COLUMNS)
    ]
    embeddings = items.select("item", "buyers", *random_init)
    for step in range(_DIFFUSION_STEPS):
        customer_means = (
            interactions.join(embeddings, "item")
            .groupBy("customer")
            .agg(
                (1 / F.count("*")).alias("own_share"),
                *(F.avg(a).alias(a) for a in _EMBEDDING_COLUMNS),
            )
        )
        contributions = join_null_safe(
            interactions, customer_means, ["customer"], "inner"
        )
        contributions = contributions.withColumn("n", F.lit(1))
        if blocks:
            if step:
                block_embeddings = blocks.copies(embeddings.select("item", packed))
            else:
                # Generate the initial embeddings within each block to avoid shuffling them.
                initial_embeddings = blocks.copies(
                    items.select("item", "buyers")
                ).select("*", *random_init)
                block_embeddings = initial_embeddings.select("block", "item", packed)
            # A block has one row per item, so partial aggregation would only widen it to doubles.
            block_sums = (
                blocks.pulls(block_embeddings)
                .repartition("item")
                .select("item", "n", *unpacked)
            )
            contributions = union_all([contributions, block_sums], fill_missing=True)
        means = [
            (F.zeroifnull(F.sum(a)) / F.sum("n")).alias(a)
            for a in ["own_share", *_EMBEDDING_COLUMNS]
        ]
        item_means = contributions.groupBy("item").agg(F.struct(*means).alias("mean"))
        mean = F.col("mean")
        updated = [
            (mean[axis] - mean.own_share * F.col(axis)).alias(axis)
            for axis in _EMBEDDING_COLUMNS
        ]
        embeddings, centroid = materialize_and_observe(
            item_means.join(embeddings, "item").select("item", "buyers", *updated),
            F.array(
                *(
                    F.zeroifnull(F.sum(buyers * F.col(a)) / F.sum(buyers))
                    for a in _EMBEDDING_COLUMNS
                )
            ),
        )
        embeddings = embeddings.withColumns(
            {a: F.col(a) - c for a, c in zip(_EMBEDDING_COLUMNS, centroid, strict=True)}
        )
    return embeddings


def _cluster_items(embeddings: DataFrame, tastes: int) -> DataFrame:
    """Run k-means on L2-normalized embeddings; return `item`, `buyers` and cluster ID (`taste`)."""
    norm = F.sqrt(sum(F.col(axis) * F.col(axis) for axis in _EMBEDDING_COLUMNS))
    unit_vector = F.array(
        *(F.zeroifnull(F.try_divide(axis, norm)) for axis in _EMBEDDING_COLUMNS)
    )
    features = embeddings.select(
        "item", "buyers", array_to_vector(unit_vector).alias("features")
    )
    return with_cluster(features, "taste", tastes, weight="buyers").drop("features")


def _build_cluster_rankings(item_clusters: DataFrame) -> DataFrame:
    """Concatenate the global and per-cluster popularity rankings, numbering `place` from 1."""
    ranking = rank_rows(item_clusters, [F.col("taste"), F.col("item")], "buyers")
    by_cluster = ranking.rows.withColumn("place", F.col("position") + ranking.size)
    overall = item_clusters.withColumns(
        {"taste": F.lit(_GLOBAL_CLUSTER_ID), "place": F.col("item")}
    )
    return materialize(overall.unionByName(by_cluster.select(overall.columns)))


def _compute_ranking_stats(rankings: DataFrame) -> tuple[DataFrame, float]:
    """Return each ranking's bounds and interaction count `n`, and the prior (minimum) affinity."""
    ranking_stats, total = materialize_and_observe(
        rankings.groupBy("taste").agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.sum("buyers").alias("n"),
        ),
        F.coalesce(F.max("n"), F.lit(1)),
    )
    return ranking_stats, PRIOR_PURCHASES / total


def _collect_top_candidates(
    rankings: DataFrame, ranking_stats: DataFrame, items: DataFrame, count: int
) -> pa.Table:
    """Collect the items of each ranking that a regular customer could be recommended, in order.

    The result size is bounded regardless of the input size.
    """
    is_candidate = F.col("place") - F.col("first") < _MAX_LISTED_ITEMS + count
    candidates = rankings.join(F.broadcast(ranking_stats), "taste").filter(is_candidate)
    with_item_keys = (
        items.drop("buyers")
        .join(F.broadcast(candidates), "item")
        .drop("place", "first", "last")
    )
    return with_item_keys.toArrow().sort_by(
        [("taste", "ascending"), ("item", "ascending")]
    )


def _recommend_from_batches(
    heads: pa.Table, prior: float, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each customer's top `count` unpurchased items from the candidate table `heads`."""
    for batch in batches:
        for start in range(0, len(batch), _LISTS_PER_SLICE):
            histories = batch.slice(start, _LISTS_PER_SLICE)
            owners = np.repeat(
                np.arange(len(histories)), histories["items"].value_lengths()
            )
            purchased, clusters = (
                histories[name].flatten().to_numpy() for name in ("items", "tastes")
            )
            customers, row_indices, scores = _score_candidates(
                heads, prior, count, owners, clusters
            )
            items = heads["item"].to_numpy()[row_indices]
            order = np.lexsort((items, -scores, customers))
            # Purchased pairs come first, so a pair that first occurs among the candidates is
            # unpurchased, and that occurrence has its highest score.
            pair_keys = np.append(
                purchased * len(histories) + owners,
                (items * len(histories) + customers)[order],
            )
            first_indices = np.unique(pair_keys, return_index=True)[1] - len(purchased)
            unpurchased_indices = order[np.sort(first_indices[first_indices >= 0])]
            positions = _concat_ranges(np.bincount(customers[unpurchased_indices])) + 1
            top_indices = unpurchased_indices[positions <= count]
            yield pa.record_batch(
                {
                    "customer_key": histories["customer_key"].take(
                        customers[top_indices]
                    ),
                    "position": positions[positions <= count].astype(np.int32),
                    "item_key": heads["item_key"]
                    .take(row_indices[top_indices])
                    .combine_chunks(),
                    "score": scores[top_indices],
                }
            )


def _score_candidates(
    heads: pa.Table, prior: float, count: int, owners: np.ndarray, tastes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score the top k + `count` items of each ranking from which a customer bought k > 0 items.

    `owners` and `tastes` hold the customer index and cluster ID of each purchase. Returns parallel
    arrays of customer indices, row indices into `heads`, and scores.
    """
    pair_keys = np.append(tastes, np.full_like(owners, _GLOBAL_CLUSTER_ID)) * len(
        owners
    ) + np.tile(owners, 2)
    pair_keys, purchase_counts = np.unique(pair_keys, return_counts=True)
    clusters, customers = np.divmod(pair_keys, len(owners))
    starts, ends = heads["taste"].to_numpy().searchsorted([clusters, clusters + 1])
    affinities = (
        np.where(
            clusters != _GLOBAL_CLUSTER_ID,
            purchase_counts / heads["n"].to_numpy()[starts],
            0,
        )
        + prior
    )
    sizes = np.minimum(purchase_counts + count, ends - starts)
    row_indices = np.repeat(starts, sizes) + _concat_ranges(sizes)
    scores = np.repeat(affinities, sizes) * heads["buyers"].to_numpy()[row_indices]
    return np.repeat(customers, sizes), row_indices, scores


def _concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _recommend_with_joins(
    interactions: DataFrame, appetites: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top `count` unpurchased items, for purchase histories of any size."""
    candidates = wanted_places(appetites, count).join(rankings.drop("taste"), "place")
    candidates = candidates.select(
        "customer", "item", (F.col("appetite") * F.col("buyers")).alias("score")
    )
    score_window = Window.partitionBy("customer").orderBy(F.desc("score"), "item")
    return (
        union_all(
            [candidates, interactions.withColumn("owned", F.lit(True))],
            fill_missing=True,
        )
        .groupBy("customer", "item")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(F.isnull("owned"))
        .withColumn("position", F.row_number().over(score_window))
        .filter(F.col("position") <= count)
    )


def _compute_cluster_affinities(
    interactions: DataFrame,
    item_clusters: DataFrame,
    customers: DataFrame,
    ranking_stats: DataFrame,
    prior: float,
) -> DataFrame:
    """Return the affinity (`appetite`) and bounds for each ranking a customer has bought from."""
    by_cluster = (
        interactions.join(item_clusters, "item").groupBy("customer", "taste").count()
    )
    overall = customers.select(
        "customer", F.lit(_GLOBAL_CLUSTER_ID).alias("taste"), "bought"
    )
    observed_affinity = F.when(
        F.col("taste") != _GLOBAL_CLUSTER_ID, F.col("bought") / F.col("n")
    ).otherwise(0)
    purchase_counts = overall.union(by_cluster).join(
        F.broadcast(ranking_stats), "taste"
    )
    return purchase_counts.withColumn("appetite", observed_affinity + prior)


def wanted_places(appetites: DataFrame, count: int) -> DataFrame:
    """Generate the top k + `count` positions of each ranking from which a customer bought k items.

    This leaves room for `count` unpurchased items. Position ranges are chunked and repartitioned
    before they are exploded, to spread a catch-all account across tasks.
    """
    last = F.least("last", F.col("first") + F.col("bought") + count - 1)
    start = F.col("start")
    positions = F.sequence(start, F.least(start + _POSITIONS_PER_CHUNK - 1, last))
    chunk_starts = F.sequence("first", last, F.lit(_POSITIONS_PER_CHUNK))
    return (
        appetites.withColumn("start", F.explode(chunk_starts))
        .repartition(shuffle_partitions(appetites.sparkSession), "customer", "start")
        .select("customer", "appetite", F.explode(positions).alias("place"))
    )
