"""Tests comparing the block-based and join-based recommendation implementations."""

import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.builders import table
from tillbook.models import customer_blocks, recommendations
from tillbook.models.customer_blocks import CustomerBlocks
from tillbook.session import temporary_settings


@pytest.fixture
def purchases(spark):
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 61)]
    rows = [
        (f"C{customer}", f"I{item}")
        for customer in range(150)
        for item in rng.choices(range(60), weights, k=rng.randint(1, 25))
    ]
    rows += [("walk-in", f"I{item}") for item in range(55)] + [("loner", "rarity")]
    return table(spark, "fct_transactions", "customer_key item_key", rows)


def test_blocks_and_joins_produce_same_item_embeddings(purchases, monkeypatch):
    monkeypatch.setattr(customer_blocks, "HOLDINGS_PER_BLOCK", 100)
    monkeypatch.setattr(customer_blocks, "_LISTS_PER_SLICE", 4)
    interactions, customers, items = recommendations._index_customers_and_items(
        purchases
    )
    is_walk_in = F.col("customer_key") == "walk-in"
    blocks = CustomerBlocks.of(
        interactions.filter(~is_walk_in).join(items, "item_key"), interactions.count()
    )
    walk_in_encoded = recommendations._encode_interactions(
        interactions, customers.filter(is_walk_in), items
    )
    all_encoded = recommendations._encode_interactions(interactions, customers, items)

    actual = sorted(
        recommendations._compute_item_embeddings(
            items, walk_in_encoded, blocks
        ).collect()
    )
    expected = sorted(
        recommendations._compute_item_embeddings(items, all_encoded).collect()
    )
    assert blocks.count >= interactions.count() / 100
    assert [tuple(row) for row in actual] == [
        pytest.approx(row[:], abs=1e-8) for row in expected
    ]


def test_only_customers_over_item_limit_fall_back_to_joins(
    spark, purchases, monkeypatch
):
    join_customer_counts = []
    original_func = recommendations.wanted_places

    def record_join_customer_count(preferences, count):
        join_customer_counts.append(preferences.select("customer").distinct().count())
        return original_func(preferences, count)

    def assign_fixed_clusters(df, name, clusters, weight):
        return df.withColumn(name, (F.col("item") % clusters).cast("int"))

    def collect_recommendations():
        return sorted(recommendations.recommend(purchases, tastes=3).collect())

    monkeypatch.setattr(recommendations, "wanted_places", record_join_customer_count)
    monkeypatch.setattr(recommendations, "with_cluster", assign_fixed_clusters)
    baseline = collect_recommendations()
    assert join_customer_counts == [0]

    monkeypatch.setattr(recommendations, "_MAX_LISTED_ITEMS", 25)
    monkeypatch.setattr(recommendations, "_LISTS_PER_SLICE", 7)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_recommendations() == baseline

    monkeypatch.setattr(recommendations, "_MAX_LISTED_ITEMS", 0)
    assert collect_recommendations() == baseline
    assert join_customer_counts == [0, 1, 152]


def test_executor_functions_unpickle_without_tillbook_installed():
    executor_funcs = (
        customer_blocks._compute_embedding_updates,
        customer_blocks._with_item_clusters,
        recommendations._recommend_from_batches,
    )
    script = "import pickle, sys; sys.modules['tillbook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_funcs),
        check=True,
    )
