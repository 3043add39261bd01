"""Tests for the generic DataFrame operators, using worked examples and brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows
from tillbook.operators.conform import conform_to_schema
from tillbook.operators.graphs import find_component_roots, page_rank
from tillbook.operators.joins import join_as_of, join_null_safe, join_star
from tillbook.operators.pairs import Groups
from tillbook.operators.ranking import compute_exact_quantiles, rank_rows
from tillbook.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from tillbook.operators.versioning import get_latest_per_key, upsert
from tillbook.session import create_small_dataframe, temporary_settings

NAN = float("nan")
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_star_join_keeps_unmatched_facts_and_fans_out_on_duplicate_keys(spark):
    facts = create_small_dataframe(spark, [("a",), ("A",), (None,)], "key string")
    dimension = create_small_dataframe(
        spark, [("a", 1), ("a", 2), (None, 3)], "key string, value int"
    )
    expected = [("a", 1), ("a", 2), ("A", None), (None, None)]
    assert_same_rows(join_star(facts, {"key": dimension}), expected)


def test_null_safe_join_distinguishes_null_from_empty_string(spark):
    left = create_small_dataframe(spark, [(None, 1), ("", 2)], "key string, x int")
    right = create_small_dataframe(spark, [(None, 3), ("b", 4)], "key string, y int")
    expected = [(None, 1, 3), ("", 2, None), ("b", None, 4)]
    assert_same_rows(join_null_safe(left, right, ["key"], "full"), expected)


def test_as_of_join_uses_latest_state_even_if_null(spark):
    states = [
        ("k", 10, "a"),
        ("k", 20, "a"),
        ("k", 30, None),
        ("k", 40, "a"),
        (None, 0, "z"),
    ]
    expected = [
        ("k", 9, None),
        ("k", 10, "a"),
        ("k", 29, "a"),
        ("k", 30, None),
        ("k", 99, "a"),
    ]
    expected += [("k", None, None), (None, 50, None)]
    events = create_small_dataframe(
        spark, [row[:2] for row in expected], "key string, at int"
    )
    states = create_small_dataframe(
        spark, states, "key string, since int, label string"
    )
    assert_same_rows(join_as_of(events, states, "key", "at", "since"), expected)


def test_upsert_merges_by_version_and_is_idempotent(spark):
    schema = "key string, value int, version int"
    current = [
        ("old", 10, 1),
        ("absent", 20, 1),
        ("newer", 40, 3),
        ("tie", 59, 2),
        (None, 60, 1),
    ]
    batch = [
        ("old", None, 2),
        ("new", 30, 2),
        ("newer", 41, 2),
        ("tie", 51, 2),
        (None, 61, 2),
    ]
    current = create_small_dataframe(spark, current, schema)
    batch = create_small_dataframe(spark, batch, schema)

    merged = upsert(current, batch, ["key"], "version")

    expected = {"old": None, "absent": 20, "new": 30, "newer": 40, "tie": 51, None: 61}
    assert_same_rows(merged.drop("version"), expected.items())
    assert_same_rows(upsert(merged, batch, ["key"], "version"), merged.collect())


def test_version_tiebreak_orders_null_lowest_and_nan_highest(spark):
    rows = [(1, None, 5), (1, -1.0, 5), (2, NAN, 5), (2, float("inf"), 5), (2, 0.0, 4)]
    rows = create_small_dataframe(spark, rows, "key int, value double, version int")
    assert_same_rows(
        get_latest_per_key(rows, ["key"], "version"), [(1, -1.0, 5), (2, NAN, 5)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("value", "source", "target"),
    [
        (2**31, "long", "int"),
        (1.5, "double", "int"),
        (1e39, "double", "float"),
        ("x", "string", "date"),
    ],
)
def test_conform_raises_on_lossy_or_invalid_cast(spark, ansi, value, source, target):
    df = create_small_dataframe(spark, [(value,)], f"amount {source}")
    with (
        temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}),
        pytest.raises(PySparkException, match=f"amount does not fit {target}"),
    ):
        conform_to_schema(df, StructType.fromDDL(f"amount {target}")).collect()


def test_conform_reorders_casts_and_fills_nulls(spark):
    df = create_small_dataframe(
        spark, [(None, "", 0), (2**31 - 1, None, 0)], "n long, text string, x int"
    )
    target = StructType.fromDDL("text string, n int")
    assert_same_rows(
        conform_to_schema(df, target, {"n": 0, "text": "?"}),
        [("", 0), ("?", 2**31 - 1)],
    )
    with pytest.raises(ValueError, match="typo"):
        conform_to_schema(df, target, {"typo": 0})


@pytest.mark.parametrize("chunked", [True, False])
def test_running_aggregates_match_with_and_without_chunking(spark, chunked):
    rng = random.Random(2)
    rows, expected = [], []
    for key in ("a", "", None):
        steps = sorted(rng.sample(range(-50, 50), 30))
        values = [rng.choice([None, None, rng.randrange(-9, 9)]) for _ in steps]
        for i, step in enumerate(steps):
            preceding = [value for value in values[:i] if value is not None]
            following = [value for value in values[i + 1 :] if value is not None]
            rows.append((key, step, values[i]))
            aggregates = (
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
            expected.append((*rows[-1], *aggregates))

    value = F.col("value")
    result = with_running_aggregates(
        create_small_dataframe(spark, rows, "key string, step int, value int"),
        ["key"],
        order="step",
        chunk=F.floor(F.col("step") / 7) if chunked else None,
        total=sum_before(value),
        high=max_before(value),
        low=min_after(value),
    )
    assert_same_rows(result, expected)


def test_ranks_are_contiguous_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [(key, rng.choice([5, 5, rng.randrange(100)])) for key in range(300)]
    df = create_small_dataframe(spark, rows, "key int, weight int")
    with temporary_settings(spark, NO_COALESCE_CONF):
        ranking = rank_rows(df, [F.desc("weight"), F.asc("key")], "weight")

    rows.sort(key=lambda row: (-row[1], row[0]))
    prefix_sums = list(accumulate((weight for _, weight in rows), initial=0))
    assert (ranking.size, ranking.total) == (300, prefix_sums[-1])
    assert_same_rows(
        ranking.rows, [(*row, i + 1, prefix_sums[i]) for i, row in enumerate(rows)]
    )


def test_quantiles_are_exact_across_ties_signs_and_magnitudes(spark):
    rng = random.Random(4)
    rows = [
        (rng.randint(-9, 9) * 10 ** rng.randrange(17), rng.randrange(2))
        for _ in range(103)
    ]
    quantiles = compute_exact_quantiles(
        create_small_dataframe(spark, rows, "x long, y int"), ["x", "y"], 103, tiles=5
    )
    for name, values in zip("xy", zip(*rows, strict=True), strict=True):
        assert quantiles[name] == [
            sorted(values)[rank - 1] for rank in (21, 42, 62, 83)
        ]


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_pair_counts_are_exact_for_small_and_large_groups(spark, min_shared):
    rng = random.Random(min_shared)
    sizes = [1, 2, 3, 4] * 10 + [6, 9, 9, 15, 25, 40]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    rows = [
        (group, member) for group, members in enumerate(baskets) for member in members
    ]
    rows += rows[:30] + [(None, 1), (1, None)]

    groups = Groups.of(
        create_small_dataframe(spark, rows, "basket int, item int"),
        ["basket"],
        "item",
        5,
    )

    pair_counts = Counter(
        pair for members in baskets for pair in combinations(members, 2)
    )
    assert groups.large is not None and groups.count == len(baskets)
    assert_same_rows(groups.per_member(), Counter(sum(baskets, [])).items())
    assert_same_rows(
        groups.pairs(min_shared),
        [(*pair, n) for pair, n in pair_counts.items() if n >= min_shared],
    )


def test_pair_counting_avoids_enumerating_pairs_of_large_groups(spark):
    # Enumerating these groups would produce ten billion pairs.
    large_df = spark.range(200_000).select(F.col("id") % 2, F.floor(F.col("id") / 2))
    small_df = create_small_dataframe(
        spark, [(7, 1), (7, 2), (8, 2), (8, -3)], "basket long, item long"
    )
    assert_same_rows(
        Groups.of(small_df.union(large_df), ["basket"], "item").pairs(3), [(1, 2, 3)]
    )


def test_connected_components_handle_long_chains_and_cycles(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        (200, 201),
        (201, 202),
        (202, 200),
        (201, 200),
        (300, 300),
    ]
    expected = [*((node, 0) for node in range(1, 100)), (201, 200), (202, 200)]
    assert_same_rows(
        find_component_roots(create_small_dataframe(spark, edges, "a int, b int")),
        expected,
    )


def test_page_rank_is_unchanged_by_splitting_high_degree_node(spark):
    edges = [(0, neighbor, neighbor) for neighbor in range(1, 12)] + [
        (1, 2, 7),
        (20, 21, 1),
    ]
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        contribs = {
            node: scores[node] / sum(weights[node].values()) for node in weights
        }
        scores = {
            node: 0.15 / len(weights)
            + 0.85 * sum(contribs[src] * w for src, w in neighbors.items())
            for node, neighbors in weights.items()
        }

    ranks = page_rank(
        create_small_dataframe(spark, edges, "a int, b int, weight int"),
        6,
        edges_per_slice=3,
    )
    assert_same_rows(
        ranks, [(node, len(weights[node]), scores[node]) for node in weights]
    )
