"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.builders import documents, make_numbered_docs, words
from tillbook.llm import queries
from tillbook.llm.chosen_path import find_candidate_edges, plan_forest
from tillbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillbook.llm.shingles import shingle_set, signature
from tillbook.plain_sql import get_statement
from tillbook.session import create_small_dataframe


def brute_force_near_dedup(texts, shingle_size=5, threshold_pct=80):
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(1, len(tokens) - shingle_size + 1))
        }
        for tokens in map(str.split, texts)
    ]
    groups = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if groups[a] != groups[b] and 100 * len(left & right) >= threshold_pct * len(
            left | right
        ):
            min_id, max_id = sorted((groups[a], groups[b]))
            groups = [min_id if group == max_id else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, i == group) for i, group in enumerate(groups)
    ]


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for word in words(rng, num_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def corpus():
    """Generate near-threshold variants, a chain of successive edits and texts sharing a passage."""
    rng = random.Random(0)
    base = words(rng, 120)
    passage = words(rng, 40)
    chain = [words(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(300)]
    overlapping = [passage + words(rng, 45) for _ in range(400)]
    texts = (
        variants
        + chain
        + overlapping
        + [apply_random_edits(rng, doc, 1) for doc in overlapping[:40]]
    )
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(task_node_docs=150, block_docs=40)],
    ids=["in_tasks", "spread_out"],
)
def test_groups_match_brute_force(spark, similarity):
    texts = corpus()
    assert_same_rows(
        find_near_duplicates(make_numbered_docs(spark, texts), similarity),
        brute_force_near_dedup(texts),
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(1)
    doc_a = words(rng, 24)
    doc_b = words(rng, 24)
    long_doc = words(rng, 100_000)
    cases = [
        (None, "a b", 1, None, True),
        (1, None, 0, 1, True),
        (2, " \n", 0, 2, True),
        (3, "a b", 1, 3, True),
        (3, "a b", 1, 3, True),
        (4, "\tA\vB ", 1, 3, False),
        (5, "a\u00a0b", 1, 5, True),
        (6, "É", 1, 6, True),
        (7, "é", 1, 7, True),
        (8, " ".join(doc_a), 20, 8, True),
        (9, " ".join(doc_a[:20]), 16, 8, False),
        (10, " ".join(doc_b), 20, 10, True),
        (11, " ".join(doc_b[:19]), 15, 11, True),
        (12, " ".join(long_doc), 99_996, 12, True),
        (13, " ".join(long_doc[10_000:]), 89_996, 12, False),
        (14, " ".join(long_doc[:70_000]), 69_996, 14, True),
    ]
    docs = documents(spark, [row[:2] for row in cases])
    assert_same_rows(find_near_duplicates(docs), [(row[0], *row[2:]) for row in cases])


def test_empty_input_preserves_columns(spark):
    deduped_df = drop_near_duplicates(documents(spark, []))
    assert (
        deduped_df.columns == documents(spark, []).columns
        and deduped_df.collect() == []
    )


def test_candidate_edge_count_is_linear_in_group_size(spark):
    rng = random.Random(2)
    forest = plan_forest(0.8, 0.9999)
    base = words(rng, 300)
    shingle_sets = [
        shingle_set(" ".join(apply_random_edits(rng, base, 1)).encode(), 5)
        for _ in range(2000)
    ]
    rows = [
        (doc_id, signature(shingles).tolist())
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    edges_df = find_candidate_edges(
        create_small_dataframe(spark, rows, "doc_id long, signature array<int>"), forest
    )
    num_edges, num_targets = edges_df.agg(F.count("*"), F.count_distinct("b")).first()
    assert num_targets == 1999 and num_edges < 2 * forest.trees * 2000


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert plan_forest(0.8, 0.9).trees < plan_forest(0.8, 0.9999).trees
    assert plan_forest(0.95, 0.9999).trees < plan_forest(0.8, 0.9999).trees
    with pytest.raises(ValueError, match="too low"):
        plan_forest(0.5, 0.99)


def test_corpus_groups_match_reference_sql(spark, medium_dir):
    groups_df = queries.near_duplicate_groups(spark, medium_dir)
    assert_matches_sql(groups_df, get_statement("near_duplicate_groups"), medium_dir)
