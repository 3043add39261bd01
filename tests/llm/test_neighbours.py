"""Tests for the vector index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.builders import with_conflicting_columns
from tillbook.llm import neighbours, queries
from tillbook.llm.centroids import fit_centroids
from tillbook.llm.neighbours import build_index, exact_search, recall, search
from tillbook.session import create_small_dataframe
from tillbook.sources.parquet import read_table


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.normal(rng.choice(rng.normal(scale=3, size=(30, 16)), count))


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        query = vectors[query_id]
        ranked = sorted(
            (math.dist(query, v), i) for i, v in enumerate(vectors) if i != query_id
        )
        yield from (
            (query_id, rank, i, score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


def test_index_fitted_on_sample_covers_all_rows_and_meets_recall_target(spark):
    vectors = make_clustered_vectors(4000).tolist()
    vectors_df = embeddings(spark, list(enumerate(vectors)))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    index = build_index(vectors_df, 10, sample_values=16 * 1000)
    assert (
        index.postings.select("id").distinct().count() == 4000 < index.postings.count()
    )

    exact_df = exact_search(vectors_df, queries_df, 10)
    assert_same_rows(exact_df, brute_force_knn(vectors, range(0, 4000, 50), 10))
    assert recall(search(index, queries_df, 10), exact_df) >= 0.95


def test_graph_search_returns_exactly_the_posting_lists_within_distance_ratio():
    vectors = make_clustered_vectors(4000)
    centroids = fit_centroids(vectors, 400, seed=0)
    for query in vectors[:50]:
        distances = np.linalg.norm(centroids.points - query, axis=1)
        radius = max(1.3 * distances.min(), np.sort(distances)[10])
        list_ids = centroids.lists_to_read(query, 1.3, 11)
        assert sorted(list_ids) == np.flatnonzero(distances <= radius).tolist()


def test_duplicate_vectors_span_tiles_and_ties_break_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 40)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 3)
    vectors = make_clustered_vectors(600)
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = search(
        build_index(vectors_df, 5), vectors_df.filter("vec_id % 60 = 0"), 5
    )
    assert_same_rows(result_df, brute_force_knn(vectors.tolist(), range(0, 600, 60), 5))


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (-1, [1.0, 0.0]),
        *[(-2, [4.0, 4.0])] * 20,
        (None, [1.0, 1.0]),
        *enumerate(invalid),
    ]
    vectors_df = embeddings(spark, rows)
    result_df = search(build_index(vectors_df, 10), vectors_df, 10)
    assert_same_rows(result_df, [(-1, 1, -2, 5.0), (-2, 1, -1, 5.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=len)
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert search(build_index(vectors_df, 10), vectors_df, 10).collect() == []


def test_corpus_search_recall_is_at_least_90_percent(spark, medium_dir):
    vectors_df = read_table(spark, medium_dir, "embeddings")
    result_df = queries.nearest_neighbours(spark, medium_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            result_df,
            exact_search(vectors_df, vectors_df.filter("vec_id % 100 = 0"), 10),
        )
        >= 0.9
    )
