"""Approximate Euclidean nearest neighbour search over balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample to produce lists of roughly equal size. Each vector is
assigned to its nearest list, and boundary vectors are replicated to several. A query traverses a
graph of the centroids and probes the lists whose distance is within a pruning ratio of the nearest
centroid's. The ratio is calibrated on the sample against brute-force search to meet a target recall.

The index broadcasts only its centroids. Lists with many vectors or queries are split into tiles of
bounded size, which handles skew from any number of identical vectors or queries.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.batches import to_matrix
from tillbook.llm.centroids import (
    Centroids,
    fit_centroids,
    find_k_nearest,
    squared_distances,
)
from tillbook.llm.frames import store
from tillbook.session import shuffle_partitions

# Maximum number of scalar values in the sample, e.g. 62,500 vectors of 64 dimensions.
SAMPLE_VALUES = 4_000_000
TARGET_RECALL = 0.98
TILE_VECTORS, TILE_QUERIES = 4_000, 500

_SAMPLE_PER_LIST = 4
_CALIBRATION_QUERIES = 300
_ROWS_PER_BATCH = 2_000


class VectorIndex(NamedTuple):
    """An index of centroids, materialized `postings` (`id`, `vector`, `list`) and a pruning ratio."""

    centroids: Centroids
    postings: DataFrame
    ratio: float


def build_index(
    embeddings: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_values: int = SAMPLE_VALUES,
    seed: int = 0,
) -> VectorIndex:
    """Build an index of the valid (`vec_id`, `embedding`) rows, tuned for about k neighbours.

    A row is skipped if its id or vector is null, or if the vector is all zeros, has a null or
    non-finite component, or differs from the most common dimension. Other columns are ignored.
    """
    valid_embeddings = _filter_valid_embeddings(embeddings)
    dim_counts = valid_embeddings.groupBy(F.size("vector").alias("width")).count()
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "width").first() or (1, 0)
    vectors = valid_embeddings.filter(F.size("vector") == dim)

    # The prefilter is only an optimization: it stops each task sending a full sample to the limit.
    sample_size = max(1, sample_values // dim)
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "id"), 2**40)
    candidates = vectors.filter(
        sample_hash < 2**40 * min(1, (2 * sample_size + 100) / max(num_vectors, 1))
    )
    sample_table = candidates.orderBy(sample_hash, "id").limit(sample_size).toArrow()
    sample = _to_double_matrix(sample_table) if len(sample_table) else np.ones((1, dim))

    num_lists = max(1, min(math.isqrt(num_vectors), len(sample) // _SAMPLE_PER_LIST))
    centroids = fit_centroids(sample, num_lists, seed)
    emit_postings = partial(_emit_postings, _broadcast_centroids(vectors, centroids))
    postings = store(vectors.mapInArrow(emit_postings, _schema_with_list_id(vectors)))
    return VectorIndex(
        centroids,
        postings,
        _calibrate_pruning_ratio(centroids, sample, k, target_recall),
    )


def search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Find the approximate k nearest neighbours of each valid query.

    Returns `query_id`, a one-based `rank`, `vec_id` and `score`. The score is the distance in
    double precision, with ties broken by the smaller id. A query never matches its own id, and has
    fewer than k results only if the index has too few vectors. Duplicate rows count once.
    """
    valid_queries = _filter_valid_embeddings(queries).filter(
        F.size("vector") == index.centroids.points.shape[1]
    )
    emit_probes = partial(
        _emit_probes, _broadcast_centroids(queries, index.centroids), index.ratio, k + 1
    )
    repartitioned = valid_queries.repartition(
        shuffle_partitions(valid_queries.sparkSession), "id"
    )
    return _nearest_in_lists(
        store(
            repartitioned.mapInArrow(emit_probes, _schema_with_list_id(valid_queries))
        ),
        index.postings,
        k,
    )


def exact_search(embeddings: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Like `search`, but use tiled brute force over all vectors with the query's dimension."""
    probes, postings = (
        _filter_valid_embeddings(df).withColumn("list", F.size("vector"))
        for df in (queries, embeddings)
    )
    return _nearest_in_lists(probes, postings, k)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours found in `results`, or 1 if `ground_truth` is empty."""
    hits = results.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return the valid rows. Vectors keep their precision and are cast to double only in tasks."""
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "id", "vector"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _schema_with_list_id(vectors: DataFrame) -> StructType:
    return StructType(list(vectors.schema)).add("list", "integer")


def _to_double_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return to_matrix(vectors, len(vectors[0])).astype(float)


def _broadcast_centroids(df: DataFrame, centroids: Centroids) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(tuple(centroids))


def _calibrate_pruning_ratio(
    centroids: Centroids, sample: np.ndarray, k: int, target: float
) -> float:
    """Return the smallest pruning ratio that meets the `target` recall on calibration queries."""
    required_ratios = [1.0]
    queries = sample[:_CALIBRATION_QUERIES]
    for query, neighbours in zip(
        queries, find_k_nearest(queries, sample, k + 1)[0], strict=True
    ):
        distances = np.linalg.norm(centroids.points - query, axis=1)
        row_indices, list_ids = centroids.lists_of(sample[neighbours[1:]])
        min_list_distances = np.full(len(neighbours) - 1, np.inf)
        np.minimum.at(min_list_distances, row_indices, distances[list_ids])
        if distances.min() > 0:
            always_probed = min_list_distances <= np.sort(distances)[: k + 1][-1]
            required_ratios.extend(
                np.where(always_probed, 1, min_list_distances / distances.min())
            )
    return float(np.quantile(required_ratios, target, method="higher"))


def _emit_postings(
    shipped: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids = Centroids(*shipped.value)
    for batch, vectors in _iter_vector_batches(batches):
        row_indices, list_ids = centroids.lists_of(vectors)
        yield batch.take(row_indices).append_column("list", pa.array(list_ids))


def _emit_probes(
    shipped: Broadcast, ratio: float, at_least: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids = Centroids(*shipped.value)
    for batch, vectors in _iter_vector_batches(batches):
        for row, query in enumerate(vectors):
            list_ids = centroids.lists_to_read(query, ratio, at_least)
            yield batch.take([row] * len(list_ids)).append_column(
                "list", pa.array(list_ids, pa.int32())
            )


def _iter_vector_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch[start : start + _ROWS_PER_BATCH]
            yield chunk, _to_double_matrix(pa.table(chunk))


def _nearest_in_lists(probes: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Find each query's top k by bucketing each list's queries and vectors, one tile per pair."""

    def count_buckets(df: DataFrame, bucket_size: int, output_col: str) -> DataFrame:
        return df.groupBy("list").agg(
            F.ceil(F.count("*") / bucket_size).alias(output_col)
        )

    query_buckets = count_buckets(probes, TILE_QUERIES, "across")
    vector_buckets = count_buckets(postings, TILE_VECTORS, "down")
    bucket_counts = store(query_buckets.join(vector_buckets, "list"))

    def assign_tiles(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        # Safe to broadcast: there is one row per list, and the sample size bounds the list count.
        return (
            df.join(F.broadcast(bucket_counts), "list")
            .withColumn(bucket_col, F.pmod(F.xxhash64("id"), bucket_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
        )

    def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _nearest_in_tile(queries, vectors, k)

    tile_keys = ["list", "across", "down"]
    candidates = (
        assign_tiles(probes, "across", "down")
        .groupBy(tile_keys)
        .cogroup(assign_tiles(postings, "down", "across").groupBy(tile_keys))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _nearest_in_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(vectors):
        ids = vectors["id"].to_numpy()
        points = _to_double_matrix(vectors)
        query_points = _to_double_matrix(queries)
        if len(np.unique(ids)) < len(ids):
            dedup_keys = np.column_stack([ids, points.view(np.int64)])
            unique_indices = np.unique(dedup_keys, axis=0, return_index=True)[1]
            ids = ids[unique_indices]
            points = points[unique_indices]

        # The matrix product only selects candidates, allowing for rounding error and a self-match.
        sq_distances = squared_distances(query_points, points)
        kth = min(k, len(ids) - 1)
        thresholds = np.partition(sq_distances, kth)[:, kth]
        thresholds += 1e-9 * (np.abs(thresholds) + np.square(query_points).sum(axis=1))
        for row, query_id in enumerate(queries["id"].to_pylist()):
            candidates = np.flatnonzero(
                (sq_distances[row] <= thresholds[row]) & (ids != query_id)
            )
            scores = np.sqrt(
                np.square(points[candidates] - query_points[row]).sum(axis=1)
            )
            top_k = np.lexsort((ids[candidates], scores))[:k]
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += ids[candidates[top_k]].tolist()
            results["score"] += scores[top_k].tolist()
    column_types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table(results, pa.schema(column_types))
