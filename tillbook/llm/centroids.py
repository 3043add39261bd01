"""The in-memory part of the vector index: balanced cluster centroids and their k-NN graph."""

import heapq
from typing import NamedTuple

import numpy as np

GRAPH_DEGREE = 16
MAX_REPLICAS = 4
# A vector is on a boundary if another centroid is within this multiple of the nearest's distance.
BOUNDARY_RATIO = 1.25

_REDUNDANT_RATIO = 0.25
_SPLIT_ITERATIONS = 8
_DISTANCES_PER_BATCH = 1_000_000


class Centroids(NamedTuple):
    """One centroid per posting list, and each centroid's neighbours in a connected graph."""

    points: np.ndarray
    neighbours: list[np.ndarray]

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists, returning parallel arrays of row indices and list ids.

        Each vector goes to its nearest list, and boundary vectors are replicated to nearby lists.
        A replica is skipped if its centroid is much closer to an already assigned centroid than to
        the vector, since a query is then likely to read both lists.
        """
        list_ids, distances = find_k_nearest(vectors, self.points, MAX_REPLICAS)
        assigned = distances <= BOUNDARY_RATIO * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            centroids = self.points[list_ids[:, rank]]
            for prev_rank in range(rank):
                gap = np.linalg.norm(
                    centroids - self.points[list_ids[:, prev_rank]], axis=1
                )
                redundant = assigned[:, prev_rank] & (
                    gap <= _REDUNDANT_RATIO * distances[:, rank]
                )
                assigned[:, rank] &= ~redundant
        return np.nonzero(assigned)[0], list_ids[assigned]

    def lists_to_read(
        self, query: np.ndarray, ratio: float, min_lists: int
    ) -> list[int]:
        """Find the posting lists to probe, using a best-first search of the centroid graph.

        The search radius is `ratio` times the distance to the nearest centroid, widened if needed
        to include `min_lists` lists.
        """
        unseen = np.ones(len(self.points), bool)
        frontier: list[tuple[float, int]] = []
        visited, best_distances = [], []
        new_ids = np.arange(
            0, len(self.points), max(1, len(self.points) // (4 * GRAPH_DEGREE))
        )
        radius = np.inf
        while True:
            unseen[new_ids] = False
            distances = np.linalg.norm(self.points[new_ids] - query, axis=1)
            for entry in zip(distances.tolist(), new_ids.tolist(), strict=True):
                heapq.heappush(frontier, entry)
            if not frontier or frontier[0][0] > radius:
                return [list_id for distance, list_id in visited if distance <= radius]
            distance, list_id = heapq.heappop(frontier)
            visited.append((distance, list_id))
            best_distances = sorted([*best_distances, distance])[:min_lists]
            if len(best_distances) == min_lists:
                radius = max(best_distances[-1], ratio * best_distances[0])
            new_ids = self.neighbours[list_id][unseen[self.neighbours[list_id]]]


def fit_centroids(sample: np.ndarray, n_lists: int, seed: int) -> Centroids:
    """Split a sample into equal-sized clusters and build a k-NN graph over their centroids."""
    points = np.array(
        _balanced_bisecting_kmeans(sample, n_lists, np.random.default_rng(seed))
    )
    # Also link consecutive centroids so that distant regions stay connected.
    adjacency = [{max(n - 1, 0), min(n + 1, n_lists - 1)} for n in range(n_lists)]
    for list_id, nearest in enumerate(
        find_k_nearest(points, points, GRAPH_DEGREE + 1)[0].tolist()
    ):
        for neighbour in nearest:
            adjacency[list_id].add(neighbour)
            adjacency[neighbour].add(list_id)
    return Centroids(points, [np.array(sorted(neighbours)) for neighbours in adjacency])


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest points, nearest first."""
    k = min(k, len(points))
    step = max(1, _DISTANCES_PER_BATCH // len(points))
    indices = np.empty((len(queries), k), np.int32)
    distances = np.empty((len(queries), k))
    for start in range(0, len(queries), step):
        sq_dists = squared_distances(queries[start : start + step], points)
        top_k = np.argpartition(sq_dists, k - 1)[:, :k]
        top_k = np.take_along_axis(
            top_k, np.take_along_axis(sq_dists, top_k, 1).argsort(), 1
        )
        indices[start : start + step] = top_k
        distances[start : start + step] = np.sqrt(
            np.take_along_axis(sq_dists, top_k, 1).clip(0)
        )
    return indices, distances


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix product.

    Rounding error scales with the norms of the vectors.
    """
    sq_dists = queries @ (-2 * points.T)
    sq_dists += np.einsum("ij,ij->i", queries, queries)[:, None]
    sq_dists += np.einsum("ij,ij->i", points, points)
    return sq_dists


def _balanced_bisecting_kmeans(
    sample: np.ndarray, n_lists: int, rng: np.random.Generator
) -> list:
    """Compute centroids by recursively applying 2-means with fixed cluster sizes."""
    if n_lists == 1:
        return [sample.mean(axis=0)]
    left_size = len(sample) * (n_lists // 2) // n_lists
    direction = rng.standard_normal(sample.shape[1])
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            sample[np.argpartition(sample @ direction, left_size)], [left_size]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    halves = (left, n_lists // 2), (right, n_lists - n_lists // 2)
    return [
        centroid
        for half in halves
        for centroid in _balanced_bisecting_kmeans(*half, rng)
    ]
