"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples `BRANCHES` signature positions and, for each one, partitions its documents
into child nodes by their token at that position. Similar documents keep colliding, while
dissimilar ones are quickly separated. Splitting stops when a node is small, or when its documents
are so similar that splitting would only replicate them. Such a node is compared by brute force.

Large nodes are split with shuffles, and nodes that fit in one task are processed locally. Each leaf
emits only a spanning forest, so the edge count is linear in the size of a near-duplicate cluster.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import to_matrix
from tillbook.llm.frames import store, store_and_aggregate
from tillbook.llm.shingles import SIGNATURE_SIZE
from tillbook.operators.joins import join_null_safe, union_all

BRANCHES = 2
TASK_NODE_DOCS = 10_000
SMALL_NODE_DOCS = 250


class ForestParams(NamedTuple):
    """The number of trees and the minimum number of matching tokens for a candidate pair."""

    trees: int
    min_agreement: int


def plan_forest(similarity: float, recall: float) -> ForestParams:
    """Choose the smallest forest that achieves `recall` for pairs at the given similarity.

    Collisions of a pair that matches on a fraction p of its tokens form a branching process. With
    two branches, its extinction probability is at most ((1 - p) / p)^2, regardless of tree depth.
    """
    if not (0 < similarity <= 1 and 0 < recall < 1):
        raise ValueError("the similarity must be in (0, 1] and the recall in (0, 1)")
    size = SIGNATURE_SIZE
    miss_budget = (1 - recall) / 2
    pmf = [
        math.comb(size, n) * similarity**n * (1 - similarity) ** (size - n)
        for n in range(size + 1)
    ]
    min_agreement = max(n for n in range(size + 1) if sum(pmf[:n]) <= miss_budget)
    if min_agreement * BRANCHES <= size:
        raise ValueError("the similarity is too low to reach that recall")

    def miss_prob(n_trees: int) -> float:
        return sum(
            pmf[n] * (size / n - 1) ** (2 * n_trees)
            for n in range(min_agreement, size + 1)
        )

    return ForestParams(
        next(n for n in count(1) if miss_prob(n) <= miss_budget), min_agreement
    )


def find_candidate_edges(
    signatures: DataFrame, forest: ForestParams, task_node_docs: int = TASK_NODE_DOCS
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all candidate pairs.

    `signatures` should be a materialized table with `doc_id` and `signature` columns.
    """
    roots = signatures.withColumn(
        "node", F.explode(F.sequence(F.lit(1), F.lit(forest.trees)))
    )
    members = _expand_nodes(roots)
    fits_in_task = F.col("count") <= task_node_docs
    task_nodes, edges = [], []
    while True:
        node_sizes = members.groupBy("node").count().filter(F.col("count") > 1)
        with_sizes = join_null_safe(members, node_sizes, ["node"], "inner")
        with_sizes, oversized_count = store_and_aggregate(
            with_sizes, F.count_if(~fits_in_task)
        )
        task_nodes.append(with_sizes.filter(fits_in_task))
        if not oversized_count:
            break
        oversized = _with_density(
            store(with_sizes.filter(~fits_in_task).join(signatures, "doc_id"))
        )
        edges.append(oversized.filter("dense").select("doc_id", "pivot").toDF("a", "b"))
        members = _expand_nodes(oversized.filter(~F.col("dense")))

    nodes = (
        union_all(task_nodes)
        .join(signatures, "doc_id")
        .repartition("node")
        .sortWithinPartitions("node", "doc_id")
        .select("node", "doc_id", "signature")
    )
    return union_all(
        [
            *edges,
            nodes.mapInArrow(partial(_process_nodes_locally, forest), "a long, b long"),
        ]
    )


def build_spanning_forest(
    n_vertices: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a graph's spanning forest.

    `is_adjacent(vertex, others)` returns a boolean mask of the vertex's neighbours in `others`.
    Each vertex is compared only with unvisited vertices.
    """
    unvisited, frontier = np.arange(n_vertices), []
    while len(unvisited):
        if frontier:
            vertex = frontier.pop()
        else:
            vertex, unvisited = unvisited[0], unvisited[1:]
        is_neighbour = is_adjacent(vertex, unvisited)
        if is_neighbour.any():
            neighbours, unvisited = (
                unvisited[is_neighbour].tolist(),
                unvisited[~is_neighbour],
            )
            frontier += neighbours
            yield from ((vertex, neighbour) for neighbour in neighbours)


def _expand_nodes(nodes: DataFrame) -> DataFrame:
    def child_id(branch: int) -> Column:
        path = F.xxhash64("node", F.lit(branch))
        return F.xxhash64(
            path, F.col("signature")[F.pmod(path, SIGNATURE_SIZE).cast("int")]
        )

    return nodes.select(
        F.explode(F.array(*map(child_id, range(BRANCHES)))).alias("node"), "doc_id"
    )


def _with_density(members: DataFrame) -> DataFrame:
    """Add a random `pivot` document per node and a `dense` flag.

    A node is dense if at least 90% of its documents are similar to the pivot. All pairs in a dense
    node are treated as candidates.
    """
    pivot = F.min_by(
        F.struct("doc_id", "signature"), F.xxhash64("node", "doc_id")
    ).alias("drawn")
    matches = F.zip_with("signature", "drawn.signature", lambda a, b: a == b)
    is_similar = F.size(F.array_remove(matches, False)) * BRANCHES >= SIGNATURE_SIZE
    node_density = (
        join_null_safe(members, members.groupBy("node").agg(pivot), ["node"], "inner")
        .groupBy("node", F.col("drawn.doc_id").alias("pivot"))
        .agg((F.avg(is_similar.cast("int")) >= 0.9).alias("dense"))
    )
    return join_null_safe(members, store(node_density), ["node"], "inner")


def _process_nodes_locally(
    forest: ForestParams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_node(batches):
        ids, signatures = batch["doc_id"].to_numpy(), to_matrix(
            batch["signature"], SIGNATURE_SIZE
        )
        nodes, starts = np.unique(batch["node"].to_numpy(), return_index=True)
        edges = {
            edge
            for node, rows in zip(
                nodes, np.split(np.arange(len(ids)), starts[1:]), strict=True
            )
            for edge in _find_subtree_edges(
                signatures, rows, int(node) % 2**64, forest.min_agreement
            )
        }
        endpoints = ids[np.array(sorted(edges), np.intp).reshape(-1, 2)]
        yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _rebatch_by_node(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by node so that no node spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        nodes = combined["node"].to_numpy()
        last_node_start = nodes.searchsorted(nodes[-1])
        pending = [combined[last_node_start:]]
        if last_node_start:
            yield combined[:last_node_start]
    yield from pending


def _find_subtree_edges(
    signatures: np.ndarray, rows: np.ndarray, seed: int, min_agreement: int
) -> Iterator[tuple[int, int]]:
    """Yield candidate edges among the given rows of a signature matrix."""
    # Comparing each token's lowest byte is enough: collisions only cause false positives.
    sketches = signatures[rows].astype(np.uint8)
    if len(rows) > SMALL_NODE_DOCS:
        rng = np.random.default_rng(seed)
        # Splitting scales the number of comparisons by `BRANCHES` times the mean match rate.
        if (sketches == rng.permutation(sketches)).mean() * BRANCHES < 2 / 3:
            for pos in rng.integers(SIGNATURE_SIZE, size=BRANCHES):
                order = rows[np.argsort(signatures[rows, pos], kind="stable")]
                for child in np.split(
                    order, np.flatnonzero(np.diff(signatures[order, pos])) + 1
                ):
                    if len(child) > 1:
                        yield from _find_subtree_edges(
                            signatures, child, rng.integers(2**63), min_agreement
                        )
            return

    def is_candidate(row: int, others: np.ndarray) -> np.ndarray:
        return (sketches[others] == sketches[row]).sum(
            axis=1, dtype=np.uint8
        ) >= min_agreement

    yield from (
        (rows[a], rows[b]) for a, b in build_spanning_forest(len(rows), is_candidate)
    )
