"""Deduplicate documents by the Jaccard similarity of their word shingles, keeping one per group.

1. Compute a MinHash signature for each text, and collapse documents with identical shingle sets.
2. Cluster candidates using Chosen Path trees over the signatures.
3. Verify each cluster's edges exactly against the full shingle sets, in blocks of bounded size.
4. Group documents by the connected components of the verified edges.

There are no false positive edges. Pairs exactly at the threshold are found with the target recall,
and more similar pairs with higher probability. No size caps are applied, and no step materializes
all pairs in a group.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillbook.llm.batches import split_batches
from tillbook.llm.chosen_path import (
    TASK_NODE_DOCS,
    find_candidate_edges,
    plan_forest,
    build_spanning_forest,
)
from tillbook.llm.frames import (
    null_to_empty,
    store,
    store_and_aggregate,
    store_with_cleanup,
)
from tillbook.llm.shingles import (
    SIGNATURE_SIZE,
    shingle_set,
    signature,
    meets_jaccard_threshold,
)
from tillbook.operators.graphs import find_component_roots

_SLICE_BYTES = 2_000_000
# A multi-block cluster's anchors are its lowest-id document and a 1-in-N sample of its first block.
_ANCHOR_STRIDE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, target recall and per-task size limits for near-duplicate detection.

    A block holds about `block_docs` documents or `block_shingles` shingles, whichever limit is
    reached first.
    """

    words_per_shingle: int = 5
    percent: int = 80
    recall: float = 0.9999
    task_node_docs: int = TASK_NODE_DOCS
    block_docs: int = 1_000
    block_shingles: int = 500_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for every input row.

    `component_id` is the minimum id in the row's group. Rows with null text or no words are never
    matched. Rows with a null id are also never matched, and are kept. Rows that share an id are
    treated as one document, which can match on any of its texts. Other columns are ignored.
    """
    return store_with_cleanup(
        docs.sparkSession, lambda: _assign_components(docs, similarity)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    sketches = store(
        texts.mapInArrow(
            partial(_compute_sketches, similarity),
            "doc_id long, n_shingles long, digest binary, signature array<int>",
        )
    )
    valid_sketches = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    representatives = store(
        valid_sketches.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    exact_matches = valid_sketches.select("digest", F.col("doc_id").alias("a")).join(
        representatives, "digest"
    )
    signatures = valid_sketches.join(representatives, ["doc_id", "digest"], "semi")
    signatures = store(
        signatures.select("doc_id", "digest", "signature").distinct().drop("digest")
    )

    forest = plan_forest(similarity.percent / 100, similarity.recall)
    clusters = _find_clusters(
        find_candidate_edges(signatures, forest, similarity.task_node_docs)
    )
    shingle_counts = representatives.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    members = store(
        texts.join(clusters.join(shingle_counts, "doc_id"), "doc_id").distinct()
    )
    edges = _verify_edges(members, similarity).union(
        exact_matches.select("a", "doc_id")
    )

    roots = find_component_roots(edges).toDF("doc_id", "root")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def _find_clusters(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` in `edges` to its `cluster`, the minimum id in its connected component."""
    roots = find_component_roots(edges).toDF("doc_id", "cluster")
    return roots.union(roots.select("cluster").distinct().select("cluster", "cluster"))


def _verify_edges(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges connecting all documents in each cluster that meet the similarity threshold.

    Almost all clusters fit in one block. In larger clusters, each block is first compared with
    itself and with a few anchors replicated to every block. This connects the cluster's core (its
    main group of duplicates) in linear time. Only non-core documents are then compared across
    blocks.
    """
    block_counts, num_large_clusters = store_and_aggregate(
        members.groupBy("cluster").agg(_block_count(similarity)),
        F.count_if(F.col("blocks") > 1),
    )
    doc_hash = F.xxhash64("doc_id", "text")
    num_blocks = F.col("blocks")
    is_sampled = F.pmod(doc_hash, num_blocks * _ANCHOR_STRIDE) == 0
    is_anchor = (num_blocks > 1) & (is_sampled | (F.col("doc_id") == F.col("cluster")))
    anchor_tiles = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1))
    tiles = members.join(block_counts, "cluster").select(
        "*",
        F.explode(anchor_tiles.otherwise(F.array(F.pmod(doc_hash, num_blocks)))).alias(
            "tile"
        ),
        F.lit(True).alias("is_left"),
        is_anchor.alias("is_anchor"),
    )
    edges = store(_compare_tiles(tiles, similarity))
    if num_large_clusters:
        core_docs = (
            edges.filter("in_core")
            .select(F.col("a").alias("doc_id"), "in_core")
            .distinct()
        )
        large_cluster_docs = members.join(
            block_counts.filter(num_blocks > 1), "cluster", "semi"
        )
        flagged_docs = store(
            large_cluster_docs.join(core_docs, "doc_id", "left").fillna(
                False, "in_core"
            )
        )
        edges = edges.union(
            _compare_tiles(
                _build_unresolved_tiles(flagged_docs, similarity), similarity
            )
        )
    return edges.select("a", "b")


def _block_count(similarity: SimilarityConfig) -> Column:
    blocks_by_docs = F.count("*") / similarity.block_docs
    blocks_by_shingles = F.sum("n_shingles") / similarity.block_shingles
    return F.least(
        F.ceil(F.greatest(blocks_by_docs, blocks_by_shingles)), F.count("*")
    ).alias("blocks")


def _build_unresolved_tiles(
    flagged_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair each non-core document with every other document in its cluster."""
    # Non-core blocks are numbered first, followed by core blocks.
    in_core = F.col("in_core")
    num_blocks = F.col("blocks")
    num_noncore_blocks = F.col("outer")
    block_counts = flagged_docs.groupBy("cluster", "in_core").agg(
        _block_count(similarity)
    )
    block_counts = block_counts.groupBy("cluster").agg(
        F.sum(num_blocks).alias("blocks"),
        F.sum(F.when(~in_core, num_blocks)).alias("outer"),
    )
    doc_hash = F.xxhash64("doc_id", "text")
    block_id = F.when(
        in_core, num_noncore_blocks + F.pmod(doc_hash, num_blocks - num_noncore_blocks)
    ).otherwise(F.pmod(doc_hash, num_noncore_blocks))
    paired_block_id = F.explode(
        F.sequence(
            F.lit(0), F.when(in_core, num_noncore_blocks).otherwise(num_blocks) - 1
        )
    )
    return (
        flagged_docs.join(store(block_counts.filter(num_noncore_blocks > 0)), "cluster")
        .withColumn("block", block_id)
        .withColumn("partner", paired_block_id)
        .withColumn("tile", F.sort_array(F.array("block", "partner")))
        .withColumn("is_left", F.col("block") <= F.col("partner"))
        .withColumn("is_anchor", F.lit(False))
    )


def _compare_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare each tile's left-side documents with all its documents, using full shingle sets.

    Returns one row per matched document `a` in each tile, with the minimum id `b` of its component
    in that tile. `in_core` marks documents connected to the anchor that has the most edges to other
    anchors.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = tile["doc_id"].to_numpy()
        texts = tile["text"].to_pylist()
        left_rows, anchor_rows = (
            np.flatnonzero(tile[flag].to_numpy()) for flag in ("is_left", "is_anchor")
        )
        shingle_sets = [
            shingle_set(text, similarity.words_per_shingle) for text in texts
        ]
        adjacency = np.zeros((len(ids), len(ids)), bool)
        if len(left_rows):
            adjacency[left_rows] = meets_jaccard_threshold(
                [shingle_sets[row] for row in left_rows],
                shingle_sets,
                similarity.percent,
            )
        adjacency |= adjacency.T

        roots = np.arange(len(ids))
        for parent, children in build_spanning_forest(
            len(ids), lambda row, candidates: adjacency[row, candidates]
        ):
            roots[children] = roots[parent]
        core_anchor = max(
            anchor_rows, key=lambda row: adjacency[row, anchor_rows].sum(), default=None
        )
        in_core = roots == (-1 if core_anchor is None else roots[core_anchor])
        edges = pa.table({"a": ids, "b": ids[roots], "in_core": in_core})
        return edges.filter(in_core | (ids != ids[roots]))

    tile_key = F.xxhash64("cluster", "tile").alias("key")
    keyed_tiles = tiles.select(tile_key, "doc_id", "is_left", "is_anchor", "text")
    return keyed_tiles.groupBy("key").applyInArrow(
        compare_tile, "a long, b long, in_core boolean"
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        shingle_sets = [
            shingle_set(text, similarity.words_per_shingle)
            for text in batch["text"].tolist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                ],
                "signature": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1, dtype=np.int32) * SIGNATURE_SIZE,
                    np.concatenate([signature(shingles) for shingles in shingle_sets]),
                ),
            }
        )
