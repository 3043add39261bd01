"""Partition customers' item lists into bounded-size blocks to cogroup with item features.

A regular join shuffles an item's features once per buyer. Here they are replicated once per block
that contains a buyer, and per-customer computation stays local to that block's task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import apply_join_hint
from tillbook.scratch import materialize

# Larger blocks reduce replication of item features but use more memory per task.
HOLDINGS_PER_BLOCK = 16_000_000
# Interactions use several times more memory as rows, so a block is aggregated in smaller partitions.
_INTERACTIONS_PER_PARTITION = 2_000_000
_LISTS_PER_SLICE = 10_000


@dataclass(frozen=True)
class CustomerBlocks:
    """`lists` holds each customer's `block` and `items`; `routes` maps each item to its `blocks`."""

    lists: DataFrame
    routes: DataFrame
    count: int

    @classmethod
    def of(cls, interactions: DataFrame, row_count: int) -> "CustomerBlocks":
        """Hash-partition up to `row_count` distinct (`customer_key`, `item`) pairs into blocks."""
        parallelism = interactions.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(parallelism, ceil(row_count / HOLDINGS_PER_BLOCK))
        partitions_per_block = max(
            1, ceil(row_count / num_blocks / _INTERACTIONS_PER_PARTITION)
        )
        partition_id = F.pmod(
            F.xxhash64("customer_key"), F.lit(num_blocks * partitions_per_block)
        ).cast("int")
        lists = materialize(
            interactions.select("customer_key", "item", partition_id.alias("part"))
            .repartitionById(num_blocks * partitions_per_block, "part")
            .groupBy("part", "customer_key")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .select(
                (F.col("part") % num_blocks).alias("block"), "customer_key", "items"
            )
        )
        block_items = lists.select("block", F.explode("items").alias("item")).distinct()
        routes = block_items.groupBy("item").agg(
            F.sort_array(F.collect_list("block")).alias("blocks")
        )
        return cls(lists, materialize(routes), num_blocks)

    def copies(self, items: DataFrame) -> DataFrame:
        """Replicate each row of `items` to every `block` that contains a buyer of its `item`."""
        routed = items.join(apply_join_hint(self.routes), "item")
        copies = routed.select(F.explode("blocks").alias("block"), *items.columns)
        return copies.repartitionById(self.count, "block")

    def pulls(self, copies: DataFrame) -> DataFrame:
        """Compute the embedding update (`pull`) per block and `item`.

        The update sums the mean embeddings (`point`) of the item's `n` buyers, minus the item's
        own contribution.
        """
        return self._apply(
            _compute_embedding_updates,
            ["items"],
            copies,
            "item long, n long, pull array<float>",
        )

    def with_tastes(self, copies: DataFrame) -> DataFrame:
        """Return each `customer_key` with its `items` and a parallel array of cluster IDs (`tastes`)."""
        columns = ["customer_key", "items"]
        schema = f"{self.lists.select(columns).schema.toDDL()}, tastes array<int>"
        return self._apply(_with_item_clusters, columns, copies, schema)

    def _apply(
        self, step: Callable, columns: list[str], copies: DataFrame, schema: str
    ) -> DataFrame:
        lists = self.lists.select("block", *columns).repartitionById(
            self.count, "block"
        )
        return (
            lists.groupBy("block")
            .cogroup(copies.groupBy("block"))
            .applyInArrow(step, schema)
        )


def _lookup_item_indices(lists: pa.Table, copies: pa.Table) -> np.ndarray:
    """Return the row index in `copies` of each item in the flattened lists."""
    return pc.index_in(pc.list_flatten(lists["items"]), copies["item"]).to_numpy()


def _compute_embedding_updates(lists: pa.Table, copies: pa.Table) -> pa.Table:
    lengths = pc.list_value_length(lists["items"]).to_numpy()
    split_points = np.arange(_LISTS_PER_SLICE, len(lists), _LISTS_PER_SLICE)
    index_slices = np.split(
        _lookup_item_indices(lists, copies), np.cumsum(lengths)[split_points - 1]
    )
    slices = list(zip(np.split(lengths, split_points), index_slices, strict=True))

    buyer_counts = np.zeros(len(copies), np.int64)
    self_weights = np.zeros(len(copies))
    for sizes, indices in slices:
        np.add.at(buyer_counts, indices, 1)
        np.add.at(self_weights, indices, np.repeat(1 / sizes, sizes))

    # Overwrite the embeddings in place with their updates, one dimension at a time.
    flat_embeddings = np.concatenate(
        [chunk.flatten().to_numpy() for chunk in copies["point"].chunks]
    )
    dimensions = flat_embeddings.reshape(len(copies), -1).T
    for dimension in dimensions:
        values = dimension.astype(np.float64)
        sums = -self_weights * values
        for sizes, indices in slices:
            means = np.add.reduceat(values[indices], np.cumsum(sizes) - sizes) / sizes
            np.add.at(sums, indices, np.repeat(means, sizes))
        dimension[:] = sums
    updates = pa.ListArray.from_arrays(
        np.arange(len(copies) + 1, dtype=np.int32) * len(dimensions), flat_embeddings
    )
    return pa.table({"item": copies["item"], "n": buyer_counts, "pull": updates})


def _with_item_clusters(lists: pa.Table, copies: pa.Table) -> pa.Table:
    sizes = pc.list_value_length(lists["items"]).to_numpy()
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    cluster_ids = copies["taste"].to_numpy()[_lookup_item_indices(lists, copies)]
    cluster_lists = pa.ListArray.from_arrays(offsets, cluster_ids)
    return lists.select(["customer_key", "items"]).append_column(
        "tastes", cluster_lists
    )
