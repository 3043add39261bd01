"""Bloom filtering to drop most non-matching rows before a shuffle join."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import MAX_BROADCAST_ROWS
from tillbook.scratch import materialize

_BITS_PER_HASH = 4


def apply_bloom_filter(
    df: DataFrame,
    hashes: Sequence[Column],
    build_df: DataFrame,
    num_slots: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Keep rows where any of `hashes` is in the `hash` column of `build_df`, plus false positives.

    The filter has at most `num_slots` bitmasks, which bounds the broadcast size. The false positive
    rate is about 1% for up to five hashes per slot and increases beyond that.
    """
    build_hash = F.col("hash")
    by_slot = build_df.groupBy(F.pmod(build_hash, F.lit(num_slots)).alias("slot"))
    masks = materialize(by_slot.agg(F.bit_or(_bloom_mask(build_hash)).alias("mask")))
    joined, match_conditions = df, []
    for i, probe_hash in enumerate(hashes):
        slot_col, mask_col = f"_slot_{i}", f"_mask_{i}"
        join_condition = F.pmod(probe_hash, F.lit(num_slots)) == F.col(slot_col)
        joined = joined.join(
            F.broadcast(masks.toDF(slot_col, mask_col)), join_condition, "left"
        )
        match_conditions.append(
            F.col(mask_col).bitwiseAND(_bloom_mask(probe_hash))
            == _bloom_mask(probe_hash)
        )
    return joined.filter(reduce(or_, match_conditions)).select(df.columns)


def _bloom_mask(hash_col: Column) -> Column:
    positions = [
        F.shiftright(hash_col, 58 - 6 * n).bitwiseAND(63) for n in range(_BITS_PER_HASH)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
