"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, limit: int) -> list[slice]:
    """Cut texts into runs of about `limit` bytes. A longer text stays whole."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    _, firsts = np.unique(sizes_to_offsets(sizes)[:-1] // limit, return_index=True)
    return [slice(*ends) for ends in pairwise([*firsts.tolist(), len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of `text`, which bounds a task's arrays."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], limit):
            yield batch[rows]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists, a row each."""
    return lists.flatten().to_numpy().reshape(len(lists), width)
