"""Word shingling, MinHash signatures, and exact Jaccard similarity within a block of sets."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tillbook.llm.batches import mix64

SIGNATURE_SIZE = 128

# An odd multiplier permutes the 32-bit integers, which suffices as shingles are already hashed.
_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_BATCH = 2048


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `words_per_shingle` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = word_hashes
    for offset in range(1, min(words_per_shingle, len(word_hashes))):
        shingles = mix64(shingles[:-1]) + word_hashes[offset:]
    return _dedup_sorted(np.sort(shingles))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature. Two sets' per-entry match probability is their Jaccard index."""
    min_hashes = np.full(SIGNATURE_SIZE, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        batch = shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
        np.minimum(
            min_hashes, (_MULTIPLIERS[:, None] * batch).min(axis=1), out=min_hashes
        )
    return min_hashes.view(np.int32)


def meets_jaccard_threshold(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Check exactly whether 100 * intersection >= threshold_pct * union for each left-right pair."""
    (left_rows, left_values), (right_rows, right_values) = _build_inverted_index(
        left
    ), _build_inverted_index(right)
    common = np.intersect1d(
        _dedup_sorted(left_values), _dedup_sorted(right_values), assume_unique=True
    )

    def build_incidence_matrix(
        rows: np.ndarray, values: np.ndarray, num_sets: int, batch: np.ndarray
    ) -> np.ndarray:
        in_range = slice(
            values.searchsorted(batch[0]), values.searchsorted(batch[-1], "right")
        )
        columns = batch.searchsorted(values[in_range])
        in_batch = batch[columns] == values[in_range]
        matrix = np.zeros((num_sets, len(batch)), np.float32)
        matrix[rows[in_range][in_batch], columns[in_batch]] = 1
        return matrix

    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(common), _SHINGLES_PER_BATCH):
        batch = common[start : start + _SHINGLES_PER_BATCH]
        left_matrix = build_incidence_matrix(left_rows, left_values, len(left), batch)
        intersection_sizes += (
            left_matrix
            @ build_incidence_matrix(right_rows, right_values, len(right), batch).T
        )
    size_sums = np.add.outer(
        [len(shingles) for shingles in left], [len(shingles) for shingles in right]
    )
    return 100 * intersection_sizes >= threshold_pct * (size_sums - intersection_sizes)


def _build_inverted_index(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices and shingles, sorted by shingle."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    return (
        np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[order],
        values[order],
    )


def _dedup_sorted(values: np.ndarray) -> np.ndarray:
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
