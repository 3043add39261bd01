"""Featurize texts as sliding windows of words, and words as bags of hashed character n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.batches import sizes_to_offsets, concat_ranges, slice_by_bytes

NGRAM_SIZES = (3, 4, 5, 6, 7)
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS
# The stride is half a window, so a phrase split by one window boundary is intact in another window.
WINDOW_WORDS = 128
# Pad smaller bags so that one n-gram shared with a toxic term cannot dominate a short word's score.
MIN_BAG_SIZE = 35

_PUNCTUATION = ".,;:!?\"'()[]{}<>«»“”‘’¿¡…"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 50_000


class _NgramChunk(NamedTuple):
    """N-grams for a `span` of the distinct words, each with its bucket and chunk-local word index."""

    span: slice
    buckets: np.ndarray
    owners: np.ndarray
    bag_sizes: np.ndarray


class SubwordBags(NamedTuple):
    """Subword features for a batch of concatenated texts, with one bag per distinct word."""

    chunks: list[_NgramChunk]
    distinct_words: int
    words: np.ndarray
    window_starts: np.ndarray
    window_ends: np.ndarray
    first_windows: np.ndarray

    def average(self, per_bucket: np.ndarray) -> np.ndarray:
        """Average bucket values over each word's bag, then over each window padded to full width."""
        # Use fixed point so that a window's sum does not depend on earlier texts in the batch.
        per_word = np.empty(self.distinct_words, np.int64)
        for span, buckets, word_ids, sizes in self.chunks:
            per_word[span] = (
                np.bincount(word_ids, per_bucket[buckets], len(sizes)) / sizes * 2**16
            )
        prefix_sums = sizes_to_offsets(per_word[self.words])
        return (prefix_sums[self.window_ends] - prefix_sums[self.window_starts]) / (
            2**16 * WINDOW_WORDS
        )

    def spread(self, per_window: np.ndarray, bucket_count: int) -> np.ndarray:
        """Backpropagate a gradient from windows to buckets (the transpose of `average`)."""
        deltas = np.zeros(len(self.words) + 1)
        np.add.at(deltas, self.window_starts, per_window / WINDOW_WORDS)
        np.subtract.at(deltas, self.window_ends, per_window / WINDOW_WORDS)
        per_word = np.bincount(
            self.words, deltas.cumsum(out=deltas)[:-1], self.distinct_words
        )
        per_bucket = np.zeros(bucket_count)
        for span, buckets, word_ids, sizes in self.chunks:
            np.add.at(per_bucket, buckets, (per_word[span] / sizes)[word_ids])
        return per_bucket

    def uses(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each bucket's occurrences in the selected texts, counting a word once per text."""
        lengths = np.diff(
            self.window_starts[self.first_windows], append=len(self.words)
        )
        text_ids = np.repeat(np.flatnonzero(text_mask), lengths[text_mask])
        pairs = np.sort(
            text_ids * self.distinct_words + self.words[text_mask.repeat(lengths)]
        )
        words = pairs[np.diff(pairs, prepend=-1) > 0] % self.distinct_words
        per_word = np.bincount(words, minlength=self.distinct_words).astype(np.uint32)
        per_bucket = np.zeros(BUCKETS, np.uint32)
        for span, buckets, word_ids, _ in self.chunks:
            np.add.at(per_bucket, buckets, per_word[span][word_ids])
        return per_bucket

    def restricted_to(self, buckets: np.ndarray) -> "SubwordBags":
        """Return the bags filtered to `buckets`, reindexed from 0. Other buckets count as zero."""
        index_map = np.full(BUCKETS, -1, np.int32)
        index_map[buckets] = np.arange(len(buckets))
        chunks = []
        for chunk in self.chunks:
            reindexed = index_map[chunk.buckets]
            mask = reindexed >= 0
            chunks.append(
                chunk._replace(buckets=reindexed[mask], owners=chunk.owners[mask])
            )
        return self._replace(chunks=chunks)


def subword_bags(texts: pa.Array) -> SubwordBags:
    """Build subword bags from whitespace-split, lowercased words stripped of outer punctuation.

    Consecutive duplicate words count once, so that weak similarity to a toxic term does not
    accumulate. Every text has at least one window, which is empty for a null text.
    """
    tokens = pc.utf8_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    vocab = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)

    # Splitting always yields at least one token, even for an empty text.
    word_ids = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    run_starts = np.diff(word_ids, prepend=-1) != 0
    run_starts[offsets[:-1]] = True
    run_starts = np.flatnonzero(run_starts)

    stride = WINDOW_WORDS // 2
    text_starts = run_starts.searchsorted(offsets)
    window_counts = np.maximum(1, (np.diff(text_starts) - 1) // stride)
    starts = np.repeat(text_starts[:-1], window_counts) + stride * concat_ranges(
        0, window_counts
    )
    return SubwordBags(
        chunks=[
            _hash_ngrams(vocab, span) for span in slice_by_bytes(vocab, _CHUNK_BYTES)
        ],
        distinct_words=len(vocab),
        words=word_ids[run_starts].astype(np.intp),
        window_starts=starts,
        window_ends=np.minimum(
            starts + WINDOW_WORDS, np.repeat(text_starts[1:], window_counts)
        ),
        first_windows=sizes_to_offsets(window_counts)[:-1],
    )


def _hash_ngrams(vocab: pa.Array, span: slice) -> _NgramChunk:
    words = vocab[span]
    delimited = f"<{'><'.join(words.to_numpy(zero_copy_only=False))}>"
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.uint16), pc.utf8_length(words).to_numpy() + 2
    )
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    buckets = []
    ngram_word_ids = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * _MULTIPLIER
        if size in NGRAM_SIZES:
            in_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
            buckets.append(
                (hashes.compress(in_word) >> 64 - BUCKET_BITS).astype(np.int32)
            )
            ngram_word_ids.append(word_ids[size - 1 :].compress(in_word))
    word_ids = np.concatenate(ngram_word_ids)
    sizes = np.maximum(MIN_BAG_SIZE, np.bincount(word_ids, minlength=len(words)))
    return _NgramChunk(span, np.concatenate(buckets), word_ids, sizes)
