"""The lattice of all segmentations of a batch of texts under a SentencePiece vocabulary.

Texts are split into words between any two bytes that are never adjacent in a piece. A state is a
byte position in a distinct word, and an edge is a piece that starts there. Each word's states are
therefore built once and shared by all its occurrences. A junction is a state that every path passes
through, and a span runs from one junction to the next.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillbook.llm.batches import sizes_to_offsets, concat_ranges

_SPACE_MARK = "▁"
# Vectorization only pays off across many spans. Very long spans, such as a run of one character,
# use a scalar loop instead, as do the last few unfinished spans during sampling.
_LONG_STRETCH, _FEW_STRETCHES = 500, 16


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log weight of each piece, and a trie for matching pieces against text."""

    pieces: pa.BinaryArray
    weights: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes
    # True for byte pairs that occur in no piece, indexed by 256 * first byte + second byte.
    separates: np.ndarray
    # One entry per depth: the node keys (256 * parent index + byte) and their piece ids, or -1.
    trie: list[tuple[pd.Index, np.ndarray]]

    @classmethod
    def parse(cls, model_proto: bytes) -> "Vocabulary":
        """Parse a serialized SentencePiece model, which must have byte fallback enabled.

        Unigram scores are log probabilities. BPE scores are merge ranks, so BPE pieces are
        assigned Zipfian probabilities in id order instead.
        """
        processor = SentencePieceProcessor(model_proto=model_proto)
        pieces, byte_ids, normal_pieces = [], {}, {}
        for piece_id in range(processor.vocab_size()):
            name = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                pieces.append(bytes([int(name[1:-1], 16)]))
                byte_ids[pieces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                pieces.append(b"")
            else:
                pieces.append(name.replace(_SPACE_MARK, " ").encode())
                normal_pieces[pieces[-1]] = piece_id
        if len(byte_ids) < 256:
            raise ValueError("the model must have byte fallback")

        normal_ids = list(normal_pieces.values())
        scores = np.array(processor.get_score(normal_ids))
        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        weights = np.full(len(pieces), scores.min())
        weights[normal_ids] = scores
        is_boundary = np.ones(256 * 256, bool)
        is_boundary[
            [256 * a + b for piece in normal_pieces for a, b in pairwise(piece)]
        ] = False
        return cls(
            pieces=pa.array(pieces, pa.binary()),
            weights=weights,
            byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
            prefix=(
                b" "
                if processor.encode("a", out_type=str)[0][0] == _SPACE_MARK
                else b""
            ),
            separates=is_boundary,
            trie=_build_trie(normal_pieces),
        )

    def spell(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of piece ids to bytes, stripping the model's leading space."""
        pieces = self.pieces.take(ids.flatten())
        piece_offsets = np.frombuffer(pieces.buffers()[1], np.int32)
        offsets = piece_offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        data = pieces.buffers()[2].to_pybytes()
        return [
            data[start:end].removeprefix(self.prefix)
            for start, end in pairwise(offsets)
        ]


def _build_trie(pieces: dict[bytes, int]) -> list[tuple[pd.Index, np.ndarray]]:
    levels, parents = [], {b"": 0}
    for depth in range(1, max(map(len, pieces)) + 1):
        nodes = sorted({piece[:depth] for piece in pieces if len(piece) >= depth})
        keys = pd.Index([256 * parents[node[:-1]] + node[-1] for node in nodes])
        levels.append(
            (keys, np.array([pieces.get(node, -1) for node in nodes], np.int32))
        )
        parents = {node: index for index, node in enumerate(nodes)}
    return levels


class Lattice:
    """The segmentation lattice for a batch of concatenated texts.

    A segmentation's probability is proportional to the product of its pieces' weights, raised to
    the power `alpha`. Each edge stores its log probability conditional on its source state,
    marginalized over all continuations. Summing these along a partial path therefore gives the
    exact log probability mass of its completions.
    """

    def __init__(
        self, vocabulary: Vocabulary, texts: Sequence[bytes], alpha: float
    ) -> None:
        texts = [text and vocabulary.prefix + text for text in texts]
        self.text_offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
        words = _split_words(
            vocabulary, b"".join(texts), self.text_offsets
        ).dictionary_encode()
        _, offsets, data = words.dictionary.buffers()
        word_offsets = np.frombuffer(offsets, np.int64, len(words.dictionary) + 1)
        codes = np.frombuffer(data, np.uint8, word_offsets[-1])
        word_ids = words.indices.to_numpy()
        self.states = concat_ranges(
            word_offsets[word_ids], np.diff(word_offsets)[word_ids]
        )

        sources, self.lengths, self.ids = _build_edges(vocabulary, codes, word_offsets)
        self.first_edges = sizes_to_offsets(np.bincount(sources, minlength=len(codes)))
        # Every path passes through every junction, so the spans between them are independent.
        max_end = np.maximum.accumulate(
            np.arange(len(codes)) + self.lengths[self.first_edges[:-1]]
        )
        self.is_junction = np.append(True, max_end == np.arange(1, len(codes) + 1))
        self.ends_stretch = self.is_junction[sources + self.lengths]
        self._stretch_starts = np.flatnonzero(self.is_junction[self.states])

        self.log_probs = self._conditioned(
            sources, alpha * vocabulary.weights[self.ids]
        )
        self._cumulative = self._cumulative_probs(sources)

    def edges_at(self, offset: int) -> range:
        """Return the outgoing edges at a byte offset in the concatenated texts."""
        state = self.states[offset]
        return range(self.first_edges[state], self.first_edges[state + 1])

    def walk(
        self, offset: int, uniform_at: Callable[[int], float]
    ) -> Iterator[tuple[int, int]]:
        """Sample a path from `offset` to the end of its span, yielding (offset, edge) pairs."""
        arrays = (
            self.states,
            self.first_edges,
            self._cumulative,
            self.lengths,
            self.ends_stretch,
        )
        states, first_edges, cdf, lengths, ends_span = map(memoryview, arrays)
        while True:
            edge = first_edges[states[offset]]
            sample = uniform_at(offset)
            while sample >= cdf[edge]:
                edge += 1
            yield offset, edge
            if ends_span[edge]:
                return
            offset += lengths[edge]

    def draw_paths(self, uniforms: np.ndarray) -> np.ndarray:
        """Sample a path through all texts, given one uniform random number per byte.

        Returns the selected edge at each byte offset, or -1 where no selected edge starts.
        Sampling is vectorized across spans, advancing one piece per step.
        """
        path_edges = np.full(len(self.states), -1, np.int32)
        offsets = self._stretch_starts
        while len(offsets) > _FEW_STRETCHES:
            edges = self.first_edges[self.states[offsets]]
            samples = uniforms[offsets]
            pending = np.flatnonzero(samples >= self._cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[samples[pending] >= self._cumulative[edges[pending]]]
            path_edges[offsets] = edges
            offsets = (offsets + self.lengths[edges]).compress(
                ~self.ends_stretch[edges]
            )
        for start in offsets.tolist():
            for offset, edge in self.walk(start, uniforms.item):
                path_edges[offset] = edge
        return path_edges

    def _conditioned(self, sources: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute conditional edge log probabilities with a backward pass vectorized over spans."""
        junctions = np.flatnonzero(self.is_junction)
        starts, states = junctions[:-1], junctions[1:] - 1
        # The last backward score is a sentinel that stays 0 and represents the end of any span.
        log_beta = np.zeros(len(self.is_junction))
        targets = np.where(self.ends_stretch, -1, sources + self.lengths)
        is_long = states - starts >= _LONG_STRETCH
        for first, last in zip(starts[is_long], states[is_long], strict=True):
            self._sum_in_turn(range(last, first - 1, -1), weights, targets, log_beta)
        starts = starts[~is_long]
        states = states[~is_long]
        while len(states):
            first_edges = self.first_edges[states]
            counts = self.first_edges[states + 1] - first_edges
            edges = concat_ranges(first_edges, counts)
            scores = weights[edges] + log_beta[targets[edges]]
            log_beta[states] = np.logaddexp.reduceat(
                scores, sizes_to_offsets(counts)[:-1]
            )
            is_active = states > starts
            starts = starts[is_active]
            states = states[is_active] - 1
        return weights + log_beta[targets] - log_beta[sources]

    def _sum_in_turn(
        self,
        states: range,
        weights: np.ndarray,
        targets: np.ndarray,
        log_beta: np.ndarray,
    ) -> None:
        """Run the backward pass sequentially over `states`, updating `log_beta` in place."""
        offsets, log_w, dst, log_b = map(
            memoryview, (self.first_edges, weights, targets, log_beta)
        )
        for state in states:
            scores = [
                log_w[n] + log_b[dst[n]]
                for n in range(offsets[state], offsets[state + 1])
            ]
            max_score = max(scores)
            log_b[state] = max_score + math.log(
                sum([math.exp(x - max_score) for x in scores])
            )

    def _cumulative_probs(self, sources: np.ndarray) -> np.ndarray:
        """Compute the CDF over each state's outgoing edges, ending at exactly 1."""
        # Use fixed-point arithmetic so that a state's sums do not depend on the preceding states.
        prefix_sums = sizes_to_offsets(
            (np.exp(self.log_probs) * 2**36).astype(np.int64)
        )
        cdf = (prefix_sums[1:] - prefix_sums[self.first_edges][sources]) / 2**36
        cdf[self.first_edges[1:] - 1] = 1
        return cdf


def _split_words(
    vocabulary: Vocabulary, data: bytes, text_offsets: np.ndarray
) -> pa.LargeBinaryArray:
    codes = np.frombuffer(data, np.uint8).astype(np.uint16)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.separates[256 * codes[:-1] + codes[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)


def _build_edges(
    vocabulary: Vocabulary, codes: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each matching piece's source state, length and id, sorted by state, longest first."""
    states = np.arange(len(codes))
    remaining_bytes = np.repeat(word_offsets[1:], np.diff(word_offsets)) - states
    char_lengths = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], codes, "right")
    has_piece = np.zeros(len(codes), bool)
    nodes = np.zeros(len(codes), np.int64)
    levels = []
    for length, (keys, piece_ids) in enumerate(vocabulary.trie, 1):
        nodes = keys.get_indexer(256 * nodes + codes[states + (length - 1)])
        ids = np.where(nodes < 0, -1, piece_ids[nodes])
        match_indices = np.flatnonzero(ids >= 0)
        matched = states[match_indices]
        levels.append(
            (matched, np.full(len(matched), length, np.int16), ids[match_indices])
        )
        has_piece[matched[char_lengths[matched] == length]] = True
        active = np.flatnonzero((nodes >= 0) & (remaining_bytes[states] > length))
        states, nodes = states[active], nodes[active]

    # Use byte fallback for characters that have no single-character piece.
    unmatched = np.flatnonzero(~has_piece)
    fallback = (
        unmatched,
        np.ones(len(unmatched), np.int16),
        vocabulary.byte_ids[codes[unmatched]],
    )
    sources, lengths, ids = map(
        np.concatenate, zip(*reversed(levels), fallback, strict=True)
    )
    order = np.argsort(sources, kind="stable")
    return sources[order], lengths[order], ids[order]
