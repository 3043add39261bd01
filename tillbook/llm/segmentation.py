"""Sample distinct SentencePiece segmentations of each text, and decode piece ids back to text.

Adding Gumbel noise to the log probability of every segmentation and keeping the top k samples k of
them without replacement (Kool et al., 2019). An A* search finds the top k without enumerating the
rest. Its priority queue holds disjoint sets of segmentations, each keyed by its maximum perturbed
score, a truncated Gumbel variable located at the set's log mass. Each step pops the best set,
samples its best path, and enqueues the remainder as the subsets that branch off that path.

Encoding is a narrow transformation, with no shuffle. The noise is seeded by the row key, so
samples are deterministic across task retries and repartitioning.
"""

import heapq
import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.batches import sizes_to_offsets, split_batches
from tillbook.llm.frames import null_to_empty
from tillbook.llm.lattice import Lattice, Vocabulary

DEFAULT_SAMPLES = 2
DEFAULT_ALPHA = 0.5
DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_BYTES = 1_000_000
_SAMPLE_COLUMNS = (
    "rank int, ids array<int>, log_prob double, log_inclusion double, decodes boolean"
)


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file, by default `DEFAULT_MODEL` under `$TOKENIZER_DIR`."""
    path = (
        Path(model_file)
        if model_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return Vocabulary.parse(path.read_bytes())


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = DEFAULT_SAMPLES,
    alpha: float = DEFAULT_ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Draw `samples` distinct segmentations of each full text, or all of them if there are fewer.

    Returns `doc_id`, a 1-based `rank`, the piece `ids`, the segmentation's `log_prob`, its
    `log_inclusion` (the log probability of being sampled, for unbiased estimates) and `decodes`,
    the result of a round-trip check on each sample. A higher `alpha` gives more weight to the most
    likely segmentations. Texts are not normalized, so encoding is lossless.

    A null or empty text yields one sample with no ids. Rows with the same id and text get the same
    samples, a null id is a valid key, and other columns are ignored.
    """
    seeded_df = docs.select(
        "doc_id",
        F.xxhash64(F.lit(seed), "doc_id").alias("seed"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    schema = StructType(
        [seeded_df.schema["doc_id"], *StructType.fromDDL(_SAMPLE_COLUMNS)]
    )
    return seeded_df.mapInArrow(partial(_encode, vocabulary, samples, alpha), schema)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text, keeping nulls, skipping control ids and replacing invalid UTF-8."""

    @F.arrow_udf("string")
    def to_text(id_lists: pa.Array) -> pa.Array:
        texts = [data.decode(errors="replace") for data in vocabulary.spell(id_lists)]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return to_text(ids)


class _Branch(NamedTuple):
    """The set of segmentations with the edge prefix `head` whose next edge is not in `barred`."""

    score: float
    head: np.ndarray
    barred: tuple[int, ...]

    def __lt__(self, other: "_Branch") -> bool:
        return self.score > other.score


class _AStarSearch:
    """Gumbel-perturbed A* search over a single text in a lattice."""

    def __init__(self, lattice: Lattice, text: int, seed: int) -> None:
        self.lattice = lattice
        self.start, self.end = lattice.text_offsets[text : text + 2].tolist()
        self.random = np.random.default_rng(seed % 2**64)
        self.queue = [_Branch(self.random.gumbel(), np.empty(0, np.int32), ())]
        self.paths: list[np.ndarray] = []
        self.log_probs: list[float] = []

    def advance(self, sampled_edges: np.ndarray, max_branches: int) -> None:
        """Find the next best segmentation and enqueue up to `max_branches` new branches."""
        if self.queue:
            branch = heapq.heappop(self.queue)
            path = self._winner(branch, sampled_edges)
            edge_log_probs = self.lattice.log_probs.take(path)
            self.paths.append(path)
            self.log_probs.append(edge_log_probs.sum())
            self._split(branch, path, edge_log_probs, max_branches)

    def _winner(self, branch: _Branch, sampled_edges: np.ndarray) -> np.ndarray:
        """Draw the branch's best path: a plain random path that joins the fresh `sampled_edges`."""
        lattice, alt_edges = self.lattice, []
        offset = self.start + int(lattice.lengths[branch.head].sum())
        if branch.barred:
            allowed = [
                edge for edge in lattice.edges_at(offset) if edge not in branch.barred
            ]
            perturbed = lattice.log_probs[allowed] + self.random.gumbel(
                size=len(allowed)
            )
            alt_edges.append(allowed[perturbed.argmax()])
            if not lattice.ends_stretch[alt_edges[0]]:
                next_offset = offset + int(lattice.lengths[alt_edges[0]])
                alt_edges += (
                    edge
                    for _, edge in lattice.walk(
                        next_offset, lambda _: self.random.random()
                    )
                )
            offset += int(lattice.lengths[alt_edges].sum())
        suffix = sampled_edges[offset : self.end]
        return np.concatenate(
            [branch.head, np.array(alt_edges, np.int32), suffix.compress(suffix >= 0)]
        )

    def _split(
        self,
        branch: _Branch,
        path: np.ndarray,
        edge_log_probs: np.ndarray,
        max_branches: int,
    ) -> None:
        """Enqueue the rest of a branch, split by the step at which paths diverge from `path`."""
        prefix_len = len(branch.head)
        with np.errstate(divide="ignore"):
            log_masses = np.log(-np.expm1(edge_log_probs))
        log_masses[:prefix_len] = -np.inf
        if branch.barred:
            offset = self.start + int(self.lattice.lengths[branch.head].sum())
            other_edges = sorted(
                {*self.lattice.edges_at(offset)} - {path[prefix_len], *branch.barred}
            )
            log_masses[prefix_len] = np.logaddexp.reduce(
                self.lattice.log_probs[other_edges]
            )
        log_masses += edge_log_probs.cumsum() - edge_log_probs

        # Truncation preserves score order, so only the top scores need to be truncated.
        scores = log_masses - np.log(self.random.standard_exponential(len(path)))
        for _ in range(min(max_branches, len(path))):
            step = scores.argmax()
            if scores[step] > -np.inf:
                excluded_edges = (
                    path[step],
                    *(branch.barred if step == prefix_len else ()),
                )
                score = -np.logaddexp(-branch.score, -scores[step])
                heapq.heappush(self.queue, _Branch(score, path[:step], excluded_edges))
                scores[step] = -np.inf

    @property
    def threshold(self) -> float:
        """The highest perturbed score among the unsampled segmentations."""
        return self.queue[0].score if self.queue else -np.inf


def _encode(
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        lattice = Lattice(vocabulary, texts, alpha)
        searches = [
            _AStarSearch(lattice, *row) for row in enumerate(batch["seed"].to_pylist())
        ]
        for remaining_samples in range(samples, 0, -1):
            uniforms = [
                search.random.random(search.end - search.start) for search in searches
            ]
            sampled_edges = lattice.draw_paths(np.concatenate(uniforms))
            for search in searches:
                search.advance(sampled_edges, remaining_samples)

        counts = [len(search.paths) for search in searches]
        row_indices = np.repeat(np.arange(len(batch)), counts)
        paths = [path for search in searches for path in search.paths]
        offsets = sizes_to_offsets(np.array([len(path) for path in paths])).astype(
            np.int32
        )
        ids = pa.ListArray.from_arrays(offsets, lattice.ids[np.concatenate(paths)])
        log_probs = np.concatenate([search.log_probs for search in searches])
        thresholds = np.repeat([search.threshold for search in searches], counts)
        decoded = zip(vocabulary.spell(ids), row_indices, strict=True)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "rank": pa.array(
                    [rank + 1 for n in counts for rank in range(n)], pa.int32()
                ),
                "ids": ids,
                "log_prob": log_probs,
                "log_inclusion": _log_inclusion_prob(log_probs - thresholds),
                "decodes": [text == texts[row] for text, row in decoded],
            }
        )


def _log_inclusion_prob(margins: np.ndarray) -> np.ndarray:
    """Return log P(score + Gumbel noise > threshold), which is log(1 - exp(-exp(margin)))."""
    clipped = np.clip(margins, -40, 40)
    return np.where(margins < -40, margins, np.log(-np.expm1(-np.exp(clipped))))
