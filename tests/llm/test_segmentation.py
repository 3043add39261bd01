"""Tests for SentencePiece sampling against exhaustive enumeration, and for round-trip decoding."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.comparison import assert_same_rows
from tests.llm.builders import documents, make_numbered_docs
from tillbook.llm import lattice, queries
from tillbook.llm.segmentation import (
    DEFAULT_MODEL,
    decode,
    load_vocabulary,
    sample_segmentations,
)
from tillbook.session import create_small_dataframe
from tillbook.sources.parquet import read_table

EDGE_CASE_TEXTS = [
    " ",
    "  a  b ",
    "a\n\tb\r\n",
    "▁ x▁",
    "<s></s><0x41>",
    "ﬁ é 😀 𝒳 中文\x00",
    "z" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def enumerate_segmentations(vocabulary, text, alpha):
    """Map every possible segmentation of an ASCII text to its probability."""
    byte_ids = set(vocabulary.byte_ids.tolist())
    ids = {
        piece: n
        for n, piece in enumerate(vocabulary.pieces.to_pylist())
        if n not in byte_ids
    }

    def segment(suffix):
        prefixes = [
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in ids
        ]
        return (
            [(ids[p], *tail) for p in prefixes for tail in segment(suffix[len(p) :])]
            if suffix
            else [()]
        )

    paths = segment(b" " + text.encode())
    weights = [math.exp(alpha * vocabulary.weights[list(path)].sum()) for path in paths]
    return {
        path: weight / sum(weights) for path, weight in zip(paths, weights, strict=True)
    }


def test_requesting_excess_samples_returns_each_segmentation_once(spark, vocabulary):
    expected = enumerate_segmentations(vocabulary, "then an.", 0.5)
    samples = sample_segmentations(
        make_numbered_docs(spark, ["then an."]), vocabulary, len(expected) + 5
    )
    assert_same_rows(
        samples.select("ids", "log_prob", "log_inclusion"),
        [(list(path), math.log(prob), 0.0) for path, prob in expected.items()],
    )


def test_samples_without_replacement_with_unbiased_weights(spark, vocabulary):
    runs = 4000
    probs = enumerate_segmentations(vocabulary, "the to", 0.1)
    rows = sample_segmentations(
        make_numbered_docs(spark, ["the to"] * runs), vocabulary, 3, 0.1
    ).collect()
    assert len({(row.doc_id, tuple(row.ids)) for row in rows}) == 3 * runs

    sample_counts = Counter((row.rank, tuple(row.ids)) for row in rows)
    estimates = Counter()
    for row in rows:
        estimates[tuple(row.ids)] += math.exp(row.log_prob - row.log_inclusion) / runs
    for path, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other, p in probs.items() if other != path
        )
        assert sample_counts[1, path] / runs == pytest.approx(prob, abs=0.025)
        assert sample_counts[2, path] / runs == pytest.approx(
            second_draw_prob, abs=0.025
        )
        assert estimates[path] == pytest.approx(prob, abs=0.02)


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "many words, over and over. " * 50_000]
    samples = sample_segmentations(make_numbered_docs(spark, texts), vocabulary)
    decoded = samples.select("doc_id", decode(F.col("ids"), vocabulary), "decodes")
    assert_same_rows(decoded, [(*row, True) for row in enumerate(texts)] * 2)


def test_scalar_and_vectorized_sampling_return_same_paths(vocabulary, monkeypatch):
    def sample_paths(length_threshold, count_threshold):
        monkeypatch.setattr(lattice, "_LONG_STRETCH", length_threshold)
        monkeypatch.setattr(lattice, "_FEW_STRETCHES", count_threshold)
        graph = lattice.Lattice(
            vocabulary, [text.encode() for text in EDGE_CASE_TEXTS], 0.5
        )
        return graph.log_probs, graph.draw_paths(
            np.random.default_rng(0).random(len(graph.states))
        )

    (scalar_log_probs, scalar_path), (vectorized_log_probs, vectorized_path) = (
        sample_paths(0, math.inf),
        sample_paths(math.inf, 0),
    )
    assert (
        np.allclose(scalar_log_probs, vectorized_log_probs)
        and (scalar_path == vectorized_path).all()
    )


def test_sentencepiece_library_decodes_sampled_ids(spark, small_dir):
    processor = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    samples = queries.sampled_segmentations(spark, small_dir)
    rows = (
        read_table(spark, small_dir, "documents")
        .join(samples, "doc_id", "left")
        .collect()
    )
    assert all(processor.decode(row.ids) == row.text and row.decodes for row in rows)


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    docs = make_numbered_docs(
        spark, ["international understanding is interesting"] * 12 + EDGE_CASE_TEXTS
    )
    baseline = sample_segmentations(docs.coalesce(1), vocabulary, alpha=0.1).collect()
    assert_same_rows(
        sample_segmentations(docs.repartition(7), vocabulary, alpha=0.1), baseline
    )
    assert len({tuple(row.ids) for row in baseline if row.doc_id < 12}) == 24
    assert (
        sample_segmentations(docs.coalesce(1), vocabulary, 2, 0.1, seed=1).collect()
        != baseline
    )


def test_handles_null_empty_and_duplicate_rows(spark, vocabulary):
    samples = sample_segmentations(
        documents(spark, [(None, None), (1, ""), (1, "")]), vocabulary
    )
    assert_same_rows(
        samples, [(doc_id, 1, [], 0.0, 0.0, True) for doc_id in (None, 1, 1)]
    )
    assert sample_segmentations(documents(spark, []), vocabulary).collect() == []


def test_decode_skips_control_ids_and_replaces_invalid_utf8(spark, vocabulary):
    letter_id, lead_byte_id = (int(vocabulary.byte_ids[byte]) for byte in (0x41, 0xC3))
    expected = [
        (None, None),
        ([], ""),
        ([1, letter_id, 2], "A"),
        ([lead_byte_id], "\ufffd"),
    ]
    ids_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "ids array<int>"
    )
    assert_same_rows(ids_df.select("ids", decode(F.col("ids"), vocabulary)), expected)
