"""Tests for document fingerprints, computed as a multiset hash of paragraphs."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.builders import documents, make_numbered_docs, uses_python_udf, words
from tillbook.llm.fingerprints import (
    add,
    fingerprint,
    fingerprint_documents,
    dice_similarity,
    subtract_fingerprints,
)
from tillbook.session import create_small_dataframe


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    equivalence_classes = [
        [None, "", "\n\n"],
        ["a\nb", "b\na", "a\n\nb\n"],
        ["a\na\nb", "a\nb\na"],
        ["a\nb\nb"],
        ["ab"],
        ["a \nb"],
        ["x\n" * 2**16],
        ["y" * 1_000_000 + "1"],
        ["y" * 1_000_000 + "2"],
    ]
    texts = [text for group in equivalence_classes for text in group]
    hash_by_id = dict(fingerprint_documents(make_numbered_docs(spark, texts)).collect())
    class_hashes = [
        {hash_by_id[texts.index(text)] for text in group}
        for group in equivalence_classes
    ]
    assert [len(hashes) for hashes in class_hashes] == [1] * len(equivalence_classes)
    assert len(set.union(*class_hashes)) == len(equivalence_classes)
    assert set(hash_by_id[0]) == {"0"}


def test_fingerprints_support_incremental_paragraph_inserts_and_deletes(spark):
    def hash_text(text):
        return fingerprint(F.lit(text))

    updated = subtract_fingerprints(
        add(hash_text("one\ntwo\ntwo"), hash_text("three")), hash_text("two\none")
    )
    subtracted_first = add(
        subtract_fingerprints(hash_text(""), hash_text("one")), hash_text("one\ntwo")
    )
    checks_df = spark.range(1).select(
        updated == hash_text("three\ntwo"), subtracted_first == hash_text("two")
    )
    assert checks_df.first() == (True, True)


def test_dice_similarity_estimates_paragraph_overlap(spark):
    rng = random.Random(0)
    rows = [(1.0, None, ""), (0.0, "", "a")]
    for n_shared in [0, 10, 20, 30, 40] * 30:
        shared = words(rng, n_shared)
        rows.append(
            (
                n_shared / 40,
                *("\n".join(shared + words(rng, 40 - n_shared)) for _ in "ab"),
            )
        )
    similarity = dice_similarity(fingerprint(F.col("a")), fingerprint(F.col("b")))
    pairs_df = create_small_dataframe(spark, rows, "share double, a string, b string")
    stats_df = pairs_df.groupBy("share").agg(
        F.min(similarity), F.avg(similarity), F.max(similarity)
    )
    for overlap, minimum, mean, maximum in stats_df.collect():
        assert mean == pytest.approx(overlap, abs=0.08)
        assert (
            0 <= minimum
            and maximum <= 1
            and (minimum == 1) == (maximum == 1) == (overlap == 1)
        )


def test_fingerprints_every_row_without_python_udfs(spark):
    assert (
        fingerprint_documents(
            documents(spark, [(None, "a"), (1, "a"), (1, "a")])
        ).count()
        == 3
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []
    assert not uses_python_udf(
        spark.range(1).select(fingerprint(F.col("id").cast("string")))
    )
