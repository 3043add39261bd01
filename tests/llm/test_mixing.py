"""Tests for source mixing: target sizes, upsampling and training order."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.builders import documents
from tillbook.llm import queries
from tillbook.llm.mixing import apply_mix_plan, plan_mix
from tillbook.llm.queries import diverging_schedule


def corpus(spark, **counts):
    """Build a corpus with the given number of two-word documents per source."""
    sources = [name for name, count in counts.items() for _ in range(count)]
    return make_docs_with_source(
        spark, [(doc_id, "two words", name) for doc_id, name in enumerate(sources)]
    )


def make_docs_with_source(spark, rows):
    return documents(spark, rows, ", source string")


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Uncapped, the 1,400 words split 200/400/600/200. Capping c pushes b over its own cap.
    plan_df = plan_mix(corpus(spark, a=290, b=100, c=10, d=300), diverging_schedule)
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("taken")
    )
    assert_same_rows(
        totals_df,
        [
            ("a", 580, 370.0, 370, 2),
            ("b", 200, 600.0, 600, 6),
            ("c", 20, 60.0, 60, 6),
            ("d", 600, 370.0, 370, 2),
        ],
    )


def test_training_order_follows_source_schedules(spark):
    def schedule(source, _source_index):
        weights = F.when(source == "late", F.lit([0, 0, 4]))
        return weights.when(source == "fading", F.lit([2, 0])).when(
            source == "even", F.lit([1, 1])
        )

    docs = corpus(spark, late=200, fading=400, even=500, unwanted=100)
    plan_df = plan_mix(docs, schedule)
    cdf_by_source = {
        "late": lambda t: 4 * max(0, t - 0.5) ** 2,
        "fading": lambda t: 2 * t - t**2,
        "even": lambda t: t,
    }
    samples = sorted(
        plan_df.select(F.explode("positions"), "doc_id", "source").collect()
    )
    sample_counts = Counter()
    for position, _, source in samples:
        assert 400 * cdf_by_source[source](position) == pytest.approx(
            sample_counts[source] + 0.5
        )
        sample_counts[source] += 1
    assert sample_counts == dict.fromkeys(cdf_by_source, 400)

    ordered_df = apply_mix_plan(docs, plan_df)
    assert ordered_df.columns == docs.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        doc_id for _, doc_id, _ in samples
    ]


def test_computes_sizes_and_weights_for_edge_case_rows(spark):
    long_text = "word " * 299_994
    rows = [
        (None, "a\u00a0b\tc", "Z"),
        (1, None, "a"),
        (2, " \n", "a"),
        (3, long_text, None),
    ]
    rows += [(4, "one two three", "é")] * 2 + [(4, "other", "é")]
    docs = make_docs_with_source(spark, rows)
    plan_df = plan_mix(docs, diverging_schedule)
    assert_same_rows(
        plan_df.select("doc_id", "size", "source_size", "target", "taken"),
        [
            (None, 2, 2, 6.0, 6),
            (1, 0, 0, 0.0, 0),
            (2, 0, 0, 0.0, 0),
            (3, 299_994, 299_994, 299_982.0, 299_994),
            (4, 3, 4, 12.0, 9),
            (4, 1, 4, 12.0, 3),
        ],
    )
    counts_df = apply_mix_plan(docs, plan_df).groupBy("doc_id").agg(F.count("*"))
    assert_same_rows(counts_df, [(None, 3), (3, 1), (4, 6)])


def test_empty_input_returns_no_rows(spark):
    docs = make_docs_with_source(spark, [])
    assert apply_mix_plan(docs, plan_mix(docs, diverging_schedule)).collect() == []


def test_source_mix_meets_targets_and_is_deterministic(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    assert queries.source_mix(spark, medium_dir).collect() == rows
    sources = {(row.source_size, row.target) for row in rows}
    assert sum(target for _, target in sources) == pytest.approx(
        sum(row.size for row in rows)
    )
    for source in sources:
        group = [row for row in rows if (row.source_size, row.target) == source]
        assert (
            abs(sum(row.taken for row in group) - source[1])
            <= max(row.size for row in group) / 2
        )
    assert all(row.taken <= 3 * row.size for row in rows)
