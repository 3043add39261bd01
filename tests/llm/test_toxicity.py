"""Tests for the subword toxicity classifier, using made-up insults inserted into random text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.builders import documents, make_numbered_docs, words
from tillbook.llm import queries, toxicity
from tillbook.llm.subwords import BUCKETS, subword_bags
from tillbook.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_toxicity
from tillbook.session import create_small_dataframe
from tillbook.sources.parquet import read_table

INSULTS = ["snarglewump", "blorptastic", "grumblefitz"]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def generate_text(rng, *extra_words, length=40):
    tokens = words(rng, length) + list(extra_words)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, *rng.choices(INSULTS, k=2 * (doc_id % 2)))
        for doc_id in range(300)
    ]
    return train_toxicity(
        make_numbered_docs(spark, texts),
        labels(spark, [(n, n % 2) for n in range(300)]),
    )


def test_detects_unseen_misspellings(model):
    rng = random.Random(1)
    toxic = [
        generate_text(rng, "SNARGLEWUMPS!", "blorptastik"),
        generate_text(rng, "grumblef1tz", "snarglewmp"),
    ]
    clean = [generate_text(rng) for _ in range(50)]
    assert (
        model.scores(pa.array(toxic)).min()
        >= THRESHOLD
        > model.scores(pa.array(clean)).max()
    )


def test_detects_insults_at_end_of_long_text(model):
    long_text = generate_text(random.Random(2), length=200_000)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} snarglewump blorptastic"])
    )
    assert clean_score < THRESHOLD <= toxic_score


def test_score_is_independent_of_other_texts_in_batch(model):
    rng = random.Random(3)
    texts = [
        generate_text(rng, *INSULTS[:count], length=count * 90)
        for count in (0, 1, 2, 3, 0, 1)
    ]
    assert list(model.scores(pa.array(texts))) == [
        model.scores(pa.array([t]))[0] for t in texts
    ]


def test_gradient_is_transpose_of_average_pooling():
    bags = subword_bags(
        pa.array([generate_text(random.Random(4), length=300), None, "a, a b"])
    )
    rng = np.random.default_rng(0)
    per_bucket = rng.random(BUCKETS)
    per_window = rng.random(len(bags.window_starts))
    backward = bags.spread(per_window, BUCKETS) @ per_bucket
    assert bags.average(per_bucket) @ per_window == pytest.approx(backward, rel=1e-4)


def test_consecutive_repeats_are_deduplicated_only_within_each_text(model):
    single_score, repeated_score, next_score = model.scores(
        pa.array(["snarl", " ".join(["snarl"] * 300), "snarl"])
    )
    assert (
        model.scores(pa.array([""]))[0]
        < single_score
        == repeated_score
        == next_score
        < THRESHOLD
    )


def test_document_frequency_counts_word_once_per_selected_text():
    bags = subword_bags(pa.array(["ab cd ab", None, "ab", "cd ab"]))
    ab, cd = (
        subword_bags(pa.array([word])).uses(np.array([True])) for word in ("ab", "cd")
    )
    assert (bags.uses(np.array([True, True, True, False])) == 2 * ab + cd).all()


def test_duplicate_toxic_texts_do_not_make_benign_words_toxic(spark):
    rng = random.Random(5)
    benign_text = generate_text(rng)
    texts = [
        generate_text(rng, *rng.choices(INSULTS, k=2 * (doc_id % 2)))
        for doc_id in range(100)
    ]
    texts += [f"{benign_text} snarglewump"] * 100
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 2 or doc_id >= 100)) for doc_id in range(200)]
    )
    model = train_toxicity(make_numbered_docs(spark, texts), labels_df)
    clean_score, toxic_score = model.scores(
        pa.array([benign_text, generate_text(rng, *INSULTS)])
    )
    assert clean_score < THRESHOLD <= toxic_score


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    toxic_text = " ".join(INSULTS)
    docs = documents(
        spark, [(None, None), (1, ""), (1, ""), (2, " \n"), (3, "😀"), (4, toxic_text)]
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    clean_docs = drop_toxic(docs, model)
    assert clean_docs.columns == docs.columns
    assert [row.doc_id for row in clean_docs.collect()] == [None, 1, 1, 2, 3]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [(0, 1), (1, None), (None, 0), (9, 0)]], ids=len)
def test_predicts_clean_when_training_data_is_missing_a_class(spark, rows):
    untrained_model = train_toxicity(
        make_numbered_docs(spark, ["a", "b"]), labels(spark, rows)
    )
    assert untrained_model.scores(pa.array(["a", None])).max() < THRESHOLD


def test_training_handles_all_empty_documents(spark):
    empty_model = train_toxicity(
        make_numbered_docs(spark, [None, ""]), labels(spark, [(0, 0), (1, 1), (1, 0)])
    )
    assert empty_model.scores(pa.array(["a", None])).max() < THRESHOLD


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_fit", lambda texts, toxic, seed: toxic.tolist())
    docs = make_numbered_docs(spark, ["ten bytes."] * 40 + ["x" * 5000])
    labels_df = labels(spark, [(doc_id, int(doc_id >= 30)) for doc_id in range(41)])
    assert train_toxicity(docs, labels_df, max_rows=6) == [0, 0, 0, 1, 1, 1]
    assert train_toxicity(docs, labels_df, max_bytes=40) == [0, 0, 1, 1]


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).where("held_out")
    result = scores.join(read_table(spark, medium_dir, "labels"), "doc_id").toPandas()
    is_toxic = result.toxic == 1
    mean_rank = result.score.rank()[is_toxic].mean()
    assert (mean_rank - (is_toxic.sum() + 1) / 2) / (~is_toxic).sum() > 0.8
    assert (result.predicted == result.toxic).mean() > 0.9
