"""Toxicity scoring with averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each word is a bag of hashed character n-grams, so an unseen misspelling still shares most of its
vectors with the original word. The bags in a window of words are averaged, and a linear softmax
classifies the average. A text's score is the maximum over its windows, because averaging over a
long text would dilute a few toxic terms. The embeddings and softmax are trained jointly on a
bounded sample, using only document labels. Scoring needs no shuffle, and model size is bounded.

With only a few hundred labels, the model can easily overfit to rare words in the toxic texts. To
counter this, n-grams more strongly associated with the toxic class are regularized less.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import slice_by_bytes
from tillbook.llm.frames import null_to_empty
from tillbook.llm.subwords import BUCKETS, WINDOW_WORDS, SubwordBags, subword_bags

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 16_000_000
DIMENSIONS = 8

_SLICE_BYTES = 1_000_000
_CONTRAST = np.array([-1, 1], np.float32)
_EPOCHS = 60
_EMBEDDING_RATE = 0.1
_SOFTMAX_RATE = 0.01
_BIAS_RATE = 1.0
_MOMENTUM = 0.8
# Scale embedding updates to compensate for averaging over thousands of n-grams per window.
_EMBEDDING_UNIT = 25 * WINDOW_WORDS
# L1 penalty on bucket log odds, in units of per-document loss. Keeps spurious n-grams at zero.
_SPARSITY = 0.03
# The minimum log-likelihood ratio and log rate ratio for an n-gram to be trained, followed by the
# reference values at which its penalty equals `_SPARSITY`.
_LEAST_SURPRISE, _LEAST_LIFT = 5, 1.5
_USUAL_SURPRISE, _USUAL_LIFT = 10, 4


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding matrix with one column per entry in `buckets`, and a clean/toxic softmax.

    The embeddings of all other buckets are zero.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxic-class probability across each text's windows."""
        bucket_logits = np.zeros(BUCKETS, np.float32)
        bucket_logits[self.buckets], bias = self.log_odds()
        scores = np.empty(len(texts))
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            bags = subword_bags(texts[rows])
            max_logits = np.maximum.reduceat(
                bags.average(bucket_logits), bags.first_windows
            )
            scores[rows] = _toxic_probability(max_logits + bias)
        return scores

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return the per-bucket and bias contributions to the log odds of toxic versus clean.

        The softmax layer is linear, so it can be applied to the embeddings before averaging.
        """
        bucket_logits = np.einsum("d,db->b", self.weights @ _CONTRAST, self.embeddings)
        return bucket_logits, float(self.biases @ _CONTRAST)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents that appear in `labels` (`doc_id`, `toxic` 0 or 1).

    Documents are sampled by a hash of their id and are never truncated. The sample is capped at
    `max_rows` rows and `max_bytes` bytes, with each class limited to half. Null labels are ignored,
    and conflicting labels resolve to toxic. If either class is missing, the model classifies every
    text as clean.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean_df, toxic_df = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    candidates = texts.join(F.broadcast(clean_df.union(toxic_df)), "doc_id").distinct()
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(sample_key, "text")
    )
    sample = (
        candidates.filter(F.octet_length("text") <= max_bytes // 2)
        .withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= max_bytes // 2)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("bytes", "ascending")])
    )
    return _fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), seed)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return a toxicity score from 0 to 1. Null or empty text gets the model's minimum score."""
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ToxicityModel(**broadcast_model.value).scores(texts))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, including duplicates, using only its full text."""
    score = toxicity_score(docs.sparkSession, model, F.col("text"))
    return docs.select("doc_id", score.alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(
        toxicity_score(docs.sparkSession, model, F.col("text")) < threshold
    )


def _fit(texts: pa.Array, labels: np.ndarray, seed: int) -> ToxicityModel:
    """Fit by projected gradient descent on the cross-entropy of each text's top-scoring window.

    Embeddings are constrained to be non-negative, and every dimension favours the toxic class. An
    n-gram can therefore never lower the score, so adding benign words cannot offset toxic ones.
    """
    rng = np.random.default_rng(seed)
    weights = (
        np.sort(rng.standard_normal((DIMENSIONS, 2), np.float32)) / DIMENSIONS**0.5
    )

    def init_model(buckets: np.ndarray) -> ToxicityModel:
        embeddings = rng.random((DIMENSIONS, len(buckets)), np.float32)
        return ToxicityModel(buckets, embeddings, weights, -_CONTRAST)

    if not 0 < labels.sum() < len(labels):
        return init_model(np.arange(0))
    # Deduplicate examples, or every word in a repeated text would look predictive of its class.
    example_keys = 2 * texts.dictionary_encode().indices.to_numpy() + labels
    unique_indices = np.unique(example_keys, return_index=True)[1]
    bags = subword_bags(texts.take(unique_indices))
    labels = labels[unique_indices]
    pa.default_memory_pool().release_unused()
    buckets, confidence = _select_significant_buckets(
        bags.uses(labels == 0), bags.uses(labels == 1)
    )
    model = init_model(buckets)
    _run_gradient_descent(model, bags.restricted_to(buckets), labels, confidence)
    return model


def _select_significant_buckets(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly overrepresented in toxic texts, with confidence weights."""
    totals = np.array([[clean_counts.sum()], [toxic_counts.sum()]]) + 1
    candidates = np.flatnonzero(toxic_counts)
    priors = totals / totals.sum()
    counts = np.stack([clean_counts[candidates], toxic_counts[candidates]])
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / (priors * counts.sum(axis=0)))
    ).sum(axis=0)
    lift = _CONTRAST @ np.log1p(counts / priors)
    is_significant = (log_likelihood_ratio > _LEAST_SURPRISE) & (lift > _LEAST_LIFT)
    confidence = (log_likelihood_ratio / _USUAL_SURPRISE * lift / _USUAL_LIFT) ** 2
    return candidates[is_significant], confidence[is_significant].astype(np.float32)


def _run_gradient_descent(
    model: ToxicityModel, bags: SubwordBags, labels: np.ndarray, confidence: np.ndarray
) -> None:
    """Train the model in place, using momentum and per-bucket penalties and learning rates."""
    embeddings = model.embeddings
    weights = model.weights
    biases = model.biases
    class_sizes = np.bincount(labels)
    window_counts = np.diff(bags.first_windows, append=len(bags.window_starts))
    penalty = _SPARSITY / int(class_sizes[1]) / confidence
    learning_rates = _EMBEDDING_RATE * _EMBEDDING_UNIT * np.minimum(confidence, 2)
    velocity = grad_sq_sum = 0
    for epoch in range(1, _EPOCHS + 1):
        bucket_logits, bias = model.log_odds()
        logits = bags.average(bucket_logits) + bias
        max_logits = np.maximum.reduceat(logits, bags.first_windows)
        errors = (_toxic_probability(max_logits) - labels) / (2 * class_sizes[labels])
        # Distribute each text's error across its windows, weighted by the softmax of their logits.
        window_grads = np.exp(logits - np.repeat(max_logits, window_counts))
        window_grads *= np.repeat(
            errors / np.add.reduceat(window_grads, bags.first_windows), window_counts
        )
        gradient = bags.spread(
            window_grads * _EMBEDDING_UNIT, len(bucket_logits)
        ).astype(np.float32)

        velocity = _MOMENTUM * velocity + (1 - _MOMENTUM) * (gradient + penalty)
        grad_sq_sum = grad_sq_sum + gradient**2
        steps = learning_rates * velocity / (np.sqrt(grad_sq_sum / epoch) + penalty)
        weight_grads = (
            np.einsum("db,b->d", embeddings, gradient + penalty) / _EMBEDDING_UNIT
        )
        embeddings -= np.outer(weights @ _CONTRAST, steps)
        weights -= np.outer(_SOFTMAX_RATE * np.tanh(weight_grads), _CONTRAST)
        biases -= _BIAS_RATE * errors.sum() * _CONTRAST
        np.maximum(embeddings, 0, out=embeddings)
        weights.sort()


def _toxic_probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax as the sigmoid of the logit difference."""
    return np.exp(-np.logaddexp(0, -log_odds))
