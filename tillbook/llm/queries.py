"""Queries that run the corpus operators on a directory of tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.mixing import plan_mix
from tillbook.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tillbook.llm.neighbours import build_index, search
from tillbook.llm.secret_scan import RULES, scan_secrets, format_spans
from tillbook.llm.segmentation import load_vocabulary, sample_segmentations
from tillbook.llm.sharding import shard_documents
from tillbook.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from tillbook.sources.parquet import read_table

NUM_SHARDS = 8
NUM_NEIGHBOURS = 10
QUERY_ID_STEP = 100


def is_held_out() -> Column:
    """Return whether a document is in the held-out evaluation split (one third of documents)."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one edit of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(words_per_shingle=3, percent=85))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, verified by round-trip decoding."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return search(build_index(embeddings, NUM_NEIGHBOURS), queries, NUM_NEIGHBOURS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards, balanced by size in bytes."""
    return shard_documents(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def diverging_schedule(_source: Column, number: Column) -> Column:
    """Return rates that start equal and diverge, with overall weights cycling through 1, 2, 3."""
    weight, initial_rate = number % 3 + 1, F.lit(2)
    return F.array(initial_rate, 2 * weight - initial_rate)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, ordered by its first training position."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), diverging_schedule)
    sorted_plan = plan.orderBy(F.get("positions", 0).asc_nulls_last(), "key")
    return sorted_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus the spans of all secrets."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    plaintext_secrets = F.filter("secrets", lambda secret: F.size(secret.layers) == 0)

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter(plaintext_secrets.kind, lambda x: x == kind)).cast(
            "long"
        )

    return scanned.select(
        "doc_id",
        *(count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        "complete",
    )
