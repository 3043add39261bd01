"""Data quality queries over a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.quality import cleansing, consistency, history, integrity, profile, triage
from tillbook.quality.rules import FACT_RULES, SCHEMA_RULE, above_zero, not_null
from tillbook.quality.scoring import score_tables
from tillbook.sales.star import SUMMARY_SOURCES
from tillbook.schemas import DIMENSION_KEYS, FACT_TABLE, SOURCE_SCHEMAS
from tillbook.scratch import materialize, materialize_and_observe
from tillbook.session import run_concurrently
from tillbook.sources.parquet import read_named_tables, read_table, read_tables
from tillbook.warehouse import Warehouse

SCORED_AT = datetime(2024, 1, 1)


def facts_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a non-null customer key."""
    facts = read_table(spark, data_dir, FACT_TABLE)
    return facts.filter(not_null("customer_key").holds(facts))


def facts_with_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a positive quantity, which excludes returns."""
    facts = read_table(spark, data_dir, FACT_TABLE)
    return facts.filter(above_zero("quantity").holds(facts))


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table."""
    return profile.count_rows(read_named_tables(spark, data_dir, SOURCE_SCHEMAS))


def source_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 18 scores for the daily job's quality gate, scanning each table once."""
    return score_tables(read_named_tables(spark, data_dir, SUMMARY_SOURCES))


def schema_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate's schema scores, which check for the expected column names."""
    return _get_scores_for_rule(spark, data_dir, SCHEMA_RULE)


def completeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate's scores for the percentage of non-null values."""
    return _get_scores_for_rule(spark, data_dir, "null_")


def positivity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate's scores for the percentage of positive values."""
    return _get_scores_for_rule(spark, data_dir, "negative_")


def dq_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's historical runs and retries with their quality gate results."""
    return history.evaluate_runs(read_table(spark, data_dir, "dq_metrics"))


def dq_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each metric's periods of consecutive failures and when it recovered."""
    return history.find_failure_periods(read_table(spark, data_dir, "dq_metrics"))


def dq_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's scores with the median of the previous two weeks."""
    return history.detect_metric_drift(read_table(spark, data_dir, "dq_metrics"))


def dq_row_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the fact table into `clean.fct_transactions` and `quarantine.fct_transactions`.

    Returns the quarantine table, in which each row lists the rules it failed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    valid_df, invalid_df = triage.split_by_rules(
        read_table(spark, data_dir, FACT_TABLE), FACT_RULES
    )
    _, quarantine_df = run_concurrently(
        spark,
        lambda: warehouse.save("clean", FACT_TABLE, valid_df),
        lambda: warehouse.save("quarantine", FACT_TABLE, invalid_df),
    )
    return quarantine_df


def dq_store_month_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores and months in which a fact table rule fails."""
    return triage.find_failing_store_months(
        *read_tables(spark, data_dir, FACT_TABLE, "dim_time")
    )


def approx_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fact table's quality scores from a random sample."""
    return triage.preview_scores(read_table(spark, data_dir, FACT_TABLE), FACT_RULES)


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the six source tables."""
    return profile.profile_columns(read_named_tables(spark, data_dir, SOURCE_SCHEMAS))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, item, store, payment and time keys that occur in at least 1% of fact rows."""
    facts = read_table(spark, data_dir, FACT_TABLE)
    return profile.find_heavy_hitters(facts, list(DIMENSION_KEYS.values()))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact table that have no matching dimension row."""
    tables = read_named_tables(spark, data_dir, SOURCE_SCHEMAS)
    return integrity.find_orphan_keys(tables.pop(FACT_TABLE), tables)


def dq_repeated_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension keys and the join fan-out they cause."""
    tables = read_named_tables(spark, data_dir, SOURCE_SCHEMAS)
    return integrity.find_duplicate_dimension_keys(tables.pop(FACT_TABLE), tables)


def dq_repeated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale lines in the fact table."""
    return integrity.find_duplicate_facts(read_table(spark, data_dir, FACT_TABLE))


def summary_with_repaired_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary after cleansing mistyped and duplicate keys."""
    return cleansing.build_cleansed_summary(
        *read_tables(spark, data_dir, *SUMMARY_SOURCES)
    )


def dq_price_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines whose total does not equal quantity times unit price."""
    return consistency.find_price_mismatches(read_table(spark, data_dir, FACT_TABLE))


def dq_calendar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time dimension rows with invalid or inconsistent values."""
    return consistency.find_calendar_issues(read_table(spark, data_dir, "dim_time"))


def _get_scores_for_rule(
    spark: SparkSession, data_dir: str, rule_prefix: str
) -> DataFrame:
    metric_prefix = F.concat_ws("_", "table_name", F.lit(rule_prefix))
    return source_quality_scores(spark, data_dir).filter(
        F.col("metric").startswith(metric_prefix)
    )
