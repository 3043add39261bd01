"""Example-based tests for data quality scores, the quality gate and score history analysis."""

import pickle
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import table
from tests.comparison import assert_same_rows
from tillbook.quality import history
from tillbook.quality.profile import find_heavy_hitters
from tillbook.quality.queries import dq_column_profile
from tillbook.quality.rules import FACT_RULES, RETAIL_RULES
from tillbook.quality.scoring import ScoreObserver, score_groups, score_table
from tillbook.quality.triage import preview_scores, split_by_rules
from tillbook.sources.parquet import read_table

MIDNIGHT = datetime(2023, 11, 1)


def collect_verified_scores(df, rules=FACT_RULES):
    """Return scores by rule, asserting that ScoreObserver and score_table match exactly."""
    observer = ScoreObserver(df, rules)
    observer.rows.write.format("noop").mode("overwrite").save()
    assert sorted(observer.scores()) == sorted(score_table(df, rules).collect())
    return {
        metric.removeprefix(f"{name}_"): value
        for name, metric, value in observer.scores()
    }


def readings(spark, rows):
    timestamped = [
        (metric, MIDNIGHT + timedelta(seconds=offset), value)
        for metric, offset, value in rows
    ]
    return table(spark, "dq_metrics", "metric processed_at value", timestamped)


def test_scores_are_percentages_of_all_rows(spark):
    rows = [("", 1), ("a", 0), ("a", -1), (None, None)]
    scores = collect_verified_scores(
        table(spark, "fct_transactions", "customer_key quantity", rows)
    )
    assert len(scores) == 10
    assert scores["null_customer_key"] == scores["null_quantity"] == 75
    assert scores["negative_quantity"] == 25
    assert scores["schema_validity"] == scores["null_item_key"] == 100


def test_nan_counts_as_a_positive_price(spark):
    items = table(spark, "dim_item", "unit_price", [(float("nan"),), (0.0,)])
    assert (
        collect_verified_scores(items, RETAIL_RULES["dim_item"])["negative_unit_price"]
        == 50
    )


def test_empty_table_fails_all_row_level_rules(spark):
    scores = collect_verified_scores(table(spark, "fct_transactions", "", []))
    assert scores.pop("schema_validity") == 100
    assert set(scores.values()) == {0}


def test_schema_validity_checks_only_column_names(spark):
    facts = table(spark, "fct_transactions", "", [()])
    retyped = facts.withColumn("quantity", F.col("quantity").cast("long"))
    assert (
        collect_verified_scores(retyped.select(facts.columns[::-1]))["schema_validity"]
        == 100
    )
    assert (
        collect_verified_scores(facts.withColumn("note", F.lit("")))["schema_validity"]
        == 0
    )
    assert (
        collect_verified_scores(facts.withColumnRenamed("unit", "UNIT"))[
            "schema_validity"
        ]
        == 0
    )


def test_rules_on_a_missing_column_score_zero(spark):
    scores = collect_verified_scores(
        table(spark, "fct_transactions", "", [()]).drop("total_price")
    )
    failed_rules = {rule for rule, value in scores.items() if value == 0}
    assert failed_rules == {
        "schema_validity",
        "null_total_price",
        "negative_total_price",
    }


def test_numeric_column_stored_as_string_is_scored_by_value(spark):
    facts = table(
        spark, "fct_transactions", "unit", [("2",), ("0.5",), ("-1",), ("many",)]
    )
    assert (
        collect_verified_scores(facts.withColumn("quantity", F.col("unit")))[
            "negative_quantity"
        ]
        == 50
    )


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_dir):
    facts = read_table(spark, awkward_dir, "fct_transactions")
    clean, quarantined = split_by_rules(facts, FACT_RULES)
    assert_same_rows(clean.union(quarantined.drop("failed_rules")), facts.collect())
    assert set(collect_verified_scores(clean).values()) == {100}


def test_preview_samples_about_20000_rows_and_approximates_exact_scores(
    spark, medium_dir
):
    facts = read_table(spark, medium_dir, "fct_transactions")
    exact = {row.metric: row.value for row in score_groups(facts, FACT_RULES).collect()}
    preview = preview_scores(facts, FACT_RULES).collect()
    assert {row.metric: row.estimate for row in preview} == pytest.approx(exact, abs=1)
    assert all(19_000 < row.sample_rows < 21_000 for row in preview)


def test_preview_uses_all_rows_of_small_table_and_reports_unsure_near_threshold(spark):
    rows = [(int(i >= 8), int(i >= 12), int(i >= 13)) for i in range(100)]
    facts = table(spark, "fct_transactions", "quantity unit_price total_price", rows)
    preview = preview_scores(facts, FACT_RULES).filter(
        F.col("metric").contains("negative")
    )
    expected = [(100, 92.0, "pass"), (100, 88.0, "unsure"), (100, 87.0, "fail")]
    assert_same_rows(preview.drop("metric"), expected)


def test_profile_includes_columns_of_empty_tables(spark, empty_dir):
    stats = dq_column_profile(spark, empty_dir).drop("table_name", "column_name")
    assert_same_rows(stats, [(0, 0, 0, 0, None, None, None)] * 35)


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 100 == 0, "")
        .when(row_id % 100 == 1, None)
        .when(row_id % 200 == 2, "half a percent")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(50_000).select(key.alias("key"))
    assert_same_rows(find_heavy_hitters(df, ["key"]), [("key", "", 500)])


def test_gap_over_five_minutes_starts_new_run(spark):
    rows = [
        ("a", 0, 90.0),
        ("b", 300, 99.0),
        ("a", 601, 10.0),
        ("a", 601, 99.0),
        ("a", 1000, 99.0),
    ]
    runs = history.evaluate_runs(readings(spark, rows), expected_metrics=2)
    assert_same_rows(
        runs.select("attempt", "metrics", "failed_metrics", "verdict"),
        [(1, 2, 0, "passed"), (2, 1, 1, "failed"), (3, 1, 0, "incomplete")],
    )


def test_failure_period_spans_days_until_metric_passes(spark):
    day = 86_400
    rows = [
        ("a", 0, 80.0),
        ("a", 5 * day, 70.0),
        ("a", 9 * day, 90.0),
        ("a", 9 * day + 1, 89.0),
    ]
    periods = history.find_failure_periods(readings(spark, rows))
    assert_same_rows(
        periods.select("readings", "worst_value", "recovered_at"),
        [(2, 70.0, MIDNIGHT + timedelta(days=9)), (1, 89.0, None)],
    )
