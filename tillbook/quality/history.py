"""Analyze runs, failures and trends in the quality score history.

The history may be skewed toward one job or metric, so each window either runs over one row per
time bucket or day, which bounds its size, or has its series length checked first.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    SECONDS_PER_WEEK,
    timestamp_literal,
    seconds_between,
    time_bucket,
)
from tillbook.functions.keys import with_hash_prefix
from tillbook.functions.numbers import array_median, is_finite
from tillbook.operators.running import (
    chunk_if_needed,
    min_after,
    with_running_aggregates,
)
from tillbook.quality.gate import PASS_MARK, passes
from tillbook.quality.rules import RETAIL_RULES
from tillbook.sales.star import SUMMARY_SOURCES

_METRIC_KEY = ["table_name", "metric"]
_SERIES_KEY = ["dag_id", *_METRIC_KEY]

METRICS_PER_RUN = sum(
    1 + len(RETAIL_RULES[table].row_rules) for table in SUMMARY_SOURCES
)


def compare_with_last_run(
    scores: DataFrame,
    history: DataFrame,
    job_id: str,
    processed_at: datetime,
    threshold: float = PASS_MARK,
) -> DataFrame:
    """Join each of a run's scores to the job's most recent earlier value for that metric.

    If several values share a timestamp, the lowest is used.
    """
    run_ts = timestamp_literal(processed_at)
    age = run_ts - F.col("processed_at")
    previous = (
        history.filter((F.col("dag_id") == job_id) & (F.col("processed_at") < run_ts))
        .groupBy(_METRIC_KEY)
        .agg(
            F.min(F.struct(age, "value"))["value"].alias("previous_value"),
            F.max("processed_at").alias("previous_at"),
            F.count("*").alias("earlier_rows"),
        )
    )
    newly_failing = ~passes("value", threshold) & passes("previous_value", threshold)
    return (
        scores.join(previous, _METRIC_KEY, "left")
        .withColumn("newly_failing", newly_failing)
        .fillna({"earlier_rows": 0, "newly_failing": False})
    )


def evaluate_runs(
    history: DataFrame,
    max_gap_seconds: int = 300,
    expected_metrics: int = METRICS_PER_RUN,
    threshold: float = PASS_MARK,
) -> DataFrame:
    """Sessionize a history without run ids into job runs and evaluate the quality gate for each.

    A gap of more than `max_gap_seconds` starts a new run, and `attempt` numbers the runs that
    start on the same day. A run with no failing score but too few scores is 'incomplete'.
    """
    # The bucket width equals the maximum gap, so run boundaries can only fall between buckets.
    scores = history.withColumn(
        "slot", time_bucket(F.col("processed_at"), max_gap_seconds)
    )
    buckets = scores.groupBy("dag_id", "slot").agg(
        F.min("processed_at").alias("first_at"), F.max("processed_at").alias("last_at")
    )
    job_window = Window.partitionBy("dag_id").orderBy("slot")
    gap = seconds_between(F.lag("last_at").over(job_window), F.col("first_at"))
    run_start = F.when(gap.isNull() | (gap > max_gap_seconds), F.col("first_at"))
    run_lookup = buckets.select(
        "dag_id", "slot", F.max(run_start).over(job_window).alias("started_at")
    )

    runs = (
        scores.join(run_lookup, ["dag_id", "slot"])
        .groupBy(*_SERIES_KEY, "started_at")
        .agg(F.max("processed_at").alias("last_at"), F.min("value").alias("value"))
        .groupBy("dag_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.count("*").alias("metrics"),
            F.count_if(~passes("value", threshold)).alias("failed_metrics"),
        )
    )
    day_window = Window.partitionBy("dag_id", F.col("started_at").cast("date")).orderBy(
        "started_at"
    )
    verdict = (
        F.when(F.col("failed_metrics") > 0, "failed")
        .when(F.col("metrics") < expected_metrics, "incomplete")
        .otherwise("passed")
    )
    return runs.select(
        "dag_id",
        "started_at",
        "ended_at",
        F.row_number().over(day_window).alias("attempt"),
        "metrics",
        "failed_metrics",
        verdict.alias("verdict"),
    )


def find_failure_periods(history: DataFrame, threshold: float = PASS_MARK) -> DataFrame:
    """Return each metric's periods of consecutive failures, with their `recovered_at` time.

    If several values share a timestamp, the lowest is used. Failing scores are grouped into
    periods by the timestamp of the next passing score.
    """
    processed_at = F.col("processed_at")
    passed = passes("value", threshold)
    scores = history.groupBy(*_SERIES_KEY, processed_at).agg(
        F.min("value").alias("value")
    )
    return (
        with_running_aggregates(
            scores,
            _SERIES_KEY,
            order="processed_at",
            chunk=chunk_if_needed(
                history, _SERIES_KEY, time_bucket(processed_at, SECONDS_PER_WEEK)
            ),
            recovered_at=min_after(F.when(passed, processed_at)),
        )
        .filter(~passed)
        .groupBy(*_SERIES_KEY, "recovered_at")
        .agg(
            F.min(processed_at).alias("first_failed_at"),
            F.max(processed_at).alias("last_failed_at"),
            F.count("*").alias("readings"),
            F.min("value").alias("worst_value"),
        )
        .select(
            *_SERIES_KEY,
            "first_failed_at",
            "last_failed_at",
            "readings",
            "worst_value",
            "recovered_at"
        )
    )


def detect_metric_drift(
    history: DataFrame, window_days: int = 14, min_days: int = 7, tolerance: float = 1.0
) -> DataFrame:
    """Compare each day's lowest score with the rolling median of the preceding calendar days.

    A score has `drifted` if it is more than `tolerance` below a baseline of at least `min_days`
    days, which warns of a decline before the gate fails. NaN and infinite values are ignored.
    """
    daily_scores = (
        history.filter(is_finite(F.col("value")))
        .groupBy(*_SERIES_KEY, F.col("processed_at").cast("date").alias("run_day"))
        .agg(F.min("value").alias("day_value"))
    )
    series_window = Window.partitionBy(with_hash_prefix(*_SERIES_KEY)).orderBy(
        F.unix_date("run_day")
    )
    baseline_window = series_window.rangeBetween(-window_days, -1)
    drifted = (F.col("baseline_days") >= min_days) & (
        F.col("day_value") < F.col("baseline") - tolerance
    )
    return (
        daily_scores.withColumn(
            "recent", F.collect_list("day_value").over(baseline_window)
        )
        .withColumns(
            {
                "baseline_days": F.size("recent"),
                "baseline": array_median(F.col("recent")),
            }
        )
        .withColumn("drifted", drifted)
        .drop("recent")
    )
