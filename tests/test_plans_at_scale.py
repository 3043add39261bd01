"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import star
from tillbook.models.recommendations import wanted_places
from tillbook.operators.joins import (
    fits_broadcast,
    join_as_of,
    join_null_safe,
    join_star,
)
from tillbook.quality.queries import source_quality_scores
from tillbook.reports.queries import top_items_per_category
from tillbook.sales.star import (
    get_customer_activity,
    build_daily_summary,
    read_sale_lines,
    summarize,
)
from tillbook.scratch import materialize
from tillbook.session import temporary_settings
from tillbook.sources.parquet import read_tables
from tillbook.sources.queries import clustered_log_range_read
from tillbook.streaming import jobs, runner

# Disable automatic broadcasts and lower the AQE thresholds so a few thousand rows count as skew.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def columns_read(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def hot_facts(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id > 1, row_id % 500).cast("string")
    with temporary_settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 30_000, 1, 8).select(
            key.alias("key"), F.hash(row_id).alias("value")
        )


def test_summary_prunes_columns_and_shuffles_facts_twice(spark, small_dir):
    plan = executed_plan(summarize(read_sale_lines(spark, small_dir)))
    assert columns_read(plan) == [
        ["customer_key", "time_key", "item_key", "quantity", "total_price"],
        ["item_key", "desc"],
        ["time_key", "day", "month", "year"],
    ]
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert sorted(re.findall(r"(\w+)#", keys) for keys in shuffles) == [
        ["item_key", "item_category"],
        ["time_key", "transaction_date"],
        ["transaction_date", "item_category"],
        ["transaction_date", "item_category", "customer_key"],
    ]
    assert "Python" not in plan


def test_summary_does_not_force_dimension_broadcast(spark, small_dir):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        assert "Broadcast" not in executed_plan(
            summarize(read_sale_lines(spark, small_dir))
        )


def test_broadcasts_dimension_instead_of_facts_when_both_fit(spark, medium_dir):
    activity = get_customer_activity(
        *read_tables(spark, medium_dir, "fct_transactions", "dim_time")
    )
    plan = executed_plan(activity.groupBy("transaction_date").sum("quantity"))
    assert "Inner, BuildRight" in plan


def test_summary_date_filter_is_pushed_below_aggregation(spark, small_dir):
    in_range = F.col("transaction_date").between(date(2023, 3, 1), date(2023, 5, 31))
    plan = executed_plan(summarize(read_sale_lines(spark, small_dir)).filter(in_range))
    assert re.search(r"Join \[time_key#\d+\], \[time_key#\d+\], Inner", plan)


def test_quality_scores_scan_each_table_once(spark, small_dir):
    assert (
        len(columns_read(executed_plan(source_quality_scores(spark, small_dir)))) == 3
    )


def test_range_read_pushes_down_date_predicates(spark, small_dir):
    plan = executed_plan(clustered_log_range_read(spark, small_dir))
    assert "GreaterThanOrEqual(transaction_date,2022-10-01)" in plan
    assert "LessThanOrEqual(transaction_date,2022-12-31)" in plan


def test_top_items_apply_window_group_limit_before_shuffle(spark, small_dir):
    plan = executed_plan(top_items_per_category(spark, small_dir))
    assert re.search("WindowGroupLimit .* 5, Partial", plan)


def test_hot_keys_in_both_facts_and_dimensions_avoid_join_explosion(spark):
    # A naive join of these tables would produce 10^12 rows.
    tables = star(spark, [("ann", "I1", "T1", 3)]).values()
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(10_000)))
    summary = build_daily_summary(*(df.withColumn("copy", copy_index) for df in tables))
    assert summary.collect() == [(date(2023, 5, 1), "Tea", 3 * 10**12, 10**12, 1)]


def test_star_join_splits_skewed_partition(spark, hot_facts):
    dimension = spark.range(500).select(F.col("id").cast("string").alias("key"), "id")
    assert "skew=true" in executed_plan(join_star(hot_facts, {"key": dimension}))


def test_join_between_aggregations_on_join_key_splits_skewed_partition(hot_facts):
    joined = join_null_safe(hot_facts, hot_facts.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(joined.groupBy("key").max("value", "count"))


def test_as_of_join_splits_skewed_partition(spark, hot_facts):
    row_id = F.col("id")
    states = spark.range(1000).select(
        (row_id % 500).cast("string").alias("key"), "id", -row_id
    )
    assert "skew=true" in executed_plan(
        join_as_of(hot_facts, states, "key", "value", "id")
    )


def test_small_file_with_high_row_count_is_not_broadcast(spark):
    assert not fits_broadcast(materialize(spark.range(2_000_000).select(F.lit("same"))))


def test_stream_joins_each_dimension_once_per_batch_and_handles_skew(
    hot_facts, tmp_path
):
    _, items, times = star(hot_facts.sparkSession, []).values()
    key_cols = [
        F.col("key").alias(name) for name in ("item_key", "time_key", "customer_key")
    ]
    numeric_cols = [
        F.col("value").alias(name) for name in ("feed_id", "quantity", "total_price")
    ]
    feed = hot_facts.select(*key_cols, *numeric_cols)
    plans = []
    recorder = SimpleNamespace(
        add_lines=lambda lines: plans.append(executed_plan(lines))
    )
    job = partial(jobs.maintain_summary, items=items, times=times, summary=recorder)
    runner.replay(job, feed, feed.schema, str(tmp_path), batches=1)

    (plan,) = plans
    assert len(columns_read(plan)) == 3 and "Aggregate" not in plan
    assert plan.count("Join") == plan.count("Join(skew=true)") == 2


def test_high_volume_customer_candidates_are_spread_across_partitions(spark):
    customer_sql = "SELECT 1 AS customer, 1 AS appetite, 1 AS first, 9000000 AS last, 2000000 AS bought"
    candidates = wanted_places(spark.sql(customer_sql), 10)
    sizes = [
        size for _, size in candidates.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 2_000_010 and max(sizes) < sum(sizes) / 4
