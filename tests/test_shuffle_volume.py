"""Tests for shuffle volume, sorts and partition sizes with automatic broadcast joins disabled."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import table
from tillbook import session
from tillbook.items.queries import summary_as_sold_category
from tillbook.models.queries import item_recommendations, suspicious_transaction_scores
from tillbook.operators import joins
from tillbook.operators.graphs import page_rank
from tillbook.operators.pairs import Groups
from tillbook.operators.screening import apply_bloom_filter
from tillbook.plans.star_load import StarSchema
from tillbook.quality.integrity import find_duplicate_facts
from tillbook.sales.queries import joined_lines
from tillbook.sales.star import SUMMARY_SOURCES, build_daily_summary
from tillbook.session import temporary_settings
from tillbook.sources.parquet import read_tables


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_widths(plans, key):
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", "\n".join(plans))
    return {
        int(n_partitions)
        for keys, n_partitions in shuffles
        if key in re.findall(r"(\w+)#", keys)
    }


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame the test writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


@pytest.mark.parametrize(("slots", "most"), [(1, 10_000), (100, 200)])
def test_bloom_filter_keeps_each_matching_row_once_even_when_saturated(
    spark, slots, most
):
    df = spark.range(10_000)
    id_hash = F.xxhash64("id")
    hashes = df.filter("id % 100 = 0").select(id_hash.alias("hash"))
    result_ids = [
        row.id
        for row in apply_bloom_filter(
            df, [id_hash], hashes.union(hashes), slots
        ).collect()
    ]
    assert (
        set(result_ids) >= set(range(0, 10_000, 100))
        and len(set(result_ids)) == len(result_ids) <= most
    )


def test_anomaly_scoring_prefilters_lines_before_joining_probabilities(
    spark, medium_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    input_counts = []
    original_join = dataframe_cls.join

    def spy_join(df, other, *args):
        if "price_chance" in other.columns:
            input_counts.append(df.count())
        return original_join(df, other, *args)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    n_anomalies = suspicious_transaction_scores(spark, medium_dir).count()
    assert 0 < n_anomalies <= input_counts[0] < 2 * n_anomalies


def test_date_filter_drops_facts_before_item_key_shuffle(spark, small_dir):
    summary = build_daily_summary(*read_tables(spark, small_dir, *SUMMARY_SOURCES))
    plan = executed_plan(summary.filter(F.col("transaction_date") > date(2023, 3, 1)))
    assert re.findall(r"Join \[(\w+)#", plan) == ["item_key", "time_key"]


def test_summary_uses_sort_merge_join_only_when_dimension_exceeds_hash_join_limit(
    spark, small_dir, monkeypatch
):
    tables = read_tables(spark, small_dir, *SUMMARY_SOURCES)
    assert "Sort" not in executed_plan(build_daily_summary(*tables))
    monkeypatch.setattr(joins, "MAX_HASHED_ROWS_PER_TASK", 1)
    assert executed_plan(build_daily_summary(*tables)).count("SortMergeJoin") == 2


@pytest.mark.parametrize("key_type", ["string", "bigint"])
def test_two_large_dimensions_share_one_fact_shuffle(spark, key_type):
    def make_key(name, cardinality, data_type="string"):
        return F.nullif(F.col("id") % cardinality, F.lit(0)).cast(data_type).alias(name)

    facts = spark.range(20_000).select("id", make_key("a", 101), make_key("b", 103))
    dim_a = spark.range(120).select(
        make_key("a", 90, key_type), F.col("id").alias("of_a")
    )
    dim_b = spark.range(110).select(make_key("b", 95), F.col("id").alias("of_b"))
    joined = joins.join_star(facts, {"a": dim_a, "b": dim_b})
    assert executed_plan(joined).count("Exchange") == (3 if key_type == "string" else 4)
    expected = facts.join(dim_a, "a", "left").join(dim_b, "b", "left")
    assert joined.columns == expected.columns
    assert sorted(joined.collect(), key=str) == sorted(expected.collect(), key=str)


def test_fact_only_load_does_not_shuffle_dimension_attributes(
    spark, warehouse, written_plans
):
    star = StarSchema(warehouse)
    facts = table(spark, "fct_transactions", "item_key", [("tea",)])
    star.load(1, facts, {"dim_item": table(spark, "dim_item", "item_key", [("tea",)])})
    written_plans.clear()
    star.load(2, facts, {})
    (rewrite_plan,) = [
        plan for plan in written_plans if re.search(r"parquet \[[^]]*item_name", plan)
    ]
    assert "Exchange" not in rewrite_plan
    assert "Sort" not in written_plans[-1]


def test_saved_table_compresses_names_better_than_default_parquet(
    spark, warehouse, tmp_path
):
    def get_parquet_size(directory):
        return sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))

    name = F.format_string("Fine tea no. %d", F.pmod(F.hash("id"), F.lit(10**6)))
    names = spark.range(0, 50_000, 1, 1).select(name.alias("item_name"))
    warehouse.save("reports", "wide_sales", names)
    names.write.parquet(str(tmp_path / "plain"))
    assert get_parquet_size(warehouse.root) < 0.75 * get_parquet_size(
        tmp_path / "plain"
    )


def test_overlapping_sizing_contexts_restore_shuffle_partitions(spark):
    original_partitions = session.shuffle_partitions(spark)
    first, second = (
        session.tasks_sized_for(spark, n * session.ROWS_PER_TASK) for n in (20, 30)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.shuffle_partitions(spark) == 30
    assert session.shuffle_partitions(spark) == original_partitions


def test_duplicate_detection_bounds_rows_per_task(spark, written_plans, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    facts = spark.range(2_000).select((F.col("id") % 1_999 + 5).alias("total_price"))
    assert find_duplicate_facts(facts).collect() == [(5, 2, 5)]
    assert shuffle_widths(written_plans, "total_price") == {20}


def test_group_and_pair_counting_bounds_rows_per_task(
    spark, written_plans, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    df = spark.range(1_000).selectExpr("id DIV 5 AS basket", "id % 5 AS item")
    pairs = Groups.of(df, ["basket"], "item").pairs(3)
    assert [row.shared for row in pairs.collect()] == [200] * 10
    assert shuffle_widths(written_plans, "basket") == {10}
    assert shuffle_widths(written_plans, "b") == {20}


def test_page_rank_does_not_sort_edges_on_each_iteration(spark):
    ring_edges = spark.range(50).selectExpr(
        "id AS a", "(id + 1) % 50 AS b", "1 AS weight"
    )
    assert "Sort" not in executed_plan(page_rank(ring_edges, 3))


def test_point_in_time_category_lookup_uses_shuffled_hash_joins(
    spark, small_dir, written_plans
):
    summary_as_sold_category(spark, small_dir)
    assert re.findall(r"(\w+)Join", written_plans[-1]) == ["ShuffledHash"] * 2


def test_joined_lines_shuffle_each_table_once(spark, medium_dir):
    plan = executed_plan(joined_lines(spark, medium_dir))
    assert plan.count("Exchange") == 3 and "Sort" not in plan
