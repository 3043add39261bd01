"""Example-based tests for building, refreshing and repairing the daily summary."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import star, table
from tests.comparison import assert_same_rows
from tillbook.mart.refresh import IncrementalSummary
from tillbook.sales.star import build_daily_summary
from tillbook.schemas import MART_SCHEMA
from tillbook.session import create_small_dataframe
from tillbook.sources.tables import AppendTable, VersionedTable

MAY_1, MAY_2 = date(2023, 5, 1), date(2023, 5, 2)


def test_summary_merges_labels_and_keeps_unmatched_sales(spark):
    facts = [
        ("C1", "T1", "I1", 2, 20),
        ("C1", "T2", "I2", 1, 10),
        ("C2", "T1", "I1", 3, 30),
        (None, "T1", "I3", 1, 40),
        ("C3", "T1", "unknown", 1, 5),
        ("C3", "T1", "I4", None, 7),
        ("C4", "unknown", "I3", 2, None),
        ("C5", "impossible", "I3", -1, None),
    ]
    items = [
        ("I1", "a. Drink - Soda"),
        ("I2", "Drink - Soda "),
        ("I3", "X-Large"),
        ("I4", None),
    ]
    times = [("T1", 2023, 5, 1), ("T2", 2023, 5, 1), ("impossible", 2023, 2, 30)]
    columns = "customer_key time_key item_key quantity total_price"
    summary = build_daily_summary(
        table(spark, "fct_transactions", columns, facts),
        table(spark, "dim_item", "item_key desc", items),
        table(spark, "dim_time", "time_key year month day", times),
    )
    assert_same_rows(
        summary,
        [
            (MAY_1, "Drink Soda", 60, 6, 2),
            (MAY_1, "X-Large", 40, 1, 0),
            (MAY_1, None, 12, 1, 1),
            (None, "X-Large", None, 1, 2),
        ],
    )


def test_incremental_refresh_does_not_double_count_lines_or_customers(spark, warehouse):
    initial_rows = [
        ("ann", "I1", "T1", 10),
        ("bob", "I2", "T1", 20),
        ("ann", "I1", "T2", 30),
    ]
    facts, items, times = star(spark, initial_rows).values()
    incremental = IncrementalSummary.of(warehouse)
    incremental.create(facts, items, times)
    with pytest.raises(FileExistsError):
        incremental.create(facts, items, times)

    def refresh_and_read(*rows):
        columns = "feed_id customer_key item_key time_key total_price"
        incremental.refresh(
            table(spark, "transaction_feed", columns, list(rows)), items, times
        )
        return incremental.summary.read()

    duplicate_row = (1, "ann", "I1", "T1", 5)
    undated_row = (2, "cy", "I1", None, 7)
    unchanged = [(MAY_1, "Soap", 20, 1, 1, "kept"), (MAY_2, "Tea", 30, 1, 1, "kept")]
    assert_same_rows(
        refresh_and_read(duplicate_row, duplicate_row, undated_row),
        [
            *unchanged,
            (MAY_1, "Tea", 15, 2, 1, "restated"),
            (None, "Tea", 7, 1, 1, "inserted"),
        ],
    )
    assert_same_rows(
        refresh_and_read(duplicate_row, undated_row),
        [*unchanged, (MAY_1, "Tea", 15, 2, 1, "kept"), (None, "Tea", 7, 1, 1, "kept")],
    )
    assert_same_rows(
        refresh_and_read(duplicate_row, (3, "cy", "I1", "T1", 1)),
        [
            *unchanged,
            (MAY_1, "Tea", 16, 3, 2, "restated"),
            (None, "Tea", 7, 1, 1, "kept"),
        ],
    )


def test_retry_after_crash_at_any_write_matches_full_recompute(
    spark, warehouse, monkeypatch
):
    facts, items, times = star(
        spark, [("ann", "I1", "T1", 10), ("ann", "I1", "T2", 30)]
    ).values()
    feed = table(
        spark, "transaction_feed", "feed_id item_key time_key", [(1, "I1", "T1")]
    )
    incremental = IncrementalSummary.of(warehouse)

    def crash_after_write(table_class, method_name, step, df):
        original_write = getattr(table_class, method_name)

        def write_then_raise(*args):
            original_write(*args)
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(table_class, method_name, write_then_raise)
            step(df, items, times)

    crash_after_write(AppendTable, "append", incremental.create, facts)
    with pytest.raises(FileNotFoundError):
        incremental.refresh(feed, items, times)
    incremental.create(facts, items, times)
    crash_after_write(VersionedTable, "replace", incremental.refresh, feed)
    crash_after_write(AppendTable, "append", incremental.refresh, feed)
    incremental.refresh(feed, items, times)

    expected = [(MAY_1, "Tea", 11, 2, 2), (MAY_2, "Tea", 30, 1, 1)]
    assert_same_rows(incremental.summary.read().drop("status"), expected)
    assert incremental.contributions.read().count() == 3


def test_refresh_prunes_unaffected_date_partitions(spark, warehouse):
    facts, items, times = star(
        spark, [("ann", "I1", "T1", 10), ("ann", "I1", "T2", 30)]
    ).values()
    incremental = IncrementalSummary.of(warehouse)
    incremental.create(facts, items, times)
    # Corrupt the unaffected partition's file so that any attempt to read it fails.
    (unaffected_file,) = Path(incremental.contributions.folder).glob(
        f"*={MAY_2}/*.parquet"
    )
    unaffected_file.write_text("not Parquet")

    feed = table(
        spark, "transaction_feed", "feed_id item_key time_key", [(1, "I1", "T1")]
    )
    incremental.refresh(feed, items, times)
    expected = [(MAY_1, "Tea", 11, 2, 2, "restated"), (MAY_2, "Tea", 30, 1, 1, "kept")]
    assert_same_rows(incremental.summary.read(), expected)


def test_repair_overwrites_only_its_date_range_regardless_of_version(spark, warehouse):
    out_of_range = [(MAY_2, "Tea", 1.0, 1, 1, 99), (None, "Tea", 2.0, 1, 1, 99)]
    in_range = [(MAY_1, "Tea", 3.0, 1, 1, 99), (MAY_1, "Gone", 4.0, 1, 1, 99)]
    mart = warehouse.mart()
    mart.upsert(create_small_dataframe(spark, out_of_range + in_range, MART_SCHEMA))
    sources = star(spark, [("ann", "I1", "T1", 10), ("ann", "I1", "T2", 5)])
    summary = build_daily_summary(*sources.values())

    for _ in range(2):
        mart.repair(summary, MAY_1, MAY_1, version=7)
        assert_same_rows(mart.read(), [*out_of_range, (MAY_1, "Tea", 10.0, 1, 1, 7)])
    with pytest.raises(ValueError, match="after its end"):
        mart.repair(summary, MAY_2, MAY_1, version=7)
