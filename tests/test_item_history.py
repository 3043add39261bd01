"""Tests for item snapshot diffs and version history (SCD Type 2)."""

from datetime import date, timedelta

from tests.builders import table
from tests.comparison import assert_same_rows
from tillbook.items.history import diff_snapshots, build_version_history

NAN = float("nan")


def day(offset):
    return date(2023, 1, 1) + timedelta(offset)


def make_snapshots(spark, rows):
    dated_rows = [(day(offset), *rest) for offset, *rest in rows]
    return table(
        spark, "item_snapshots", "run_date item_key desc unit_price", dated_rows
    )


def test_column_is_marked_changed_only_when_distinct_values_differ(spark):
    earlier = [
        ("swap", "a", 1.0),
        ("swap", "b", 2.0),
        ("odd", None, NAN),
        ("real", "", 0.0),
    ]
    later = [
        ("swap", "a", 2.0),
        ("swap", "b", 1.0),
        ("odd", None, NAN),
        ("real", None, -0.0),
    ]
    rows = [(0, *row) for row in earlier] + [(5, *row) for row in later * 2]
    changes = diff_snapshots(make_snapshots(spark, rows))
    assert_same_rows(changes, [(day(5), "real", day(0), "changed", "desc")])


def test_detects_changes_across_many_snapshots(spark):
    rows = [(offset, None, "a", 1.0) for offset in range(140)]
    rows += [(offset, "tea", "a", float(offset // 64)) for offset in range(63, 129)]
    assert_same_rows(
        diff_snapshots(make_snapshots(spark, rows)).select(
            "run_date", "change", "changed_columns"
        ),
        [
            (day(63), "added", None),
            (day(64), "changed", "unit_price"),
            (day(128), "changed", "unit_price"),
            (day(129), "removed", None),
        ],
    )


def test_version_is_closed_when_item_changes_or_is_removed(spark):
    rows = [
        (0, "tea", None, NAN),
        (1, "tea", None, NAN),
        (2, None, "", 1.0),
        (3, "tea", None, NAN),
    ]
    rows += [(4, "tea", None, NAN), (4, "tea", "a", 1.0)]
    assert_same_rows(
        build_version_history(make_snapshots(spark, rows)).select(
            "version", "desc", "valid_from", "valid_to"
        ),
        [(1, None, day(0), day(2)), (2, None, day(3), day(4)), (3, "a", day(4), None)],
    )
