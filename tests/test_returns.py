"""Tests for matching returns to purchases with duplicate, unmatched and null keys."""

from datetime import date

from tests.builders import table
from tests.comparison import assert_same_rows
from tillbook.reports.returns import match_returns_to_purchases

MAY_1, MAY_2 = date(2023, 5, 1), date(2023, 5, 2)


def test_each_returned_unit_is_reported_once_with_match_status(spark):
    facts = [
        ("repeated time", "I1", "T1", 1),
        ("repeated time", "I1", "T2", -1),
        ("undated purchase", "I1", None, 1),
        ("undated purchase", "I1", "T2", -1),
        ("undated return", "I1", "T2", 3),
        ("undated return", "I1", "unknown", -2),
        ("bought later", "I1", "T1", -1),
        ("bought later", "I1", "T2", 1),
        (None, "I1", "T1", 9),
        (None, "I1", "T2", -4),
        ("no item", None, "T1", -5),
    ]
    times = [
        ("T1", 2023, 5, 1),
        ("T2", 2023, 5, 2),
        ("T2", 2023, 5, 2),
        ("T2", 2023, 5, 9),
    ]
    result = match_returns_to_purchases(
        table(
            spark, "fct_transactions", "customer_key item_key time_key quantity", facts
        ),
        table(
            spark, "dim_time", "time_key year month day", [*times, (None, 2023, 6, 1)]
        ),
    )
    assert_same_rows(
        result,
        [
            ("repeated time", "I1", MAY_2, 1, MAY_1, 0, "covered"),
            ("undated purchase", "I1", MAY_2, 1, None, 0, "covered"),
            ("undated return", "I1", None, 2, MAY_2, 1, "covered"),
            ("bought later", "I1", MAY_1, 1, None, -1, "unmatched"),
            (None, "I1", MAY_2, 4, None, None, "untraceable"),
            ("no item", None, MAY_1, 5, None, None, "untraceable"),
        ],
    )
