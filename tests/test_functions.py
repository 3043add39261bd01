"""Unit tests for column expressions, using hand-picked values."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    timestamp_literal,
    date_from_parts,
    epoch_seconds,
    seconds_between,
    time_bucket,
)
from tillbook.functions.numbers import array_median, percent
from tillbook.functions.text import clean_category, fold_ascii, significant_digits
from tillbook.session import create_small_dataframe


def evaluate(spark, function, data_type, *values):
    names = [f"c{i}" for i in range(len(values))]
    schema = ", ".join(f"{name} {data_type}" for name in names)
    return (
        create_small_dataframe(spark, [values], schema)
        .select(function(*map(F.col, names)))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("label", "category"),
    [
        ("  b. A - B - C ", "A B C"),
        ("to go", "go"),
        ("A. Upper", "A. Upper"),
        ("a. b. c", "b. c"),
        ("Tea X-Large", "Tea X-Large"),
        ("A - - B", "A - B"),
        ("\tTea\N{NO-BREAK SPACE}", "\tTea\N{NO-BREAK SPACE}"),
        ("", ""),
        (None, None),
    ],
)
def test_clean_category(spark, label, category):
    assert evaluate(spark, clean_category, "string", label) == category


@pytest.mark.parametrize(
    ("parts", "day"),
    [
        ((2024, 2, 29), date(2024, 2, 29)),
        ((9999, 12, 31), date(9999, 12, 31)),
        ((2023, 2, 29), None),
        ((2023, 13, 1), None),
        ((0, 1, 1), None),
        ((2**31 - 1, 1, 1), None),
        ((2023, None, 1), None),
    ],
)
def test_date_from_parts(spark, parts, day):
    assert evaluate(spark, date_from_parts, "int", *parts) == day


def test_fold_ascii_preserves_non_ascii_letters(spark):
    assert evaluate(spark, fold_ascii, "string", " ÉCU ") == "Écu"


@pytest.mark.parametrize(
    ("text", "digits"),
    [("+01 (2)-3", "0123"), ("000-00", None), ("None", None), ("٣", None)],
)
def test_significant_digits(spark, text, digits):
    assert evaluate(spark, significant_digits, "string", text) == digits


def test_percent_divides_first_and_returns_zero_for_zero_denominator(spark):
    assert evaluate(spark, percent, "long", 57, 100) == 57 / 100 * 100 != 57.0
    assert evaluate(spark, percent, "long", 0, 0) == 0.0


@pytest.mark.parametrize(
    ("values", "median"),
    [([], None), ([4.0], 4.0), ([3.0, 1.0], 2.0), ([9.0, 1.0, 2.0], 2.0)],
)
def test_array_median(spark, values, median):
    assert evaluate(spark, array_median, "array<double>", values) == median


def test_seconds_between_ignores_session_timezone_dst(spark):
    before_dst = datetime(2023, 3, 12, 1, 59)
    in_dst_gap = datetime(2023, 3, 12, 2, 1, 0, 1)
    assert (
        float(evaluate(spark, seconds_between, "timestamp_ntz", before_dst, in_dst_gap))
        == 120.000001
    )


def test_time_bucket_rounds_down_before_epoch(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert (
        evaluate(spark, lambda col: time_bucket(col, 300), "timestamp_ntz", timestamp)
        == -1
    )


def test_timezone_aware_timestamps_are_converted_to_utc(spark):
    timestamp = datetime(2024, 1, 1, 6, tzinfo=timezone(timedelta(hours=6)))
    assert spark.range(1).select(timestamp_literal(timestamp)).first()[0] == datetime(
        2024, 1, 1
    )
    assert epoch_seconds(timestamp) == epoch_seconds(date(2024, 1, 1)) == 1_704_067_200
    assert epoch_seconds(datetime(2024, 1, 1)) == epoch_seconds(
        datetime(2024, 1, 1, tzinfo=UTC)
    )
