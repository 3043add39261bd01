"""Row-level consistency checks across columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_from_parts
from tillbook.functions.text import is_full_match
from tillbook.sales.star import sale_date

# Format of the time dimension's date string: DD-MM-YYYY hh:mm.
_DATE_TEXT_PATTERN = "[0-9]{2}-[0-9]{2}-[0-9]{4} (?:[01][0-9]|2[0-3]):[0-5][0-9]"


def find_price_mismatches(facts: DataFrame) -> DataFrame:
    """Return sale lines whose total differs from quantity times unit price, skipping nulls."""
    return (
        facts.withColumn(
            "expected_total", F.col("quantity").cast("long") * F.col("unit_price")
        )
        .withColumn("difference", F.col("total_price") - F.col("expected_total"))
        .filter(F.col("difference") != 0)
    )


def find_calendar_issues(times: DataFrame) -> DataFrame:
    """Return each `issue` per `dim_time` row, with the dates from its parts and its date string."""
    parts_date = F.col("parts_date")
    text_date = F.col("text_date")
    expected_quarter = F.concat(F.lit("Q"), F.quarter(parts_date))
    checks = {
        "bad_parts": parts_date.isNull(),
        "bad_text": text_date.isNull(),
        "date_mismatch": parts_date != text_date,
        "bad_hour": F.isnull("hour") | ~F.col("hour").between(0, 23),
        "bad_quarter": parts_date.isNotNull()
        & ~F.col("quarter").eqNullSafe(expected_quarter),
    }
    issues = F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    return (
        times.withColumns(
            {"parts_date": sale_date(), "text_date": _parse_date(F.col("date"))}
        )
        .select("time_key", F.explode(issues).alias("issue"), parts_date, text_date)
        .filter(F.isnotnull("issue"))
    )


def _parse_date(text: Column) -> Column:
    def extract_int(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    parsed = date_from_parts(
        year=extract_int(7, 4), month=extract_int(4, 2), day=extract_int(1, 2)
    )
    return F.when(is_full_match(text, _DATE_TEXT_PATTERN), parsed)
