"""Enrich sale lines with their date and category, and build the daily summary.

This module defines the sale date, item category and three summary measures used by every job
and report.

Duplicate dimension keys fan out the matching facts. Because lines are intended for aggregation,
identical copies of a fact are represented by one row: `line_count` holds the number of copies,
and `quantity` and `total_price` hold their sums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_from_parts
from tillbook.functions.keys import all_not_null
from tillbook.functions.text import clean_category
from tillbook.operators.joins import join_with_multiplicity
from tillbook.schemas import FACT_COLUMNS, FACT_TABLE, SUMMARY_KEY
from tillbook.sources.parquet import read_tables

# Source tables of the daily summary, in the argument order of the functions below.
SUMMARY_SOURCES = (FACT_TABLE, "dim_item", "dim_time")

# Composite key shared by all lines of one basket (a single checkout visit).
BASKET_KEY = ("customer_key", "time_key", "store_key")

_ADDITIVE_COLUMNS = ("line_count", "quantity", "total_price")


def sale_date() -> Column:
    """Derive a `dim_time` row's date from its numeric parts, ignoring its date string."""
    return date_from_parts(F.col("year"), F.col("month"), F.col("day"))


def sale_month() -> Column:
    """Truncate `transaction_date` to the first day of its month, aliased as `month_start`."""
    return F.trunc("transaction_date", "month").alias("month_start")


def select_sale_dates(times: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `time_key`, `transaction_date` and any extra columns from `dim_time`."""
    return times.select(
        "time_key", sale_date().alias("transaction_date"), *extra_columns
    )


def select_item_categories(items: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `item_key`, the cleaned `item_category` and any extra columns from `dim_item`."""
    return items.select(
        "item_key", clean_category("desc").alias("item_category"), *extra_columns
    )


def join_dimension(lines: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Left join facts or lines to a dimension; unmatched keys get null dimension columns."""
    if "line_count" not in lines.columns:
        lines = lines.withColumn("line_count", F.lit(1))
    return join_with_multiplicity(lines, dimension, join_key, _ADDITIVE_COLUMNS)


def with_transaction_date(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Add `transaction_date` to the facts; it is null if the date is unknown or invalid."""
    return join_dimension(facts, select_sale_dates(times), "time_key")


def with_item_category(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Add `item_category` to the facts; it is null if the item is unknown or has no label."""
    return join_dimension(facts, select_item_categories(items), "item_key")


def build_sale_lines(facts: DataFrame, items: DataFrame, times: DataFrame) -> DataFrame:
    """Enrich the facts with `item_category` and `transaction_date`.

    Both are derived on the dimensions before the joins, so cleaning runs once per item rather
    than once per sale. The date is joined first because it is cheaper to shuffle, and a date
    filter can then be pushed down below the second join.
    """
    return with_item_category(with_transaction_date(facts, times), items)


def read_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sale lines from the Parquet tables in `data_dir`."""
    return build_sale_lines(*read_tables(spark, data_dir, *SUMMARY_SOURCES))


def get_customer_activity(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Return the facts with a non-null customer key and transaction date."""
    return with_transaction_date(facts, times).filter(
        all_not_null("customer_key", "transaction_date")
    )


def deduplicate_feed(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the feed and return the given columns, defaulting to the fact columns.

    Redeliveries are exact duplicates, so only `feed_id` and the requested columns are shuffled.
    """
    columns = columns or FACT_COLUMNS
    return feed.select("feed_id", *columns).distinct().drop("feed_id")


def sales_totals() -> list[Column]:
    """Return aggregate expressions for revenue and units.

    Revenue uses the stored total and is never recomputed as price times quantity.
    """
    return [
        F.sum("total_price").alias("total_transaction_value"),
        F.sum("quantity").alias("total_goods_sold"),
    ]


def customer_count() -> Column:
    """Return an aggregate expression for the exact distinct customer count."""
    return F.count_distinct("customer_key").alias("count_transacting_customer")


def summarize(lines: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate revenue, units and distinct customers by date and category, including null keys.

    Spark first aggregates by date, category and customer. This limits skew: a hot date or
    category is spread across all tasks, and a hot customer is pre-aggregated to one row per task.
    """
    return lines.groupBy(*SUMMARY_KEY).agg(
        *sales_totals(), customer_count(), *extra_aggregates
    )


def build_daily_summary(
    facts: DataFrame, items: DataFrame, times: DataFrame
) -> DataFrame:
    """Build the daily summary. Facts without a date or category are grouped under a null key."""
    return summarize(build_sale_lines(facts, items, times))
