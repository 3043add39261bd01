"""Intermediate results of the daily summary over Parquet tables, for tracing a reported value."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import join_star
from tillbook.sales import star
from tillbook.schemas import FACT_TABLE, SUMMARY_KEY
from tillbook.sources.parquet import read_table, read_tables


def calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time key with its date parts and derived date, which is null if invalid."""
    return star.select_sale_dates(
        read_table(spark, data_dir, "dim_time"), "year", "month", "day"
    )


def catalogue_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item key with its raw label and cleaned reporting category."""
    return star.select_item_categories(read_table(spark, data_dir, "dim_item"), "desc")


def facts_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to its item name and raw label, which are null for unmatched items."""
    facts, items = read_tables(spark, data_dir, FACT_TABLE, "dim_item")
    return join_star(facts, {"item_key": items.select("item_key", "item_name", "desc")})


def joined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fact rows and columns, enriched with item category and transaction date."""
    facts, items, times = read_tables(spark, data_dir, *star.SUMMARY_SOURCES)
    # Join the category last to avoid shuffling its string column with the facts.
    dimensions = {
        "time_key": star.select_sale_dates(times),
        "item_key": star.select_item_categories(items),
    }
    other_columns = [name for name in facts.columns if name not in dimensions]
    joined = join_star(facts, dimensions)
    return joined.select(
        *dimensions, *other_columns, "item_category", "transaction_date"
    )


def summary_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five columns of the joined lines that the summary uses."""
    return joined_lines(spark, data_dir).select(
        *SUMMARY_KEY, "customer_key", "quantity", "total_price"
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and units by date and category."""
    return (
        star.read_sale_lines(spark, data_dir)
        .groupBy(*SUMMARY_KEY)
        .agg(*star.sales_totals())
    )


def daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct customer count by date and category."""
    return (
        star.read_sale_lines(spark, data_dir)
        .groupBy(*SUMMARY_KEY)
        .agg(star.customer_count())
    )
