"""Queries that train and apply the models on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.anomalies import find_anomalous_lines
from tillbook.models.categories import classify_items
from tillbook.models.churn import predict_churn
from tillbook.models.demand import backtest_forecast, estimate_elasticities
from tillbook.models.recommendations import get_purchases_before, recommend
from tillbook.models.segments import segment_customers
from tillbook.sales.star import SUMMARY_SOURCES, read_sale_lines
from tillbook.schemas import FACT_TABLE
from tillbook.scratch import new_scratch_path
from tillbook.sources.parquet import read_table, read_tables

# The models train on sales before these dates, holding out the end of 2023 for evaluation.
FORECAST_START = date(2023, 12, 4)
LAST_QUARTER_START = date(2023, 10, 1)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return a four-week forecast of daily units per category, alongside actual sales."""
    return backtest_forecast(read_sale_lines(spark, data_dir), start)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity from deviations from the list price."""
    return estimate_elasticities(*read_tables(spark, data_dir, FACT_TABLE, "dim_item"))


def item_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's category from its name alone."""
    return classify_items(read_table(spark, data_dir, "dim_item"))


def customer_segments(
    spark: SparkSession, data_dir: str, profiles_dir: str | None = None
) -> DataFrame:
    """Return each customer's segment and write the mean segment profiles to a new directory."""
    segmentation = segment_customers(
        *read_tables(spark, data_dir, FACT_TABLE, "dim_item")
    )
    output_dir = profiles_dir or new_scratch_path(spark, "segment-profiles")
    segmentation.mean_profiles.write.parquet(output_dir)
    return segmentation.customers


def customer_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Return each customer's churn probability and actual outcome.

    Churn means making no purchases in the quarter starting at `cutoff`.
    """
    return predict_churn(*read_tables(spark, data_dir, FACT_TABLE, "dim_time"), cutoff)


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Recommend ten new items per customer, based on purchases before `cutoff`."""
    facts, times = read_tables(spark, data_dir, FACT_TABLE, "dim_time")
    return recommend(get_purchases_before(facts, times, cutoff))


def suspicious_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous sale lines that pass all rule-based checks, most anomalous first."""
    return find_anomalous_lines(*read_tables(spark, data_dir, *SUMMARY_SOURCES))
