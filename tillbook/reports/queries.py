"""Report queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import (
    baskets,
    customers,
    export,
    periods,
    products,
    returns,
    stores,
)
from tillbook.reports.price_volume import decompose_revenue_change
from tillbook.sales.star import SUMMARY_SOURCES, read_sale_lines
from tillbook.schemas import FACT_TABLE, SOURCE_SCHEMAS
from tillbook.sources.parquet import read_named_tables, read_table, read_tables
from tillbook.warehouse import Warehouse


def star_wide_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write sale lines joined to all five dimensions to `reports.wide_sales` and return the table."""
    tables = read_named_tables(spark, data_dir, SOURCE_SCHEMAS)
    wide_df = export.wide_sales(tables.pop(FACT_TABLE), tables)
    return (warehouse or Warehouse.scratch(spark)).save(
        "reports", "wide_sales", wide_df
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units and exact distinct customers by month, quarter, year and all time."""
    return periods.rollup_by_calendar(read_sale_lines(spark, data_dir))


def rolling_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7- and 28-day revenue and exact distinct customers per category and day."""
    return periods.compute_trailing_totals(read_sale_lines(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and growth per category."""
    return periods.compute_monthly_growth(read_sale_lines(spark, data_dir))


def revenue_price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change by price, volume and assortment."""
    return decompose_revenue_change(*read_tables(spark, data_dir, *SUMMARY_SOURCES))


def approx_customer_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate each category's distinct customers per week, month and year.

    Also writes the underlying daily sketches to `reports.customer_sketches`.
    """
    sketches = periods.customer_sketches(read_sale_lines(spark, data_dir))
    saved_df = (warehouse or Warehouse.scratch(spark)).save(
        "reports", "customer_sketches", sketches
    )
    return periods.estimate_customers(saved_df)


def store_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, customers and stores by sub-district, district, division and whole chain."""
    return stores.rollup_by_geography(
        *read_tables(spark, data_dir, FACT_TABLE, "dim_store")
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each store's monthly revenue by payment type and compute its cashless share."""
    tables = read_tables(spark, data_dir, FACT_TABLE, "dim_time", "dim_payment")
    return stores.pivot_revenue_by_payment_type(*tables)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store's sales by weekday and hour to plan staffing and opening hours."""
    return stores.aggregate_by_weekday_hour(
        *read_tables(spark, data_dir, FACT_TABLE, "dim_time")
    )


def supplier_country_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and returns by supplier, by country of manufacture, by both and in total."""
    return products.build_supplier_country_cube(
        *read_tables(spark, data_dir, FACT_TABLE, "dim_item")
    )


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by revenue for each category and month."""
    return products.find_best_sellers(*read_tables(spark, data_dir, *SUMMARY_SOURCES))


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by revenue and classify them as A, B or C by cumulative share."""
    return products.assign_abc_classes(read_table(spark, data_dir, FACT_TABLE))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        *read_tables(spark, data_dir, FACT_TABLE, "dim_time")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by month for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(
        *read_tables(spark, data_dir, FACT_TABLE, "dim_time")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer account to a person to avoid double counting."""
    return customers.resolve_identities(read_table(spark, data_dir, "dim_customer"))


def traced_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of the item and their net units held."""
    return returns.match_returns_to_purchases(
        *read_tables(spark, data_dir, FACT_TABLE, "dim_time")
    )


def basket_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased item pairs with their support, confidence and lift."""
    return baskets.find_item_pairs(read_table(spark, data_dir, FACT_TABLE))


def item_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by their centrality in the co-purchase graph."""
    return baskets.rank_by_copurchase(read_table(spark, data_dir, FACT_TABLE))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of categories that frequently appear in the same basket."""
    return baskets.find_frequent_category_sets(
        *read_tables(spark, data_dir, FACT_TABLE, "dim_item")
    )


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's median and upper percentiles of basket value."""
    return baskets.estimate_basket_value_percentiles(
        read_table(spark, data_dir, FACT_TABLE)
    )
