"""Denormalized export of the star schema for reporting tools that do not support joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_star
from tillbook.sales.star import select_item_categories, select_sale_dates

WIDE_COLUMNS = (
    "payment_key",
    "customer_key",
    "time_key",
    "item_key",
    "store_key",
    "quantity",
    "total_price",
    "transaction_date",
    "item_category",
    "item_name",
    "customer_name",
    "trans_type",
    "division",
    "district",
)


def wide_sales(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join sale lines to all five dimensions, leaving attributes null for unmatched keys."""
    # Join the dimensions that may need a shuffle first, narrowest first, to minimize the extra
    # bytes shuffled with each fact row.
    attributes = {
        "time_key": select_sale_dates(dimensions["dim_time"]),
        "customer_key": dimensions["dim_customer"].select(
            "customer_key", F.col("name").alias("customer_name")
        ),
        "item_key": select_item_categories(dimensions["dim_item"], "item_name"),
        "payment_key": dimensions["dim_payment"].select("payment_key", "trans_type"),
        "store_key": dimensions["dim_store"].select(
            "store_key", "division", "district"
        ),
    }
    return join_star(facts, attributes).select(*WIDE_COLUMNS)
