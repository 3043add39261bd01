"""Matching of product returns to their original purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import all_not_null, with_hash_prefix
from tillbook.operators.joins import join_null_safe
from tillbook.sales.star import select_sale_dates

_CUSTOMER_ITEM_KEY = ["customer_key", "item_key"]


def match_returns_to_purchases(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Match returns to purchase history, with one row per customer, item and return date.

    Each returned unit is counted once: a fact row uses only the earliest date of its `time_key`.
    Null dates favor the customer: undated purchases sort first and undated returns sort last.
    `last_bought_on` is the latest purchase on or before the return, and `units_held` is the running
    total of units bought minus units returned. `status` is 'untraceable' if the customer or item
    key is null, 'unmatched' if more units were returned than bought, and 'covered' otherwise.

    A window partition has at most two rows per day, even for hot keys such as the walk-in account
    and the best-selling item.
    """
    quantity = F.col("quantity")
    day = F.col("transaction_date")
    is_return = F.col("is_return")
    is_traceable = all_not_null(*_CUSTOMER_ITEM_KEY)
    returns = facts.filter(quantity < 0)
    purchases = facts.filter(quantity > 0).join(
        returns.select(_CUSTOMER_ITEM_KEY), _CUSTOMER_ITEM_KEY, "left_semi"
    )
    dates = select_sale_dates(times).filter(F.isnotnull("time_key")).groupBy("time_key")
    dates = dates.agg(F.min(day).alias("transaction_date"))

    running_window = Window.partitionBy(with_hash_prefix(*_CUSTOMER_ITEM_KEY)).orderBy(
        is_return & day.isNull(), day
    )
    units_held = F.when(is_traceable, F.sum("units").over(running_window))
    status = F.when(~is_traceable, "untraceable").when(
        F.col("units_held") < 0, "unmatched"
    )
    return (
        join_null_safe(returns.unionByName(purchases), dates, ["time_key"])
        .groupBy(*_CUSTOMER_ITEM_KEY, day, (quantity < 0).alias("is_return"))
        .agg(F.sum(quantity).alias("units"))
        .select(
            *_CUSTOMER_ITEM_KEY,
            day.alias("returned_on"),
            (-F.col("units")).alias("units_returned"),
            F.max(F.when(~is_return, day)).over(running_window).alias("last_bought_on"),
            units_held.alias("units_held"),
        )
        .filter(F.col("units_returned") > 0)
        .withColumn("status", status.otherwise("covered"))
    )
