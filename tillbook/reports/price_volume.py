"""Year-over-year category revenue change, decomposed into price, volume and assortment effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import all_not_null
from tillbook.functions.numbers import sum_or_zero
from tillbook.sales.star import build_sale_lines


def decompose_revenue_change(
    facts: DataFrame, items: DataFrame, times: DataFrame
) -> DataFrame:
    """Decompose revenue change for each category with sales both in a month and a year earlier.

    `new_revenue` and `dropped_revenue` come from items sold in only one of the two months. Items
    sold in both are valued at base month prices to derive a Laspeyres `volume_index` and a Paasche
    `price_index`; both are null if there are no such items. Only sales with a non-null date and
    item key, and with positive quantity and revenue, are included.
    """
    quantity = F.col("quantity")
    price = F.col("total_price")
    sales = facts.filter(all_not_null("item_key") & (quantity > 0) & (price > 0))
    monthly_item_sales = (
        build_sale_lines(sales, items, times)
        .filter(all_not_null("transaction_date"))
        .groupBy(
            "item_category",
            "item_key",
            F.trunc("transaction_date", "month").alias("month"),
        )
        .agg(F.sum(price).alias("total_price"), F.sum(quantity).alias("quantity"))
    )

    # Reuse each month as the base period for a year later, avoiding a second fact table scan.
    is_base = F.col("is_base")
    month_start = F.add_months("month", 12 * is_base.cast("int")).alias("month_start")
    yoy_sales = (
        monthly_item_sales.withColumn("is_base", F.explode(F.lit([False, True])))
        .groupBy("item_category", "item_key", month_start)
        .agg(
            F.max(F.when(~is_base, price)).alias("now"),
            F.max(F.when(~is_base, quantity)).alias("quantity"),
            F.max(F.when(is_base, price)).alias("before"),
            F.max(F.when(is_base, price / quantity)).alias("base_price"),
        )
    )

    def sum_revenue(
        period_col: str, other_period_col: str, sold_in_both: bool
    ) -> Column:
        return sum_or_zero(
            F.when(F.isnotnull(other_period_col) == sold_in_both, F.col(period_col))
        )

    revenue_at_base_prices = F.sum(quantity * F.col("base_price"))
    return (
        yoy_sales.groupBy("item_category", "month_start")
        .agg(
            F.sum("now").alias("revenue"),
            F.sum("before").alias("base_revenue"),
            sum_revenue("now", "before", False).alias("new_revenue"),
            sum_revenue("before", "now", False).alias("dropped_revenue"),
            F.try_divide(
                revenue_at_base_prices, sum_revenue("before", "now", True)
            ).alias("volume_index"),
            F.try_divide(
                sum_revenue("now", "before", True), revenue_at_base_prices
            ).alias("price_index"),
        )
        .filter(all_not_null("revenue", "base_revenue"))
    )
