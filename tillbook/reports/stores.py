"""Store sales reports by geography, payment type and trading hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import divide_if_positive, sum_or_zero
from tillbook.functions.text import fold_ascii
from tillbook.operators.joins import join_null_safe
from tillbook.operators.rollup import rollup_distinct
from tillbook.sales.star import (
    BASKET_KEY,
    with_transaction_date,
    join_dimension,
    select_sale_dates,
    sale_month,
)

GEOGRAPHY_HIERARCHY = ("division", "district", "upazila")
PAYMENT_TYPES = ("cash", "card", "mobile")


def rollup_by_geography(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up revenue, units, customers and active stores over the geography hierarchy.

    `depth` 0 is the grand total. Locations with the same name under different parents are
    grouped separately, and unknown stores have null geography columns.
    """
    locations = stores.select("store_key", *GEOGRAPHY_HIERARCHY)
    measures = ["total_price", "quantity"]
    store_totals = facts.groupBy("store_key").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    store_lines, lines = (
        join_dimension(df, locations, "store_key") for df in (store_totals, facts)
    )
    totals = rollup_distinct(store_lines, [GEOGRAPHY_HIERARCHY], "store_key", measures)
    customer_counts = rollup_distinct(lines, [GEOGRAPHY_HIERARCHY], "customer_key")
    return join_null_safe(
        totals.withColumnRenamed("members", "stores"),
        customer_counts,
        ["grouped_by", *GEOGRAPHY_HIERARCHY],
    ).select(
        F.size("grouped_by").alias("depth"),
        *GEOGRAPHY_HIERARCHY,
        F.col("total_price").alias("total_transaction_value"),
        F.col("quantity").alias("total_goods_sold"),
        F.col("members").alias("count_transacting_customer"),
        "stores",
    )


def pivot_revenue_by_payment_type(
    facts: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Pivot each store's monthly revenue by payment type and add its cashless share.

    Unknown, unmatched and null payment types are grouped as 'other'.
    """
    payment_types = payments.select(
        "payment_key", fold_ascii("trans_type").alias("type")
    )
    lines = join_dimension(
        with_transaction_date(facts, times), payment_types, "payment_key"
    )
    normalized_type = F.when(
        F.col("type").isin(*PAYMENT_TYPES), F.col("type")
    ).otherwise("other")
    revenue = {
        payment_type: sum_or_zero(
            F.when(normalized_type == payment_type, F.col("total_price"))
        )
        for payment_type in (*PAYMENT_TYPES, "other")
    }
    cashless_share = divide_if_positive(
        revenue["card"] + revenue["mobile"], F.sum("total_price")
    )
    return lines.groupBy("store_key", sale_month()).agg(
        *(
            amount.alias(f"{payment_type}_revenue")
            for payment_type, amount in revenue.items()
        ),
        cashless_share.alias("cashless_share"),
    )


def aggregate_by_weekday_hour(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Aggregate line count, visits and revenue by store, weekday (Monday is 1) and hour.

    Lines are pre-aggregated by visit so that the join shuffles far fewer rows.
    """
    hours = (
        select_sale_dates(times, "hour")
        .filter(F.isnotnull("transaction_date") & F.col("hour").between(0, 23))
        .groupBy(
            "time_key", (F.weekday("transaction_date") + 1).alias("weekday"), "hour"
        )
        .agg(F.count("*").alias("copies"))
    )
    visits = (
        facts.filter(F.isnotnull("store_key"))
        .groupBy(*BASKET_KEY)
        .agg(F.count("*").alias("lines"), F.sum("total_price").alias("spent"))
    )
    store_row_count = F.sum("row_count").over(Window.partitionBy("store_key"))
    return (
        visits.join(hours, "time_key")
        .groupBy("store_key", "weekday", "hour")
        .agg(
            F.sum(F.col("lines") * F.col("copies")).alias("row_count"),
            F.count("customer_key").alias("visits"),
            F.sum(F.col("spent") * F.col("copies")).alias("revenue"),
        )
        .withColumn("store_share", F.col("row_count") / store_row_count)
    )
