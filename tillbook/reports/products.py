"""Sales reports by item, supplier and country of manufacture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import all_not_null
from tillbook.functions.numbers import divide_if_positive, sum_or_zero
from tillbook.functions.text import fold_ascii
from tillbook.operators.joins import join_with_multiplicity
from tillbook.operators.ranking import rank_rows
from tillbook.sales.star import with_item_category, with_transaction_date, sale_month


def build_supplier_country_cube(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Build a cube of sales and returns, `grouped_by` 'supplier', 'country', 'both' or 'total'.

    Fact rows are pre-aggregated by item, so only one row per item is joined and cubed.
    """
    quantity = F.col("quantity").cast("long")
    measures = {
        "revenue": F.col("total_price"),
        "units_sold": F.when(quantity > 0, quantity),
        "units_returned": F.when(quantity < 0, -quantity),
    }
    item_totals = facts.groupBy("item_key").agg(
        *(sum_or_zero(measure).alias(name) for name, measure in measures.items())
    )
    origins = items.select(
        "item_key", "supplier", fold_ascii("man_country").alias("country")
    )
    names_by_grouping_id = F.lit(["both", "supplier", "country", "total"])
    return (
        join_with_multiplicity(item_totals, origins, "item_key", measures)
        .cube("supplier", "country")
        .agg(
            F.get(names_by_grouping_id, F.grouping_id().cast("int")).alias(
                "grouped_by"
            ),
            *(F.sum(name).alias(name) for name in measures),
            F.count_distinct("item_key").alias("item_count"),
        )
        .select("grouped_by", "supplier", "country", *measures, "item_count")
        .withColumn(
            "return_rate",
            divide_if_positive(F.col("units_returned"), F.col("units_sold")),
        )
    )


def find_best_sellers(
    facts: DataFrame, items: DataFrame, times: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` items by revenue per category and month, breaking ties by smallest key.

    Spark applies the top-N limit within each task before the shuffle for the ranking window, so
    a large category is not sent to a single task in full.
    """
    monthly_item_sales = (
        with_transaction_date(facts, times)
        .filter(all_not_null("transaction_date", "item_key", "total_price"))
        .groupBy(sale_month(), "item_key")
        .agg(
            F.sum("total_price").alias("total_price"),
            F.sum("quantity").alias("quantity"),
        )
    )
    group_cols = ["month_start", "item_category"]
    rank_window = Window.partitionBy(group_cols).orderBy(F.desc("revenue"), "item_key")
    return (
        with_item_category(monthly_item_sales, items)
        .groupBy(*group_cols, "item_key")
        .agg(F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(*group_cols, "position", "item_key", "revenue", "units")
    )


def assign_abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items with positive revenue and assign ABC classes by cumulative revenue share.

    An item is class A if the share of all higher-ranked items is below `a_percent`, class B if
    it is below `b_percent`, and class C otherwise.
    """
    revenue = F.col("revenue")
    preceding_revenue = F.col("weight_before")
    item_revenue = (
        facts.filter(F.isnotnull("item_key"))
        .groupBy("item_key")
        .agg(F.sum("total_price").alias("revenue"))
        .filter(revenue > 0)
    )
    ranking = rank_rows(
        item_revenue, [revenue.desc(), F.asc("item_key")], weight="revenue"
    )
    # Use integer ceiling division so that an item exactly on a threshold is classified correctly.
    a_limit, b_limit = (
        (ranking.total * percent + 99) // 100 for percent in (a_percent, b_percent)
    )
    return ranking.rows.select(
        "item_key",
        revenue,
        "position",
        F.try_divide(preceding_revenue + revenue, F.lit(ranking.total)).alias(
            "cumulative_share"
        ),
        F.when(preceding_revenue < a_limit, "A")
        .when(preceding_revenue < b_limit, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
