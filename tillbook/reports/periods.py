"""Category sales over multi-day periods, computed from sale lines with a date and category.

Distinct customer counts are not additive across days, so these reports cannot be derived from
the daily summary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_index
from tillbook.functions.keys import all_not_null, with_hash_prefix
from tillbook.functions.numbers import divide_if_positive, sum_or_zero
from tillbook.operators.rollup import rollup_distinct
from tillbook.sales.star import sale_month
from tillbook.schemas import SUMMARY_KEY
from tillbook.scratch import materialize_and_observe

# 2^14 buckets: at most 16 kB per sketch, for a standard error of 0.8%.
SKETCH_LOG_BUCKETS = 14

_CALENDAR_HIERARCHY = ("year", "quarter", "month")


def rollup_by_calendar(lines: DataFrame) -> DataFrame:
    """Roll up the summary measures by month, quarter, year and all time, per category and overall.

    Lines with a null date are included only at the 'all' level.
    """
    periods = lines.withColumns(
        {unit: F.trunc("transaction_date", unit) for unit in _CALENDAR_HIERARCHY}
    )
    hierarchies = [_CALENDAR_HIERARCHY, ("item_category", *_CALENDAR_HIERARCHY)]
    rollup_df = rollup_distinct(
        periods, hierarchies, "customer_key", ["total_price", "quantity"]
    )

    units_finest_first = _CALENDAR_HIERARCHY[::-1]
    levels = [
        F.when(F.array_contains("grouped_by", unit), unit)
        for unit in units_finest_first
    ]
    return rollup_df.select(
        F.coalesce(*levels, F.lit("all")).alias("level"),
        F.coalesce(*units_finest_first).alias("period_start"),
        (~F.array_contains("grouped_by", "item_category")).alias("all_categories"),
        "item_category",
        F.col("total_price").alias("total_transaction_value"),
        F.col("quantity").alias("total_goods_sold"),
        F.col("members").alias("count_transacting_customer"),
    ).filter((F.col("level") == "all") | F.isnotnull("period_start"))


def compute_monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue, year-to-date revenue, and MoM and YoY growth.

    Growth is null if the base month has no sales or its revenue is not positive.
    """
    monthly_revenue = (
        lines.filter(F.isnotnull("transaction_date"))
        .groupBy("item_category", sale_month())
        .agg(sum_or_zero("total_price").alias("revenue"))
        .withColumns(
            {"month": month_index("month_start"), "year": F.year("month_start")}
        )
    )

    def compute_growth(lag_months: int) -> Column:
        category_window = Window.partitionBy("item_category").orderBy("month")
        base_revenue = F.sum("revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return divide_if_positive(F.col("revenue") - base_revenue, base_revenue)

    ytd_window = Window.partitionBy("item_category", "year").orderBy("month")
    return monthly_revenue.withColumns(
        {"month_growth": compute_growth(1), "year_growth": compute_growth(12)}
    ).select(
        "item_category",
        "month_start",
        "revenue",
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
        "month_growth",
        "year_growth",
    )


def compute_trailing_totals(
    lines: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute rolling revenue and exact distinct customers per category over `window_sizes` days.

    A category has a row for each day, up to the latest sale overall, whose largest window contains
    one of its sales. To avoid replicating lines into every window, each day's sales emit a positive
    delta on entering a window and a negative one on leaving it. The totals are their running sums.
    """
    day, metric = F.col("day"), F.col("figure")
    customer_window = Window.partitionBy(
        with_hash_prefix("item_category", "customer_key")
    ).orderBy(day)
    gap_days = F.least(day - F.lag(day).over(customer_window), F.lit(max(window_sizes)))
    daily_activity, last_day = materialize_and_observe(
        lines.filter(F.isnotnull("transaction_date"))
        .groupBy(
            "item_category",
            "customer_key",
            F.unix_date("transaction_date").alias("day"),
        )
        .agg(sum_or_zero("total_price").alias("revenue"))
        .withColumn("days_away", gap_days)
        .groupBy("item_category", "day", "days_away")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count("customer_key").alias("customers"),
        ),
        F.max(day),
    )

    # Map each metric to a row's contribution: (amount, start day, exclusive end day). A repeat
    # customer is already counted until their previous purchase leaves the window.
    metrics = {"active": (F.lit(1), day, day + max(window_sizes))}
    for size in window_sizes:
        count_start_day = day + F.greatest(size - F.col("days_away"), F.lit(0))
        metrics[f"revenue_{size}d"] = (F.col("revenue"), day, day + size)
        metrics[f"customers_{size}d"] = (
            F.col("customers"),
            count_start_day,
            day + size,
        )
    deltas = [
        F.struct(
            F.lit(name).alias("figure"),
            delta_day.alias("day"),
            delta.cast("long").alias("step"),
        )
        for name, (amount, start, stop) in metrics.items()
        for delta_day, delta in ((start, amount), (stop, -amount))
    ]

    category_window = Window.partitionBy("item_category").orderBy(day)
    running_totals = (
        daily_activity.select("item_category", F.inline(F.array(*deltas)))
        .groupBy("item_category", "day")
        .agg(
            *(
                sum_or_zero(F.when(metric == name, F.col("step"))).alias(name)
                for name in metrics
            )
        )
        .withColumns({name: F.sum(name).over(category_window) for name in metrics})
        .withColumn(
            "until", F.least(F.lead(day).over(category_window) - 1, F.lit(last_day))
        )
        .filter((F.col("active") > 0) & (day <= F.col("until")))
    )
    date_range = F.sequence(F.date_from_unix_date(day), F.date_from_unix_date("until"))
    output_metrics = [name for name in metrics if name != "active"]
    return running_totals.select(
        "item_category", F.explode(date_range).alias("window_end"), *output_metrics
    )


def customer_sketches(lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the customers for each date and category."""
    # Hash the keys first, because a sketch over strings would skip the empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_key"), SKETCH_LOG_BUCKETS)
    return (
        lines.filter(all_not_null("transaction_date", "customer_key"))
        .groupBy(with_hash_prefix(*SUMMARY_KEY))
        .agg(sketch.alias("sketch"))
        .select(*SUMMARY_KEY, "sketch")
    )


def estimate_customers(
    sketches: DataFrame, levels: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Estimate distinct `customers` per period and category using only the stored sketches."""
    periods = [F.trunc("transaction_date", level).alias(level) for level in levels]
    return (
        sketches.unpivot(["item_category", "sketch"], periods, "level", "period_start")
        .groupBy("level", "period_start", "item_category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    )
