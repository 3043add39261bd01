"""Output audits. The quality gate validates only the inputs and cannot detect join errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import all_not_null
from tillbook.functions.numbers import sum_or_zero
from tillbook.operators.joins import join_null_safe
from tillbook.sales.star import select_item_categories, select_sale_dates
from tillbook.schemas import SUMMARY_KEY, SUMMARY_MEASURES


def control_totals(facts: DataFrame, items: DataFrame, times: DataFrame) -> DataFrame:
    """Reconcile the summary with its facts using row count, revenue and units at five stages.

    'summary' is 'source' plus 'fan_out', the extra rows caused by duplicate dimension keys.
    'no_date' and 'no_category' are the parts of the summary with a null key. Each fact is weighted
    by its match count, so the fan-out is measured without generating the extra rows.
    """
    lines = _with_match_counts(
        facts, select_item_categories(items), "item_key", "item_category"
    )
    lines = _with_match_counts(
        lines, select_sale_dates(times), "time_key", "transaction_date"
    )
    joined_row_count = F.col("item_key_rows") * F.col("time_key_rows")
    weights = {
        "source": F.lit(1),
        "summary": joined_row_count,
        "fan_out": joined_row_count - 1,
        "no_date": F.col("item_key_rows") * F.col("time_key_nulls"),
        "no_category": F.col("item_key_nulls") * F.col("time_key_rows"),
    }
    stages = F.array(
        *(_stage_totals(stage, weight) for stage, weight in weights.items())
    )
    return lines.agg(stages.alias("stages")).select(F.inline("stages"))


def find_mismatches(mart: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the keys on which the mart differs from a recomputed summary.

    A key is 'missing' from the mart, 'stale' if only the mart has it, or has 'different' measures.
    """

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*SUMMARY_KEY, F.struct(*SUMMARY_MEASURES).alias(alias))

    published = F.col("published")
    fresh = F.col("fresh")
    status = F.when(published.isNull(), "missing").when(fresh.isNull(), "stale")
    for measure in SUMMARY_MEASURES:
        status = status.when(
            ~published[measure].eqNullSafe(fresh[measure]), "different"
        )
    return (
        join_null_safe(
            pack_measures(mart, "published"),
            pack_measures(summary, "fresh"),
            SUMMARY_KEY,
            "full",
        )
        .select(
            *SUMMARY_KEY,
            status.alias("status"),
            published["total_transaction_value"].alias("mart_revenue"),
            fresh["total_transaction_value"].alias("source_revenue"),
        )
        .filter(F.isnotnull("status"))
    )


def find_outlier_days(lines: DataFrame, max_deviations: float = 5.0) -> DataFrame:
    """Return the days on which a category's revenue is an outlier for that weekday.

    Distance from the median is measured in median absolute deviations (`mad`), which is robust to
    outliers. Each median is computed over one row per week, regardless of sales volume.
    """
    daily_revenue = (
        lines.filter(all_not_null("transaction_date", "total_price"))
        .groupBy(*SUMMARY_KEY)
        .agg(F.sum("total_price").alias("revenue"))
        .withColumn("weekday", F.weekday("transaction_date"))
    )
    weekday_window = Window.partitionBy("item_category", "weekday")
    deviation = F.col("revenue") - F.col("median_revenue")
    mad = F.col("mad")
    return (
        daily_revenue.withColumn(
            "median_revenue", F.median("revenue").over(weekday_window)
        )
        .withColumn("mad", F.median(F.abs(deviation)).over(weekday_window))
        .filter((mad > 0) & (F.abs(deviation) > max_deviations * mad))
        .withColumn("score", deviation / mad)
        .drop("weekday")
    )


def _with_match_counts(
    facts: DataFrame, dimension: DataFrame, join_key: str, attribute: str
) -> DataFrame:
    """Add each fact's row count after a left join, and how many of those rows have a null attribute."""
    row_count_col = f"{join_key}_rows"
    null_count_col = f"{join_key}_nulls"
    match_counts = (
        dimension.filter(F.isnotnull(join_key))
        .groupBy(join_key)
        .agg(
            F.count("*").alias(row_count_col),
            F.count_if(F.isnull(attribute)).alias(null_count_col),
        )
    )
    return join_null_safe(facts, match_counts, [join_key]).fillna(
        1, [row_count_col, null_count_col]
    )


def _stage_totals(stage: str, weight: Column) -> Column:
    return F.struct(
        F.lit(stage).alias("stage"),
        sum_or_zero(weight).alias("row_count"),
        sum_or_zero(weight * F.col("total_price")).alias("revenue"),
        sum_or_zero(weight * F.col("quantity")).alias("units"),
    )
