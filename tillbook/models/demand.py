"""Daily demand forecasting and price elasticity estimation by category."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import all_not_null
from tillbook.functions.numbers import divide_if_positive, sum_or_zero
from tillbook.operators.joins import join_with_multiplicity
from tillbook.sales.star import select_item_categories
from tillbook.schemas import SUMMARY_KEY
from tillbook.scratch import materialize

WEEKS_PER_YEAR = 52
# Exponential smoothing factor: the weight of the latest week. Earlier weights decay geometrically.
SMOOTHING = 0.5
# Weekly volume at which last year's seasonal effect is shrunk by half. Below this volume the
# effect is mostly noise.
SEASONALITY_PRIOR_UNITS = 2_000
MAX_SEASONAL_FACTOR = 2.0


def aggregate_daily_units(lines: DataFrame) -> DataFrame:
    """Sum the `units` sold by date and category, excluding lines where either is null."""
    return (
        lines.filter(all_not_null(*SUMMARY_KEY))
        .groupBy(*SUMMARY_KEY)
        .agg(sum_or_zero("quantity").alias("units"))
    )


def forecast_units(daily_units: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Forecast daily units per category for `weeks` weeks from `start`, using only earlier data.

    The forecast is the product of an exponentially smoothed weekly level, the weekday's share of
    category sales, and a seasonal factor: the ratio of actual sales to the level a year earlier.
    """
    days_back = F.datediff(F.lit(start), "transaction_date")
    weeks_back = F.floor((days_back - 1) / 7)
    weeks_back_last_year = weeks_back - WEEKS_PER_YEAR
    units = F.col("units")

    def smooth_units(lag: Column) -> Column:
        return sum_or_zero(
            F.when(lag >= 0, units * SMOOTHING * F.pow(F.lit(1 - SMOOTHING), lag))
        )

    def add_prior(weekly_units: Column) -> Column:
        return _clip_at_zero(weekly_units) + SEASONALITY_PRIOR_UNITS

    last_year_actual = (
        sum_or_zero(F.when(weeks_back_last_year.between(-weeks, -1), units)) / weeks
    )
    seasonality = add_prior(last_year_actual) / add_prior(
        smooth_units(weeks_back_last_year)
    )
    seasonality = F.least(
        F.greatest(seasonality, F.lit(1 / MAX_SEASONAL_FACTOR)),
        F.lit(MAX_SEASONAL_FACTOR),
    )
    # Weekday 0 is the weekday of `start`.
    units_by_weekday = [
        _clip_at_zero(F.sum(F.when(F.pmod(-days_back, F.lit(7)) == weekday, units)))
        for weekday in range(7)
    ]
    model = (
        daily_units.filter(days_back > 0)
        .groupBy("item_category")
        .agg(
            (_clip_at_zero(smooth_units(weeks_back)) * seasonality).alias(
                "weekly_units"
            ),
            F.array(*units_by_weekday).alias("by_weekday"),
            sum(units_by_weekday).alias("all_weekdays"),
        )
    )

    offset = F.col("offset")
    weekday_share = divide_if_positive(
        F.get("by_weekday", offset % 7), F.col("all_weekdays")
    )
    return model.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(7 * weeks - 1)))
    ).select(
        "item_category",
        F.date_add(F.lit(start), offset).alias("forecast_date"),
        (F.col("weekly_units") * F.zeroifnull(weekday_share)).alias("forecast_units"),
    )


def backtest_forecast(lines: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Return the forecast from `start` alongside the held-out `actual_units`."""
    daily_units = materialize(aggregate_daily_units(lines))
    actuals = daily_units.withColumnRenamed("transaction_date", "forecast_date")
    join_keys = ["item_category", "forecast_date"]
    return (
        forecast_units(daily_units, start, weeks)
        .join(actuals, join_keys, "left")
        .select(
            *join_keys, F.zeroifnull("units").alias("actual_units"), "forecast_units"
        )
    )


def estimate_elasticities(
    facts: DataFrame,
    items: DataFrame,
    min_observations: int = 30,
    max_ratio: float = 2.0,
) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(price / list price) per category.

    The slope is the `elasticity`. Prices that differ from the list price by more than a factor of
    `max_ratio` are excluded as errors. Categories with too few sales or only one distinct price
    ratio are omitted.
    """
    list_prices = select_item_categories(
        items, F.col("unit_price").cast("double").alias("list_price")
    ).filter(F.isnotnull("item_category") & (F.col("list_price") > 0))
    # The regression needs only sums, so pre-aggregate the facts by item and price before the join.
    price_points = (
        facts.filter(F.col("quantity") > 0)
        .groupBy("item_key", "unit_price")
        .agg(
            F.count("*").alias("sales"),
            F.sum(F.log("quantity")).alias("log_quantities"),
        )
    )
    ratio = F.try_divide("unit_price", "list_price")
    x = F.log(ratio)
    sales = F.col("sales")
    sum_y = F.col("log_quantities")
    count = F.sum(sales)
    mean_x = F.sum(sales * x) / count
    mean_y = F.sum(sum_y) / count
    covariance = F.sum(x * sum_y) / count - mean_x * mean_y
    slope = F.try_divide(covariance, F.sum(sales * x * x) / count - mean_x * mean_x)
    return (
        join_with_multiplicity(
            price_points, list_prices, "item_key", ["sales", "log_quantities"]
        )
        .filter(ratio.between(1 / max_ratio, max_ratio))
        .groupBy("item_category")
        .agg(
            count.alias("observations"),
            slope.alias("elasticity"),
            (mean_y - slope * mean_x).alias("intercept"),
            (F.min(ratio) < F.max(ratio)).alias("varies"),
        )
        .filter((F.col("observations") >= min_observations) & F.col("varies"))
        .drop("varies")
    )


def _clip_at_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0))
