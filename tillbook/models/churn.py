"""Predict customer churn (no purchase in the coming period) with logistic regression."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sales.star import get_customer_activity
from tillbook.scratch import materialize_and_observe

# Days added to a customer's active span so that a single visit does not imply a high frequency.
_FREQUENCY_SMOOTHING_DAYS = 30


def predict_churn(
    facts: DataFrame, times: DataFrame, cutoff: date, horizon_days: int = 92
) -> DataFrame:
    """Score each customer seen before `cutoff` by the probability of no purchase within the horizon.

    The model is trained with the cutoff shifted one horizon earlier, so no data from `cutoff` or
    later leaks into its features or labels. `churned` is the actual outcome, for evaluation.
    """
    horizon = timedelta(days=horizon_days)
    customer_features = (
        get_customer_activity(facts, times)
        .select("customer_key", "transaction_date")
        .distinct()
        .groupBy("customer_key")
        .agg(
            _features_and_label(cutoff - horizon, horizon).alias("earlier"),
            _features_and_label(cutoff, horizon).alias("now"),
        )
    )
    is_train = F.isnotnull("earlier.last_date")
    is_churner = is_train & F.col("earlier.churned")
    customer_features, (train_count, churner_count) = materialize_and_observe(
        customer_features, F.struct(F.count_if(is_train), F.count_if(is_churner))
    )
    if 0 < churner_count < train_count:
        score = _fit(customer_features.filter(is_train).select("earlier.*"))
    else:
        score = F.lit((churner_count + 1) / (train_count + 2))
    return (
        customer_features.select("customer_key", "now.*")
        .filter(F.isnotnull("last_date"))
        .select("customer_key", "last_date", "churned", score.alias("churn_score"))
    )


def _features_and_label(cutoff: date, horizon: timedelta) -> Column:
    """Aggregate a customer's distinct purchase dates into pre-cutoff features and a churn label."""
    day = F.col("transaction_date")
    before_cutoff = day < cutoff
    last_date = F.max(F.when(before_cutoff, day))
    recency = F.datediff(F.lit(cutoff), last_date)
    tenure = F.datediff(F.lit(cutoff), F.min(F.when(before_cutoff, day)))
    visits = F.count_if(before_cutoff)
    recent_visits = F.count_if(before_cutoff & (day >= cutoff - horizon))
    missed_visits = recency * visits / (tenure - recency + _FREQUENCY_SMOOTHING_DAYS)
    features = map(F.log1p, (recency, tenure, visits, recent_visits, missed_visits))
    return F.struct(
        last_date.alias("last_date"),
        F.array(*features).alias("features"),
        (F.count_if(~before_cutoff & (day < cutoff + horizon)) == 0).alias("churned"),
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the logistic regression and return a scoring expression over a `features` array."""
    train_df = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(train_df)
    # Round to six decimals to remove summation-order noise, so reruns give identical results.
    weights = [round(float(weight), 6) for weight in model.coefficients]
    log_odds = sum(
        (F.col("features")[i] * weight for i, weight in enumerate(weights)),
        F.lit(round(model.intercept, 6)),
    )
    return 1 / (1 + F.exp(-log_odds))
