"""Anomaly detection for sale lines that pass all data quality rules.

The model is a set of histograms, as in Goldstein and Dengel's histogram-based outlier score
(2012): price per item, quantity per item and hour per store. Each is smoothed with the global
histogram over all items or stores, so rarely sold items fall back on the global prior.

The histograms are fitted on a few narrow columns of every line. Full rows are joined only if they
may fall in a rare bin.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_finite
from tillbook.operators.joins import join_null_safe, union_all
from tillbook.operators.ranking import rank_rows
from tillbook.operators.screening import apply_bloom_filter
from tillbook.quality.rules import FACT_RULES
from tillbook.quality.triage import split_by_rules
from tillbook.scratch import materialize

PRICE_BINS_PER_DOUBLING = 3
QUANTITY_BINS_PER_DOUBLING = 1
# Weight of the global prior, as a pseudocount of lines added to each item's or store's histogram.
PRIOR_LINES = 50

# The grouping key for each feature's histograms.
_FEATURE_GROUP_KEYS = {"price": "item_key", "quantity": "item_key", "hour": "store_key"}
# The column that, together with the grouping key, determines a line's bin.
_FEATURE_SOURCE_COLUMNS = {
    "price": "unit_price",
    "quantity": "quantity_bin",
    "hour": "time_key",
}


def find_anomalous_lines(
    facts: DataFrame, items: DataFrame, times: DataFrame, max_probability: float = 0.002
) -> DataFrame:
    """Rank lines whose price, quantity or hour has an estimated probability below `max_probability`.

    Returns one row per distinct line with its occurrence count (`copies`), the three probabilities,
    its least likely feature (`reason`), its surprisal in bits (`score`) and its rank by descending
    score (`position`).
    """
    lines = _filter_valid_lines(facts)
    prices = materialize(_get_reference_prices(facts, items))
    hours = materialize(_build_hour_lookup(times))
    value_counts = materialize(_count_feature_values(lines, prices, hours))
    bin_probs = materialize(_estimate_bin_probabilities(value_counts))
    lines = materialize(
        _filter_candidate_lines(
            lines, value_counts, bin_probs.filter(F.col("chance") < max_probability)
        )
    )
    lines = _with_hour_bin(_with_price_bin(lines, prices), hours)
    for feature, key in _FEATURE_GROUP_KEYS.items():
        feature_probs = bin_probs.filter(F.col("aspect") == feature).drop("aspect")
        join_key = [key, f"{feature}_bin"]
        lines = lines.join(
            feature_probs.toDF(*join_key, f"{feature}_chance"), join_key, "left"
        )

    prob_cols = {feature: F.col(f"{feature}_chance") for feature in _FEATURE_GROUP_KEYS}
    min_prob = F.least(*prob_cols.values())
    reason = F.coalesce(
        *(F.when(prob_cols[feature] == min_prob, feature) for feature in prob_cols)
    )
    score = -sum(F.zeroifnull(F.log2(prob)) for prob in prob_cols.values())
    flagged = (
        lines.filter(min_prob < max_probability)
        .groupBy(*facts.columns, "usual_price", "hour", *prob_cols.values())
        .agg(F.count("*").alias("copies"))
        .withColumns({"reason": reason, "score": score})
    )
    sort_order = [F.desc("score"), *map(F.asc, facts.columns)]
    return rank_rows(flagged, sort_order, weight="copies").rows.select(
        "position", *flagged.columns
    )


def _filter_valid_lines(facts: DataFrame) -> DataFrame:
    """Return the lines that pass the data quality rules, with `quantity_bin` added."""
    quantity = F.col("quantity")
    valid_facts, _ = split_by_rules(facts, FACT_RULES)
    lines = valid_facts.filter(
        quantity.cast("long") * F.col("unit_price") == F.col("total_price")
    )
    return lines.withColumn(
        "quantity_bin", _log_scale_bin(quantity, QUANTITY_BINS_PER_DOUBLING)
    )


def _with_price_bin(df: DataFrame, prices: DataFrame) -> DataFrame:
    price_bin = _log_scale_bin(
        F.col("unit_price") / F.col("usual_price"), PRICE_BINS_PER_DOUBLING
    )
    return join_null_safe(df, prices, ["item_key"]).withColumn("price_bin", price_bin)


def _with_hour_bin(df: DataFrame, hours: DataFrame) -> DataFrame:
    return join_null_safe(df, hours, ["time_key"]).withColumn("hour_bin", F.col("hour"))


def _count_feature_values(
    lines: DataFrame, prices: DataFrame, hours: DataFrame
) -> DataFrame:
    """Return source values with their `bin` and line `count`, per feature (`aspect`) and `key`."""
    counts_by_feature = {
        "price": _with_price_bin(
            lines.groupBy("item_key", "unit_price").count(), prices
        ),
        "quantity": lines.groupBy("item_key", "quantity_bin").count(),
        # Few lines share a store and a time, so pre-aggregating would only add a shuffle.
        "hour": _with_hour_bin(lines, hours).withColumn("count", F.lit(1)),
    }
    return union_all(
        df.select(
            F.lit(feature).alias("aspect"),
            F.col(_FEATURE_GROUP_KEYS[feature]).alias("key"),
            F.col(_FEATURE_SOURCE_COLUMNS[feature]).cast("string").alias("value"),
            F.col(f"{feature}_bin").alias("bin"),
            "count",
        )
        for feature, df in counts_by_feature.items()
    ).dropna(subset=["key", "bin"])


def _filter_candidate_lines(
    lines: DataFrame, value_counts: DataFrame, rare_bins: DataFrame
) -> DataFrame:
    """Return all lines in rare bins, plus a few Bloom filter false positives, without shuffling lines."""
    bin_hash = F.xxhash64("aspect", "key", "bin")
    rare_values = apply_bloom_filter(
        value_counts, [bin_hash], rare_bins.select(bin_hash.alias("hash"))
    )
    line_hashes = [
        F.xxhash64(
            F.lit(feature), key, F.col(_FEATURE_SOURCE_COLUMNS[feature]).cast("string")
        )
        for feature, key in _FEATURE_GROUP_KEYS.items()
    ]
    return apply_bloom_filter(
        lines,
        line_hashes,
        rare_values.select(F.xxhash64("aspect", "key", "value").alias("hash")),
    )


def _build_hour_lookup(times: DataFrame) -> DataFrame:
    """Return one `hour` per time key, so that duplicate keys don't cause join fan-out."""
    valid_times = times.filter(F.col("hour").between(0, 23))
    return valid_times.groupBy("time_key").agg(F.max("hour").alias("hour"))


def _get_reference_prices(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Return each item's list price, falling back to the geometric mean of the prices paid."""
    price = F.col("unit_price")
    list_prices = items.filter((price > 0) & is_finite(price)).select(
        "item_key", price.alias("listed")
    )
    paid_prices = facts.filter(price > 0).select("item_key", price.alias("paid"))
    reference_price = F.coalesce(
        F.max("listed"), F.round(F.exp(F.avg(F.log("paid"))), 2)
    )
    return (
        list_prices.unionByName(paid_prices, allowMissingColumns=True)
        .groupBy("item_key")
        .agg(reference_price.alias("usual_price"))
    )


def _estimate_bin_probabilities(value_counts: DataFrame) -> DataFrame:
    """Estimate bin probabilities per feature and key. Each window has at most one row per bin."""
    count = F.col("count")
    bin_counts = materialize(
        value_counts.groupBy("aspect", "key", "bin").agg(F.sum(count).alias("count"))
    )
    priors = (
        bin_counts.groupBy("aspect", "bin")
        .agg(F.sum(count).alias("count"))
        .withColumn("prior", count / F.sum(count).over(Window.partitionBy("aspect")))
        .drop("count")
    )
    # Use a leave-one-out estimate so that a line does not inflate its own probability.
    leave_one_out_total = F.sum(count).over(Window.partitionBy("aspect", "key")) - 1
    probability = (count - 1 + PRIOR_LINES * F.col("prior")) / (
        leave_one_out_total + PRIOR_LINES
    )
    # Safe to broadcast: the bins are logarithmic, so the priors have at most about a thousand rows.
    with_priors = bin_counts.join(F.broadcast(priors), ["aspect", "bin"])
    return with_priors.select("aspect", "key", "bin", probability.alias("chance"))


def _log_scale_bin(value: Column, bins_per_doubling: int) -> Column:
    return F.rint(F.log2(value) * bins_per_doubling).cast("int")
