"""Customer RFM scoring, cohort retention and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_index
from tillbook.functions.numbers import sum_or_zero
from tillbook.functions.text import significant_digits
from tillbook.operators.graphs import find_component_roots
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ranking import compute_exact_quantiles
from tillbook.sales.star import get_customer_activity, sale_month
from tillbook.scratch import materialize_and_observe

IDENTIFIER_COLUMNS = ("contact_no", "nid")


def compute_rfm_scores(
    facts: DataFrame, times: DataFrame, num_bins: int = 5
) -> DataFrame:
    """Score each customer from 1 to `num_bins` on recency, frequency and monetary value.

    A score is 1 + floor(num_bins * w / n), where w of the n customers rank strictly lower, so
    ties get equal scores. This equals 1 plus the number of exact quantiles that the value
    exceeds, which avoids a global sort of the customers.
    """
    customer_metrics = (
        get_customer_activity(facts, times)
        .groupBy("customer_key")
        .agg(
            F.unix_date(F.max("transaction_date")).alias("last_day"),
            F.count_distinct("transaction_date").alias("active_days"),
            sum_or_zero("total_price").alias("revenue"),
        )
    )
    customers, (count, latest_day) = materialize_and_observe(
        customer_metrics, F.struct(F.count("*"), F.max("last_day"))
    )
    cutoffs = compute_exact_quantiles(
        customers, ["last_day", "active_days", "revenue"], count, num_bins
    )

    def score(column: str) -> Column:
        return sum(
            ((F.col(column) > cutoff).cast("int") for cutoff in cutoffs[column]),
            F.lit(1),
        )

    return customers.select(
        "customer_key",
        (F.lit(latest_day) - F.col("last_day")).alias("recency_days"),
        "active_days",
        "revenue",
        score("last_day").alias("r_score"),
        score("active_days").alias("f_score"),
        score("revenue").alias("m_score"),
    )


def compute_cohort_retention(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Both windows have at most one row per month in each partition, even for the walk-in account.
    """
    months_since = month_index("month_start") - month_index("cohort_month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        get_customer_activity(facts, times)
        .groupBy("customer_key", sale_month())
        .agg(F.sum("total_price").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("month_start").over(Window.partitionBy("customer_key")),
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared phone or national ID number.

    Each account gets its cluster's minimum key as `person_key` and the cluster size as `accounts`.
    Identifiers are compared by their digits, and placeholders are ignored. Accounts that share an
    identifier are linked to their minimum key rather than pairwise, so edges grow linearly.
    """
    accounts = customers.filter(F.isnotnull("customer_key"))
    normalized_ids = [
        significant_digits(name).alias(name) for name in IDENTIFIER_COLUMNS
    ]
    identifiers = accounts.unpivot(
        F.col("customer_key").alias("a"), normalized_ids, "kind", "number"
    )
    identifiers = identifiers.filter(F.isnotnull("number"))
    min_keys = identifiers.groupBy("kind", "number").agg(F.min("a").alias("b"))
    components = find_component_roots(
        join_null_safe(identifiers, min_keys, ["kind", "number"])
    )

    components = components.toDF("customer_key", "person_key")
    cluster_sizes = components.groupBy("person_key").agg(
        (F.count("*") + 1).alias("accounts")
    )
    resolved_accounts = (
        accounts.select("customer_key")
        .distinct()
        .join(components, "customer_key", "left")
        .withColumn("person_key", F.coalesce("person_key", "customer_key"))
    )
    return join_null_safe(resolved_accounts, cluster_sizes, ["person_key"]).fillna(
        {"accounts": 1}
    )
