"""The quality gate's row-level rules evaluated per row, per store and month, and on a sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.quality.gate import PASS_MARK, failing_scores
from tillbook.quality.rules import FACT_RULES, TableRules
from tillbook.quality.scoring import score_groups
from tillbook.sales.star import with_transaction_date, sale_month

# At this sample size, a score near the pass threshold has a standard error of 0.2 points.
PREVIEW_ROWS = 20_000
PREVIEW_MARGIN = 2.0


def split_by_rules(df: DataFrame, rules: TableRules) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into valid rows and rows that fail at least one rule.

    Invalid rows get a `failed_rules` column of comma-separated rule names in alphabetical order.
    """
    sorted_rules = sorted(rules.row_rules, key=lambda rule: rule.name)
    failures = F.concat_ws(
        ",", *(F.when(~rule.holds(df), rule.name) for rule in sorted_rules)
    )
    return df.filter(failures == ""), df.filter(failures != "").withColumn(
        "failed_rules", failures
    )


def find_failing_store_months(
    facts: DataFrame, times: DataFrame, threshold: float = PASS_MARK
) -> DataFrame:
    """Find fact table rules that fail within a store and month, which table-wide scores can mask."""
    lines = with_transaction_date(facts, times).select("*", sale_month())
    scores = score_groups(
        lines, FACT_RULES, ["store_key", "month_start"], weight="line_count"
    )
    return failing_scores(scores, threshold)


def preview_scores(
    df: DataFrame,
    rules: TableRules,
    sample_size: int = PREVIEW_ROWS,
    threshold: float = PASS_MARK,
    seed: int = 0,
) -> DataFrame:
    """Estimate the row-level rule scores from a uniform sample of about `sample_size` rows.

    `outlook` is 'unsure' within `PREVIEW_MARGIN` of `threshold`, otherwise 'pass' or 'fail'.
    """
    sample = df.sample(fraction=sample_size / max(df.count(), sample_size), seed=seed)
    estimate = F.col("value")
    outlook = (
        F.when(estimate >= threshold + PREVIEW_MARGIN, "pass")
        .when(estimate < threshold - PREVIEW_MARGIN, "fail")
        .otherwise("unsure")
    )
    return score_groups(sample, rules).select(
        "metric",
        F.col("row_count").alias("sample_rows"),
        estimate.alias("estimate"),
        outlook.alias("outlook"),
    )
