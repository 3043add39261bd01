"""Data quality scoring. All rules for a table are evaluated in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.numbers import percent, sum_or_zero
from tillbook.operators.joins import union_all
from tillbook.quality.rules import RETAIL_RULES, SCHEMA_RULE, TableRules


def rule_counts(
    df: DataFrame, rules: TableRules, weight: str | None = None
) -> list[Column]:
    """Build aggregates for `row_count` and each rule's passing row count, aliased by metric name.

    `weight` optionally names a column holding the number of rows that each row represents.
    """

    def count_where(condition: Column) -> Column:
        return (
            sum_or_zero(F.when(condition, F.col(weight)))
            if weight
            else F.count_if(condition)
        )

    pass_counts = [
        count_where(rule.holds(df)).alias(rules.metric(rule.name))
        for rule in rules.row_rules
    ]
    return [count_where(F.lit(True)).alias("row_count"), *pass_counts]


def counts_to_scores(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot `rule_counts` results into `keys`, `metric`, `row_count`, `good_rows` and `value`."""
    return counts.unpivot([*keys, "row_count"], None, "metric", "good_rows").select(
        *keys,
        "metric",
        "row_count",
        "good_rows",
        percent("good_rows", "row_count").alias("value"),
    )


def score_groups(
    df: DataFrame,
    rules: TableRules,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Score the row-level rules grouped by `keys`, or over all rows if `keys` is empty."""
    return counts_to_scores(
        df.groupBy(*keys).agg(*rule_counts(df, rules, weight)), keys
    )


def score_table(df: DataFrame, rules: TableRules) -> DataFrame:
    """Return all scores for a table as `table_name`, `metric` and `value`.

    Row-level rules score 0 on an empty table.
    """
    metrics = [rules.metric(rule.name) for rule in rules.row_rules]
    wide_scores = df.agg(*rule_counts(df, rules)).select(
        F.lit(rules.table).alias("table_name"),
        F.lit(rules.schema_score(df)).alias(rules.metric(SCHEMA_RULE)),
        *(percent(metric, "row_count").alias(metric) for metric in metrics),
    )
    return wide_scores.unpivot("table_name", None, "metric", "value")


def score_tables(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = RETAIL_RULES
) -> DataFrame:
    """Score each table against its rules, looked up by table name, and union the results."""
    return union_all(score_table(df, rules[name]) for name, df in tables.items())


class ScoreObserver:
    """Collects the same scores as `score_table` while a DataFrame is written to a sink.

    Write `observer.rows`, then call `observer.scores()`. The source is read once for both, so
    the scores describe exactly the rows written even if the source keeps changing.
    """

    def __init__(self, df: DataFrame, rules: TableRules):
        self._rules = rules
        self._counts = Observation()
        self.rows = df.observe(self._counts, *rule_counts(df, rules))

    def scores(self) -> list[tuple[str, str, float]]:
        """Return (table name, metric, value) tuples. Blocks until an action on `rows` completes."""
        rules = self._rules
        pass_counts = dict(self._counts.get)
        row_count = pass_counts.pop("row_count")
        values = {rules.metric(SCHEMA_RULE): rules.schema_score(self.rows)}
        for metric, pass_count in pass_counts.items():
            values[metric] = pass_count / row_count * 100 if row_count else 0.0
        return [(rules.table, metric, value) for metric, value in values.items()]
