"""Data quality rule definitions and the rule sets for the retail tables."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.schemas import FACT_TABLE, SOURCE_SCHEMAS

SCHEMA_RULE = "schema_validity"


@dataclass(frozen=True)
class RowRule:
    """A row-level validation rule for a single column.

    A rule is named after the defect it detects, but its score is the percentage of rows that
    pass: 100 for `null_quantity` means that no quantity is null.
    """

    name: str
    column: str
    condition: Callable[[Column], Column]

    def holds(self, df: DataFrame) -> Column:
        """Return whether each row passes, never null. All rows fail if the column is missing."""
        if self.column not in df.columns:
            return F.lit(False)
        is_valid = self.condition(F.col(self.column))
        return is_valid & is_valid.isNotNull()


def not_null(column: str) -> RowRule:
    """Build a rule that requires a non-null value. Empty strings pass."""
    return RowRule(f"null_{column}", column, F.isnotnull)


def above_zero(column: str) -> RowRule:
    """Build a rule that requires a positive value.

    NaN passes because Spark orders it above all numbers. Nulls and non-numeric strings fail.
    """
    return RowRule(
        f"negative_{column}", column, lambda value: value.try_cast("double") > 0
    )


@dataclass(frozen=True)
class TableRules:
    """The expected column names and row-level rules for a table."""

    table: str
    columns: Collection[str]
    row_rules: tuple[RowRule, ...] = ()

    def metric(self, rule_name: str) -> str:
        """Return the metric name under which a rule's score is stored."""
        return f"{self.table}_{rule_name}"

    def schema_score(self, df: DataFrame) -> float:
        """Return 100 if the column names match exactly, ignoring order and types, otherwise 0."""
        return 100.0 if set(df.columns) == set(self.columns) else 0.0


# Retail table columns that must be non-null, and those that must be positive.
_NOT_NULL_COLUMNS = {
    FACT_TABLE: (
        "customer_key",
        "item_key",
        "time_key",
        "quantity",
        "unit_price",
        "total_price",
    ),
    "dim_item": ("item_key", "desc", "item_name", "unit_price"),
    "dim_time": ("time_key",),
}
_POSITIVE_COLUMNS = {
    FACT_TABLE: ("quantity", "unit_price", "total_price"),
    "dim_item": ("unit_price",),
}

RETAIL_RULES = {
    table: TableRules(
        table,
        tuple(schema.names),
        (
            *map(not_null, _NOT_NULL_COLUMNS.get(table, ())),
            *map(above_zero, _POSITIVE_COLUMNS.get(table, ())),
        ),
    )
    for table, schema in SOURCE_SCHEMAS.items()
}
FACT_RULES = RETAIL_RULES[FACT_TABLE]
