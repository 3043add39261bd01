"""Incrementally refresh a summary with new and late-arriving sales, without rescanning the facts."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from tillbook.operators.joins import join_null_safe
from tillbook.sales.star import (
    with_transaction_date,
    deduplicate_feed,
    build_sale_lines,
    sales_totals,
    summarize,
)
from tillbook.schemas import SUMMARY_KEY, SUMMARY_SCHEMA, table_schema
from tillbook.scratch import materialize, materialize_and_observe
from tillbook.sources.tables import AppendTable, DatePartitionedTable, VersionedTable
from tillbook.warehouse import Warehouse

FEED_COLUMNS = [
    "feed_id",
    "item_key",
    "time_key",
    "customer_key",
    "total_price",
    "quantity",
]

_CONTRIBUTION_KEY = [*SUMMARY_KEY, "customer_key", "feed_id"]
_CONTRIBUTION_SCHEMA = table_schema(
    transaction_date=DateType(),
    item_category=StringType(),
    customer_key=StringType(),
    feed_id=LongType(),
    total_price=LongType(),
    quantity=LongType(),
    period=DateType(),
)
_REFRESHED_SCHEMA = StructType([*SUMMARY_SCHEMA, *table_schema(status=StringType())])


@dataclass(frozen=True)
class IncrementalSummary:
    """A daily summary whose refresh recomputes only the dates affected by new lines.

    Distinct customer counts are not additive, so affected dates must be recomputed. To support
    that, each customer's contribution to each group is stored separately, partitioned by `period`.
    The `status` column records the latest refresh's effect on a row: 'inserted', 'restated' or
    'kept'. A step that fails after any of its writes can be safely retried with the same input.
    """

    summary: VersionedTable
    contributions: DatePartitionedTable
    applied_ids: AppendTable
    period: Literal["day", "month"]

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        name: str = "incremental_summary",
        period: Literal["day", "month"] = "day",
    ) -> "IncrementalSummary":
        """Return an instance backed by tables in the given warehouse."""
        ids_schema = table_schema(feed_id=LongType())
        return cls(
            warehouse.versioned_table("datamart", name, _REFRESHED_SCHEMA),
            warehouse.dated_table(
                "intermediate",
                f"{name}_contributions",
                _CONTRIBUTION_SCHEMA,
                ["transaction_date"],
            ),
            warehouse.append_table("intermediate", f"{name}_feed_ids", ids_schema),
            period,
        )

    def create(self, facts: DataFrame, items: DataFrame, times: DataFrame) -> None:
        """Build and store the initial summary. This is the only scan of the fact table."""
        if self.summary.exists():
            raise FileExistsError(f"{self.summary.folder} already holds a summary")
        contributions = materialize(
            build_sale_lines(facts, items, times)
            .groupBy(*SUMMARY_KEY, "customer_key")
            .agg(
                F.sum("total_price").alias("total_price"),
                F.sum("quantity").alias("quantity"),
            )
            .withColumns(
                {"feed_id": F.lit(None).cast("long"), "period": self._period()}
            )
        )
        self.contributions.append(
            _exclude_already_stored(contributions, self.contributions.read())
        )
        # At this point each customer has one row per group, so a plain count is a distinct count.
        customer_count = F.count("customer_key").alias("count_transacting_customer")
        summary = contributions.groupBy(*SUMMARY_KEY).agg(
            *sales_totals(), customer_count
        )
        self.summary.replace(summary.withColumn("status", F.lit("inserted")))

    def refresh(self, feed: DataFrame, items: DataFrame, times: DataFrame) -> None:
        """Add the feed's lines and recompute the affected dates, including the null date.

        Applied lines are tracked by `feed_id`, so a replayed or overlapping feed is not
        double-counted.
        """
        if not self.summary.exists():
            raise FileNotFoundError(
                f"{self.summary.folder} holds no summary yet; finish `create`"
            )
        deduplicated = feed.select(FEED_COLUMNS).distinct()
        unapplied = deduplicated.join(self.applied_ids.read(), "feed_id", "left_anti")
        self.applied_ids.append(
            self.add_lines(build_sale_lines(unapplied, items, times))
        )

    def add_lines(self, lines: DataFrame) -> DataFrame:
        """Add lines enriched with date and category, and return them as stored.

        The lines must not have been added by a completed call. Only affected partitions are read.
        """
        day = F.col("transaction_date")
        period = F.col("period")
        # The collected set has at most one entry per calendar day.
        lines, affected_dates = materialize_and_observe(
            lines.withColumn("period", self._period()).select(
                _CONTRIBUTION_SCHEMA.names
            ),
            F.collect_set(F.struct(day.cast("string"), period.cast("string"))),
        )
        is_affected = _build_date_filter([date_str for date_str, _ in affected_dates])
        stored = self.contributions.read_dates(
            period_str for _, period_str in affected_dates
        ).filter(is_affected)
        new_lines = _exclude_already_stored(
            lines, stored.filter(F.isnotnull("feed_id"))
        )

        unaffected = self.summary.read().filter(~is_affected.eqNullSafe(True))
        recomputed = _summarize_with_status(stored, new_lines)
        self.summary.replace(
            unaffected.withColumn("status", F.lit("kept")).unionByName(recomputed)
        )
        self.contributions.append(new_lines)
        return lines

    def _period(self) -> Column:
        day = F.col("transaction_date")
        return day if self.period == "day" else F.trunc(day, self.period)


def lateness_report(feed: DataFrame, times: DataFrame) -> DataFrame:
    """Aggregate sales by arrival date and lateness bucket to show a refresh's lookback range."""
    arrival_date = F.col("arrived_at").cast("date")
    delay = F.datediff(arrival_date, "transaction_date")
    lateness = (
        F.when(delay.isNull(), "undated")
        .when(delay < 0, "early")
        .when(delay == 0, "same_day")
        .when(delay <= 7, "week")
        .when(delay <= 30, "month")
        .otherwise("older")
    )
    return (
        with_transaction_date(
            deduplicate_feed(feed, "arrived_at", "time_key", "quantity", "total_price"),
            times,
        )
        .groupBy(arrival_date.alias("arrival_date"), lateness.alias("lateness"))
        .agg(
            F.sum("line_count").alias("row_count"),
            F.sum("total_price").alias("revenue"),
            F.count_distinct("transaction_date").alias("days_touched"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def _exclude_already_stored(contributions: DataFrame, stored: DataFrame) -> DataFrame:
    """Exclude contributions already written by an earlier, interrupted attempt."""
    return join_null_safe(contributions, stored, _CONTRIBUTION_KEY, "left_anti")


def _build_date_filter(dates: list[str | None]) -> Column:
    """Build a pushdown-friendly predicate for the given dates, which may include null."""
    literals = (
        ", ".join(f"DATE '{date_str}'" for date_str in dates if date_str) or "NULL"
    )
    is_listed = F.expr(f"transaction_date IN ({literals})")
    return is_listed | (F.isnull("transaction_date") & F.lit(None in dates))


def _summarize_with_status(
    existing_lines: DataFrame, new_lines: DataFrame
) -> DataFrame:
    lines = existing_lines.withColumn("is_new", F.lit(False)).unionByName(
        new_lines.withColumn("is_new", F.lit(True))
    )
    status = F.when(F.bool_and("is_new"), "inserted").when(
        F.bool_or("is_new"), "restated"
    )
    return summarize(lines, status.otherwise("kept").alias("status"))
