"""Output tables that the streaming jobs build from the feed."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillbook.mart.refresh import IncrementalSummary
from tillbook.schemas import FEED_SCHEMA, table_schema
from tillbook.sources.tables import AppendTable, VersionedTable
from tillbook.warehouse import Warehouse

NAMESPACE = "feed"

LANDED_SCHEMA = StructType([*FEED_SCHEMA, *table_schema(arrival_date=DateType())])
DAY_SCORE_SCHEMA = table_schema(
    arrival_date=DateType(),
    metric=StringType(),
    row_count=LongType(),
    value=DoubleType(),
    passed=BooleanType(),
    day_passed=BooleanType(),
)
INACTIVITY_GAP_SCHEMA = table_schema(
    store_key=StringType(),
    last_seen_at=TimestampNTZType(),
    resumed_at=TimestampNTZType(),
    silent_seconds=LongType(),
)


class FeedOutputs(NamedTuple):
    """The feed's output tables in a warehouse."""

    lines: AppendTable
    daily: IncrementalSummary
    day_scores: VersionedTable
    silences: VersionedTable

    @classmethod
    def of(cls, warehouse: Warehouse) -> "FeedOutputs":
        """Return handles to the output tables. Each is created by its job's first batch."""
        return cls(
            warehouse.append_table(NAMESPACE, "lines", LANDED_SCHEMA),
            # Batches are small and span years, so partitioning by day would produce tiny files.
            IncrementalSummary.of(warehouse, "feed_summary", period="month"),
            warehouse.versioned_table(NAMESPACE, "day_scores", DAY_SCORE_SCHEMA),
            warehouse.versioned_table(NAMESPACE, "silences", INACTIVITY_GAP_SCHEMA),
        )
