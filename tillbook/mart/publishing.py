"""Publish to the mart and keep it consistent with its load log.

Every change is first appended to the log under the next load number. The mart is derived from the
log: per date and category, it holds the highest-version row that no later repair has tombstoned.
Ties are broken by the later load, then by the greater measures. A merge applies all pending loads,
so a load that failed after its append is picked up by the next merge, and rebuilding from the log
produces the same mart.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.conform import conform_to_schema
from tillbook.operators.joins import union_all
from tillbook.operators.versioning import get_latest_per_key
from tillbook.schemas import (
    LOAD_NO_COLUMN,
    MART_SCHEMA,
    NUMBERED_MART_SCHEMA,
    SUMMARY_KEY,
    VERSION_COLUMN,
)
from tillbook.session import create_small_dataframe
from tillbook.sources.tables import Appendable, Replaceable

# Sentinel load number for imported rows whose load order is unknown.
NO_LOAD_NUMBER = 0

_TOMBSTONE_RANGE_COLUMNS = ("voids_from", "voids_to")


def to_versioned_batch(summary: DataFrame, version: int) -> DataFrame:
    """Add the version column to a summary and cast it to the mart schema.

    A count that overflows 32 bits fails the job.
    """
    return conform_to_schema(
        summary.withColumn(VERSION_COLUMN, F.lit(version)), MART_SCHEMA
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record per date and category, tagged with `NO_LOAD_NUMBER`."""
    return get_latest_per_key(df, SUMMARY_KEY, VERSION_COLUMN).withColumn(
        LOAD_NO_COLUMN, F.lit(NO_LOAD_NUMBER)
    )


@dataclass(frozen=True)
class Mart:
    """A published `table` and its `log`, in files or in a database. Both are created on first use.

    The table is replaced atomically, so a failure leaves it unchanged.
    """

    log: Appendable
    table: Replaceable

    def read(self) -> DataFrame:
        """Return the published rows without their load numbers."""
        return self.table.read().select(MART_SCHEMA.names)

    def logged_rows(self) -> DataFrame:
        """Return all logged rows except tombstones, with the mart's columns."""
        return self.log.read().filter(F.isnull("voids_from")).select(MART_SCHEMA.names)

    def publish(self, batch: DataFrame) -> None:
        """Log a batch and merge it. Keys are never deleted, and measures are replaced, not summed."""
        self.record(batch)
        self.merge()

    def record(self, batch: DataFrame) -> None:
        """Append a batch to the log as the next load, without merging it yet."""
        self._append(batch, max(_get_last_load_number(self.log), NO_LOAD_NUMBER) + 1)

    def merge(self) -> None:
        """Apply the loads after the highest load number in the mart. This is idempotent."""
        self.table.replace(_resolve_log_entries(self._unsettled()))

    def rebuild(self) -> None:
        """Rebuild the mart from the full log, without reading the existing table."""
        self.table.replace(_resolve_log_entries(self.log.read()))

    def repair(
        self, summary: DataFrame, start_date: date, end_date: date, version: int
    ) -> None:
        """Overwrite the rows from `start_date` to `end_date`, inclusive, with a recomputed summary.

        Unlike a regular load, this ignores versions and deletes keys in the range that are missing
        from the summary. Pass the summary unevaluated: Spark pushes the date filter down to the
        time dimension and aggregates only the facts in the range.
        """
        if start_date > end_date:
            raise ValueError(
                f"the range starts on {start_date}, after its end on {end_date}"
            )
        batch = to_versioned_batch(
            summary.filter(F.col("transaction_date").between(start_date, end_date)),
            version,
        )
        tombstone = create_small_dataframe(
            summary.sparkSession,
            [(start_date, end_date)],
            "voids_from date, voids_to date",
        )
        self.publish(union_all([batch, tombstone], fill_missing=True))

    def seed(self, df: DataFrame) -> None:
        """Initialize the log with rows from an existing log. The first merge publishes them."""
        if self.table.exists():
            raise FileExistsError("the mart is already published; use `upsert`")
        self._append(df, NO_LOAD_NUMBER)

    def upsert(self, df: DataFrame) -> None:
        """Log and merge rows under `NO_LOAD_NUMBER`, so that arrival order does not matter."""
        self._append(df, NO_LOAD_NUMBER)
        incoming = df.withColumn(LOAD_NO_COLUMN, F.lit(NO_LOAD_NUMBER))
        self.table.replace(
            _resolve_log_entries(
                union_all([self._unsettled(), incoming], fill_missing=True)
            )
        )

    def _append(self, df: DataFrame, load_no: int) -> None:
        missing_columns = {
            name: F.lit(None)
            for name in _TOMBSTONE_RANGE_COLUMNS
            if name not in df.columns
        }
        self.log.append(
            df.withColumns({LOAD_NO_COLUMN: F.lit(load_no), **missing_columns})
        )

    def _unsettled(self) -> DataFrame:
        pending = self.log.read().filter(
            F.col(LOAD_NO_COLUMN) > _get_last_load_number(self.table)
        )
        return union_all([pending, self.table.read()], fill_missing=True)


def _get_last_load_number(table: Appendable | Replaceable) -> int:
    max_load_no = (
        table.read().agg(F.max(LOAD_NO_COLUMN)).first()[0] if table.exists() else None
    )
    return NO_LOAD_NUMBER - 1 if max_load_no is None else max_load_no


def _resolve_log_entries(entries: DataFrame) -> DataFrame:
    """Apply tombstones to the log entries and return the latest remaining row per key."""
    day = F.col("transaction_date")
    is_tombstone = F.isnotnull("voids_from")
    # There is only one tombstone per repair.
    tombstones = (
        entries.filter(is_tombstone)
        .agg(F.collect_set(F.struct(LOAD_NO_COLUMN, *_TOMBSTONE_RANGE_COLUMNS)))
        .scalar()
    )
    is_deleted = F.exists(
        "voids",
        lambda t: (t[LOAD_NO_COLUMN] > F.col(LOAD_NO_COLUMN))
        & day.between(t.voids_from, t.voids_to),
    )
    valid = (
        entries.filter(~is_tombstone)
        .withColumn("voids", tombstones)
        .filter(day.isNull() | ~is_deleted)
    )
    return get_latest_per_key(
        valid.select(NUMBERED_MART_SCHEMA.names),
        SUMMARY_KEY,
        VERSION_COLUMN,
        LOAD_NO_COLUMN,
    )
