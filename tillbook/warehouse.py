"""Table locations for the file-based and database warehouses."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.mart.publishing import Mart
from tillbook.schemas import (
    HISTORY_KEY,
    HISTORY_SCHEMA,
    LOAD_NO_COLUMN,
    LOG_SCHEMA,
    NUMBERED_MART_SCHEMA,
    SOURCE_SCHEMAS,
    SUMMARY_KEY,
    SUMMARY_TABLE,
)
from tillbook.scratch import new_scratch_path
from tillbook.sources.catalog import CatalogTable
from tillbook.sources.database_tables import DatabaseTable
from tillbook.sources.jdbc import Database
from tillbook.sources.snapshots import SnapshotStore
from tillbook.sources.tables import AppendTable, DatePartitionedTable, VersionedTable
from tillbook.sources.versions import list_finished_versions


@dataclass(frozen=True)
class Warehouse:
    """All persistent state of the daily job, under one root directory on shared storage.

    Tables are stored at `<root>/<namespace>/<table>`. If `catalog_prefix` is set, even to an empty
    string, they are also registered in the session catalog as `<prefix><namespace>.<table>`.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> "Warehouse":
        """Create an empty warehouse in scratch space, optionally with a unique catalog prefix."""
        prefix = f"scratch_{uuid4().hex[:12]}_" if in_catalog else None
        return cls(spark, new_scratch_path(spark, "warehouse"), prefix)

    @property
    def staging(self) -> SnapshotStore:
        """Snapshots of the source tables that passed the quality gate, per run date."""
        return SnapshotStore(self.spark, f"{self.root}/staging")

    @property
    def results(self) -> SnapshotStore:
        """Snapshots of the computed summaries, per run date."""
        return SnapshotStore(self.spark, f"{self.root}/results")

    @property
    def score_history(self) -> AppendTable:
        """The data quality scores of all runs, including those that failed the gate."""
        return self.append_table(
            "data_quality", "dq_metrics", HISTORY_SCHEMA, HISTORY_KEY
        )

    def score_report(self, run_date: date) -> str:
        """Return the path of the JSON data quality report for a run date."""
        return f"{self.root}/data_quality/reports/{run_date.isoformat()}.json"

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint directory for a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def source_table(self, name: str) -> AppendTable:
        """Return a source table that was restored from backup."""
        return self.append_table("source", name, SOURCE_SCHEMAS[name])

    def mart(self, target: str = SUMMARY_TABLE) -> Mart:
        """Return the published mart (latest row per date and category) with its load log."""
        return Mart(
            self.append_table("intermediate", f"{target}_log", LOG_SCHEMA, SUMMARY_KEY),
            self.versioned_table("datamart", target, NUMBERED_MART_SCHEMA, SUMMARY_KEY),
        )

    def save(self, namespace: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a job's output table with `df` and return the stored rows."""
        table = self.versioned_table(namespace, name, df.schema)
        table.replace(df)
        return table.read()

    def saved(self, namespace: str, name: str) -> DataFrame:
        """Read the current version of a table written by `save`."""
        table_path, _ = self._place(namespace, name)
        for version_path in list_finished_versions(self.spark, table_path):
            return self.spark.read.parquet(version_path)
        raise FileNotFoundError(f"{table_path} holds no finished table")

    def append_table(
        self,
        namespace: str,
        name: str,
        schema: StructType,
        order_by: Sequence[str] = (),
    ) -> AppendTable:
        """Return a handle to an append-only table in this warehouse."""
        table_path, catalog_name = self._place(namespace, name)
        return AppendTable(self.spark, table_path, schema, order_by, catalog_name)

    def dated_table(
        self,
        namespace: str,
        name: str,
        schema: StructType,
        order_by: Sequence[str] = (),
    ) -> DatePartitionedTable:
        """Return a handle to an append-only, date-partitioned table in this warehouse."""
        table_path, _ = self._place(namespace, name)
        return DatePartitionedTable(self.spark, table_path, schema, order_by)

    def versioned_table(
        self,
        namespace: str,
        name: str,
        schema: StructType,
        order_by: Sequence[str] = (),
    ) -> VersionedTable:
        """Return a handle to an atomically overwritten table in this warehouse."""
        table_path, catalog_name = self._place(namespace, name)
        return VersionedTable(self.spark, table_path, schema, order_by, catalog_name)

    def _place(self, namespace: str, name: str) -> tuple[str, CatalogTable | None]:
        table_path = f"{self.root}/{namespace}/{name}"
        if self.catalog_prefix is None:
            return table_path, None
        return table_path, CatalogTable(self.catalog_prefix + namespace, name)


@dataclass(frozen=True)
class DatabaseWarehouse:
    """Reporting tables in a relational database, with the same names as in `Warehouse`."""

    spark: SparkSession
    database: Database
    target: str = SUMMARY_TABLE

    @property
    def score_history(self) -> DatabaseTable:
        """The data quality scores of all runs, including those that failed the gate."""
        return self._table("data_quality", "dq_metrics", HISTORY_SCHEMA)

    def mart(self) -> Mart:
        """Return the published mart with its load log."""
        return Mart(*self._mart_tables())

    def create_if_absent(self) -> None:
        """Create any missing namespaces and typed tables. Existing rows are preserved."""
        for table in (self.score_history, *self._mart_tables()):
            table.create_if_absent()

    def _mart_tables(self) -> tuple[DatabaseTable, DatabaseTable]:
        return (
            self._table(
                "intermediate", f"{self.target}_log", LOG_SCHEMA, LOAD_NO_COLUMN
            ),
            self._table("datamart", self.target, NUMBERED_MART_SCHEMA, LOAD_NO_COLUMN),
        )

    def _table(
        self,
        namespace: str,
        name: str,
        schema: StructType,
        partition_col: str | None = None,
    ) -> DatabaseTable:
        return DatabaseTable(
            self.spark, self.database, namespace, name, schema, partition_col
        )
