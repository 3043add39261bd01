"""Schema-enforced Parquet tables that persist across runs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators.conform import conform_to_schema
from tillbook.session import create_small_dataframe, temporary_settings
from tillbook.sources import files
from tillbook.sources.catalog import CatalogTable
from tillbook.sources.parquet import range_partition_and_sort
from tillbook.sources.versions import list_finished_versions, new_version

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDERS_PER_LISTING_TASK = 100
# High-cardinality keys and names exceed Parquet's dictionary size limit, and the default codec
# compresses such strings poorly.
_COMPRESSION = "zstd"
# Writing few rows across many dates is bound by file count rather than data size, so lower the
# minimum partition size to keep small writes parallel across all cores.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class Readable(Protocol):
    """A file-based or database table that reads as empty if it does not exist yet."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...


class Appendable(Readable, Protocol):
    """A table that supports appending rows."""

    def append(self, df: DataFrame) -> None: ...


class Replaceable(Readable, Protocol):
    """A table that supports atomic overwrites."""

    def replace(self, df: DataFrame) -> None: ...


@dataclass(frozen=True)
class _StoredTable:
    spark: SparkSession
    folder: str
    schema: StructType
    order_by: Sequence[str] = ()
    catalog_name: CatalogTable | None = None

    def _write(self, df: DataFrame, path: str) -> None:
        typed_df = conform_to_schema(df, self.schema)
        sorted_df = (
            range_partition_and_sort(typed_df, self.order_by)
            if self.order_by
            else typed_df
        )
        sorted_df.write.mode("append").parquet(path, compression=_COMPRESSION)

    def _read(self, path: str | None) -> DataFrame:
        if path is None:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def _register(self, path: str) -> None:
        if self.catalog_name:
            self.catalog_name.point_at(self.spark, self.schema, path)


class AppendTable(_StoredTable):
    """An append-only table, such as a log. Each append is sorted by `order_by`."""

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, self.folder)

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist. Existing rows are preserved."""
        files.make_folder(self.spark, self.folder)
        self._register(self.folder)

    def append(self, df: DataFrame) -> None:
        """Cast `df` to the table schema and append it, creating the table if needed."""
        self._write(df, self.folder)
        self._register(self.folder)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends are not visible in the DataFrame."""
        return self._read(self.folder if self.exists() else None)


class DatePartitionedTable(AppendTable):
    """An append-only table partitioned by its last column, which must be a date."""

    def read_dates(self, dates: Iterable[str | None]) -> DataFrame:
        """Read the partitions for the given ISO dates without listing or scanning the others."""
        requested_dirs = {
            f"{self.schema.names[-1]}={day or _NULL_PARTITION}" for day in dates
        }
        found_dirs = sorted(
            requested_dirs.intersection(files.list_folder(self.spark, self.folder))
        )
        if not found_dirs:
            return self._read(None)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        # By default, Spark launches one listing task per directory.
        num_tasks = str(1 + len(found_dirs) // _FOLDERS_PER_LISTING_TASK)
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks
        }
        with temporary_settings(self.spark, listing_settings):
            return reader.parquet(*(f"{self.folder}/{name}" for name in found_dirs))

    def _write(self, df: DataFrame, path: str) -> None:
        # Rebalancing writes one file per small date partition and splits very large ones.
        partition_col = self.schema.names[-1]
        rebalanced_df = conform_to_schema(df, self.schema).hint(
            "rebalance", partition_col
        )
        sorted_df = rebalanced_df.sortWithinPartitions(partition_col, *self.order_by)
        with temporary_settings(df.sparkSession, _SMALL_WRITE_SETTINGS):
            sorted_df.write.partitionBy(partition_col).mode("append").parquet(path)


class VersionedTable(_StoredTable):
    """An atomically overwritten table, sorted by `order_by`, that stays readable during writes."""

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current() is not None

    def replace(self, df: DataFrame) -> None:
        """Cast `df` to the table schema and overwrite the table, creating it if needed.

        `df` may be derived from `read()`. If the write fails, the previous version stays current.
        """
        with new_version(self.spark, self.folder) as version_path:
            self._write(df, version_path)
        self._register(version_path)

    def read(self) -> DataFrame:
        """Return the current version, or an empty DataFrame before the first write."""
        return self._read(self._current())

    def _current(self) -> str | None:
        return next(list_finished_versions(self.spark, self.folder), None)
