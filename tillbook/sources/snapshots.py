"""Parquet snapshots by run date, used to pass tables between pipeline steps."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import map_concurrently
from tillbook.sources import files
from tillbook.sources.versions import list_finished_versions, new_version

_LINEAGE_MARKER_PREFIX = "_MADE_FROM_"


def strip_schema_prefix(name: str) -> str:
    """Return the table name without its schema qualifier."""
    return name.rpartition(".")[2]


class MissingSnapshotError(LookupError):
    """Raised when a required snapshot has not been committed by the upstream step."""


@dataclass(frozen=True)
class SnapshotStore:
    """Full table snapshots, stored as `<root>/run_date=<date>/<version>/<table>`.

    A table written as `<schema>.<table>` can also be looked up by its unqualified name.
    """

    spark: SparkSession
    root: str

    def write(
        self,
        run_date: date,
        tables: Mapping[str, DataFrame],
        validate: Callable[[], object] | None = None,
        source_version: str | None = None,
    ) -> None:
        """Atomically replace the snapshots of all the given tables for `run_date`.

        `validate` is called after the data is written and before it is visible to readers. If it
        raises, the data is discarded and the previous snapshots stay current. `source_version`
        records lineage: the version of the upstream store from which the tables were computed.
        """
        with new_version(self.spark, self.day_folder(run_date)) as draft_path:
            map_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{draft_path}/{name}"),
                tables,
            )
            if validate:
                validate()
            if source_version:
                files.write_text(
                    self.spark,
                    f"{draft_path}/{_LINEAGE_MARKER_PREFIX}{source_version}",
                    "",
                )

    def version(self, run_date: date) -> str | None:
        """Return the name of the latest committed version for `run_date`, or None."""
        path = next(list_finished_versions(self.spark, self.day_folder(run_date)), None)
        return path and path.rpartition("/")[2]

    def is_made_from(self, run_date: date, source_version: str | None) -> bool:
        """Check whether the latest commit for `run_date` has a `source_version` lineage marker."""
        version = self.version(run_date)
        marker_path = f"{self.day_folder(run_date)}/{version}/{_LINEAGE_MARKER_PREFIX}{source_version}"
        return bool(version and source_version) and files.exists(
            self.spark, marker_path
        )

    def find(self, run_date: date, name: str) -> str | None:
        """Return the path of a table's latest committed snapshot for `run_date`, or None."""
        for version_path in list_finished_versions(
            self.spark, self.day_folder(run_date)
        ):
            for stored_name in files.list_folder(self.spark, version_path):
                if name in (stored_name, strip_schema_prefix(stored_name)):
                    return f"{version_path}/{stored_name}"
        return None

    def read(self, run_date: date, name: str) -> DataFrame:
        """Read a table's current snapshot for `run_date`."""
        path = self.find(run_date, name)
        if path is None:
            raise MissingSnapshotError(
                f"{self.root} has no finished {name} for {run_date}"
            )
        return self.spark.read.parquet(path)

    def holds(self, run_date: date, names: Iterable[str]) -> bool:
        """Check whether every given table has a committed snapshot for `run_date`."""
        return all(self.find(run_date, name) for name in names)

    def read_all(self, run_date: date, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read the given tables' snapshots for `run_date` into a dict keyed by table name."""
        snapshots = map_concurrently(
            self.spark, lambda name: self.read(run_date, name), names
        )
        return dict(zip(names, snapshots, strict=True))

    def day_folder(self, run_date: date) -> str:
        """Return the folder containing all snapshot versions for `run_date`."""
        return f"{self.root}/run_date={run_date.isoformat()}"
