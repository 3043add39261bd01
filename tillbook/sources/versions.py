"""Atomic directory overwrites, so readers never see missing or partially written data.

Overwriting Parquet in place deletes the old data first, so a failed write loses it and a table
cannot be rebuilt from itself. Instead, each overwrite goes to a new numbered subdirectory that
is committed by adding a marker file. Nothing is renamed, which avoids copies on object stores.
Superseded versions are retained for active readers; expiring them is left to the storage
retention policy. Only one job may write to a directory at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillbook.sources import files

FINISHED_MARKER = "_FINISHED"
_VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


def list_finished_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of the committed versions in `folder`, newest first."""
    for _, name in reversed(_list_all_versions(spark, folder)):
        if files.exists(spark, f"{folder}/{name}/{FINISHED_MARKER}"):
            yield f"{folder}/{name}"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of a new version, and commit it if the block succeeds."""
    latest_version = max(
        (version for version, _ in _list_all_versions(spark, folder)), default=0
    )
    with files.draft_folder(
        spark, folder, f"v{latest_version + 1:06d}"
    ) as version_path:
        yield version_path
    files.write_text(spark, f"{version_path}/{FINISHED_MARKER}", "")


def _list_all_versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    matches = map(_VERSION_PATTERN.fullmatch, files.list_folder(spark, folder))
    return sorted((int(match[1]), match[0]) for match in matches if match)
