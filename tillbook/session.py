"""Create and configure a Spark session, and run independent actions on it concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from math import ceil
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results. The jobs rely on adaptive query execution (AQE) to size
# shuffle partitions and handle skewed joins.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
ROWS_PER_TASK = 500_000

_sizing_lock = Lock()
_sizing_settings = ExitStack()
_sizing_blocks: list[int] = []


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; the launcher sets master and resources."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, known at startup unlike the core count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def tasks_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to one task per `ROWS_PER_TASK` rows.

    Spark sizes scan tasks by compressed bytes, which can mean ten million rows per task. An
    aggregation on high-cardinality keys would hold them all in memory. Contexts may overlap
    across threads; the original settings are restored when the last one exits.
    """
    num_tasks = ceil(row_count / ROWS_PER_TASK)
    with _sizing_lock:
        overrides = {}
        for name in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"):
            if num_tasks > int(
                spark.conf.get(name) or spark.sparkContext.defaultParallelism
            ):
                overrides[name] = str(num_tasks)
        _sizing_settings.enter_context(temporary_settings(spark, overrides))
        _sizing_blocks.append(num_tasks)
    try:
        yield
    finally:
        with _sizing_lock:
            _sizing_blocks.remove(num_tasks)
            if not _sizing_blocks:
                _sizing_settings.close()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables don't queue behind large ones.

    The actions inherit the caller's job group and tags. Waits for all of them to finish before
    returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
