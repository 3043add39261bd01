"""Read Parquet tables from a folder and cluster Parquet output by key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import map_concurrently


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its stored schema, so schema drift stays visible."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read tables from a folder concurrently and return them in the order given."""
    return map_concurrently(spark, lambda name: read_table(spark, folder, name), names)


def read_named_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables from a folder into a dict keyed by table name."""
    names = list(names)
    return dict(zip(names, read_tables(spark, folder, *names), strict=True))


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range partition and sort by `keys`, so output files overlap only at their boundary keys.

    Range queries can then skip files using Parquet statistics. Nulls sort first. If `files` is
    omitted, adaptive query execution chooses the file count from the data size.
    """
    # Salting lets a hot key span several files, even if its rows are all duplicates. Unlike a
    # random salt, this hash is deterministic across task retries.
    salted = df.withColumn("_tie", F.xxhash64(F.spark_partition_id(), *df.columns))
    num_partitions_arg = [files] if files else []
    partitioned = salted.repartitionByRange(*num_partitions_arg, *keys, "_tie")
    return partitioned.drop("_tie").sortWithinPartitions(*keys)
