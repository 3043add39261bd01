"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillbook.sources.files import draft_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on storage that all executors share and that survives executor loss."""
    return f"{_parent_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using `spark` if given.

    Use this for results that are reused or that feed a loop. Unlike caching, it truncates the
    lineage, survives executor loss and gives Spark accurate size statistics for later joins.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_observe(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize `rows` and also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_steps(
    spark: SparkSession, run_steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `run_steps`, then delete the scratch tables it created."""
    result_path = new_scratch_path(spark, "table")
    with draft_folder(spark, _parent_folder(spark), "steps", keep=False) as folder:
        token = _work_folder.set(folder)
        try:
            df = run_steps()
        finally:
            _work_folder.reset(token)
        df.write.parquet(result_path)
    return spark.read.schema(df.schema).parquet(result_path)


def _parent_folder(spark: SparkSession) -> str:
    return _work_folder.get() or f"{_scratch_root(spark).rstrip('/')}/tillbook"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        return _local_scratch_root()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tillbook-")
