"""Run streaming jobs on Parquet files delivered to an input directory."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.session import shuffle_partitions, temporary_settings
from tillbook.sources import files

StreamingJob = Callable[[DataFrame], DataStreamWriter]

# These jobs never drop late rows, so their state is unbounded. RocksDB stores it on disk instead
# of on the heap, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories using the given schema."""
    opts = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(**opts)
        .parquet(path, recursiveFileLookup=True)
    )


def start(
    job: StreamingJob,
    stream_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a job, or resume it from its checkpoint, which must be on shared storage.

    The query processes all available data and stops, unless a `trigger_interval` such as
    '1 minute' is given. The number of state partitions is fixed permanently on the first start. It
    defaults to the session's shuffle partition count, which is independent of how many executors
    are running at the time.
    """
    spark = stream_df.sparkSession
    num_partitions = state_partitions or shuffle_partitions(spark)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        job(stream_df).option("checkpointLocation", checkpoint_dir).trigger(**trigger)
    )
    settings = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    # A query copies the session settings on startup, so queries must not start concurrently.
    with _STREAM_START_LOCK, temporary_settings(spark, settings):
        return writer.start()


def replay(
    job: StreamingJob,
    df: DataFrame,
    schema: StructType,
    work_dir: str,
    batches: int = 3,
) -> None:
    """Backfill a job's output by replaying a stored table as a stream.

    `work_dir` must be a new directory; it holds the input files and the checkpoint. Rows are
    distributed round-robin across batches. The job stops after the first batch and resumes from
    its checkpoint for the rest, as it would between two scheduled runs.
    """
    spark = df.sparkSession
    staging_dir, input_dir, checkpoint_dir = (
        f"{work_dir}/{name}" for name in ("waiting", "inbox", "checkpoint")
    )
    batched_df = df.withColumn(
        "batch", F.pmod(F.monotonically_increasing_id(), F.lit(batches))
    )
    batched_df.write.partitionBy("batch").parquet(staging_dir)
    batch_dirs = [
        name
        for name in files.list_folder(spark, staging_dir)
        if name.startswith("batch=")
    ]
    if not batch_dirs:
        return

    # Each batch has one file per input split. Every state partition writes a checkpoint file per
    # batch, so use few partitions when the table has few splits.
    first_batch_files = files.list_folder(spark, f"{staging_dir}/{batch_dirs[0]}")
    num_splits = sum(name.endswith(".parquet") for name in first_batch_files)
    num_partitions = min(2 * num_splits, shuffle_partitions(spark))

    files.make_folder(spark, input_dir)
    stream_df = read_file_stream(spark, input_dir, schema, files_per_batch=num_splits)
    for run_batch_dirs in (batch_dirs[:1], batch_dirs[1:]):
        for name in run_batch_dirs:
            files.move(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
        start(
            job, stream_df, checkpoint_dir, state_partitions=num_partitions
        ).awaitTermination()
