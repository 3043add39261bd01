"""Backfill the streaming jobs from a directory of Parquet tables into a scratch warehouse.

Each table is replayed in several micro-batches, with a stop and restart partway through. Each
function returns its job's persisted output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import FEED_SCHEMA, MART_SCHEMA
from tillbook.scratch import new_scratch_path
from tillbook.sources.parquet import read_table, read_tables
from tillbook.streaming import jobs
from tillbook.streaming.outputs import FeedOutputs
from tillbook.streaming.runner import StreamingJob, replay
from tillbook.warehouse import Warehouse


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the at-least-once feed, writing each record exactly once."""
    table = FeedOutputs.of(Warehouse.scratch(spark)).lines
    _replay_feed(spark, data_dir, partial(jobs.land_feed, lines=table))
    return table.read()


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily summary, with exact distinct customer counts."""
    daily = FeedOutputs.of(Warehouse.scratch(spark)).daily
    items_df, times_df = read_tables(spark, data_dir, "dim_item", "dim_time")
    job = partial(jobs.maintain_summary, items=items_df, times=times_df, summary=daily)
    _replay_feed(spark, data_dir, job)
    return daily.summary.read().drop("status")


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's quality scores per arrival date, flagging dates that fail the gate."""
    table = FeedOutputs.of(Warehouse.scratch(spark)).day_scores
    _replay_feed(spark, data_dir, partial(jobs.maintain_day_scores, scores=table))
    return table.read()


def stream_store_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inactivity gaps in which a store sent no sales for more than 24 hours."""
    table = FeedOutputs.of(Warehouse.scratch(spark)).silences
    _replay_feed(spark, data_dir, partial(jobs.maintain_silences, silences=table))
    return table.read()


def stream_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart built by upserting the load log as a stream."""
    mart = Warehouse.scratch(spark).mart()
    load_log_df = read_table(spark, data_dir, "summary_load_log")
    job = partial(jobs.maintain_mart, mart=mart)
    replay(job, load_log_df, MART_SCHEMA, new_scratch_path(spark, "replay"))
    return mart.read()


def _replay_feed(spark: SparkSession, data_dir: str, job: StreamingJob) -> None:
    feed_df = read_table(spark, data_dir, "transaction_feed")
    replay(job, feed_df, FEED_SCHEMA, new_scratch_path(spark, "replay"))
