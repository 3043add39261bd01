"""Mart maintenance and audit queries over a directory of Parquet tables, writing to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import epoch_seconds
from tillbook.mart import audit, history
from tillbook.mart.publishing import to_versioned_batch, get_latest_records
from tillbook.mart.refresh import IncrementalSummary, lateness_report
from tillbook.operators.conform import conform_to_schema
from tillbook.operators.versioning import upsert
from tillbook.plans.queries import RUN_DATE
from tillbook.sales.star import SUMMARY_SOURCES, read_sale_lines, summarize
from tillbook.schemas import (
    LOAD_NO_COLUMN,
    SUMMARY_KEY,
    SUMMARY_MEASURES,
    TARGET_SCHEMA,
    VERSION_COLUMN,
)
from tillbook.scratch import materialize
from tillbook.sources.parquet import read_table, read_tables
from tillbook.warehouse import Warehouse

LOAD_LOG_TABLE = "summary_load_log"

# Default values that replace nulls in a target with non-nullable columns.
NULL_DEFAULTS = {
    "transaction_date": date(1970, 1, 1),
    "item_category": "(unknown)",
    **dict.fromkeys(SUMMARY_MEASURES, 0),
}


def conform_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the daily summary to a target schema with narrower, non-nullable types."""
    return conform_to_schema(
        summarize(read_sale_lines(spark, data_dir)), TARGET_SCHEMA, NULL_DEFAULTS
    )


def stamped_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the versioned summary batch that the load for `run_date` would publish."""
    return to_versioned_batch(
        summarize(read_sale_lines(spark, data_dir)), epoch_seconds(run_date)
    )


def extended_log(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the union of the existing load log and the batch for `run_date`."""
    batch = stamped_summary(spark, data_dir, run_date)
    return read_table(spark, data_dir, LOAD_LOG_TABLE).unionByName(batch)


def newest_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load log row per date and category."""
    return get_latest_records(read_table(spark, data_dir, LOAD_LOG_TABLE)).drop(
        LOAD_NO_COLUMN
    )


def upserted_mart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the mart with the batch for `run_date` upserted, without writing anything."""
    batch = stamped_summary(spark, data_dir, run_date)
    return upsert(
        read_table(spark, data_dir, LOAD_LOG_TABLE), batch, SUMMARY_KEY, VERSION_COLUMN
    )


def mart_rebuild_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from the full load log, and return it as stored."""
    mart = Warehouse.scratch(spark).mart()
    mart.table.replace(get_latest_records(read_table(spark, data_dir, LOAD_LOG_TABLE)))
    return mart.read()


def mart_range_repair(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 3, 1),
    end_date: date = date(2023, 5, 31),
    repair_date: date = date(2024, 1, 2),
) -> DataFrame:
    """Build the mart from the load log, backfill a date range from the facts, and return it."""
    mart = Warehouse.scratch(spark).mart()
    mart.upsert(read_table(spark, data_dir, LOAD_LOG_TABLE))
    summary = summarize(read_sale_lines(spark, data_dir))
    mart.repair(summary, start_date, end_date, epoch_seconds(repair_date))
    return mart.read()


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary from the facts, refresh it incrementally from the feed, and return it."""
    facts, items, times, feed = read_tables(
        spark, data_dir, *SUMMARY_SOURCES, "transaction_feed"
    )
    incremental = IncrementalSummary.of(Warehouse.scratch(spark))
    incremental.create(facts, items, times)
    incremental.refresh(feed, items, times)
    return incremental.summary.read()


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late the feed's sales reached the source, per arrival date."""
    return lateness_report(
        *read_tables(spark, data_dir, "transaction_feed", "dim_time")
    )


def mart_as_of_month_ends(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 1, 1),
    end_date: date = date(2024, 1, 1),
) -> DataFrame:
    """Return the mart's category totals as of each month boundary."""
    return history.totals_at_month_starts(
        read_table(spark, data_dir, LOAD_LOG_TABLE), start_date, end_date
    )


def load_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log versions that changed a measure to a new table, and return it."""
    return materialize(history.compact_log(read_table(spark, data_dir, LOAD_LOG_TABLE)))


def mart_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys on which the latest log rows differ from a summary recomputed from source."""
    summary = summarize(read_sale_lines(spark, data_dir))
    return audit.find_mismatches(newest_log_rows(spark, data_dir), summary)


def summary_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the summary's totals with those of the fact table."""
    return audit.control_totals(*read_tables(spark, data_dir, *SUMMARY_SOURCES))


def summary_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a category's revenue is an outlier for that weekday."""
    return audit.find_outlier_days(read_sale_lines(spark, data_dir))
