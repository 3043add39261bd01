"""Queries that exercise loads and storage layouts on Parquet tables, writing to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.queries import RUN_DATE
from tillbook.quality.profile import count_rows
from tillbook.sales.star import SUMMARY_SOURCES
from tillbook.schemas import FACT_TABLE, SOURCE_SCHEMAS, SUMMARY_KEY
from tillbook.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.sources.csv_records import (
    bad_records,
    validate_records,
    filter_valid_records,
    cast_fields,
)
from tillbook.sources.parquet import (
    range_partition_and_sort,
    read_named_tables,
    read_table,
)
from tillbook.warehouse import Warehouse


def csv_item_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid item backup records into `clean.dim_item` and return that table.

    Invalid records go to `quarantine.dim_item` with their raw text; the rest of the file still loads.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = read_table(spark, data_dir, "csv_records")
    validated = validate_records(records.filter(F.col("table_name") == "dim_item"))
    items = filter_valid_records(validated).select(
        "record_id", *cast_fields(SOURCE_SCHEMAS["dim_item"])
    )
    loaded_items, _ = run_concurrently(
        spark,
        lambda: warehouse.save("clean", "dim_item", items),
        lambda: warehouse.save("quarantine", "dim_item", bad_records(validated)),
    )
    return loaded_items


def csv_record_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write invalid backup records from all tables to `quarantine.csv_records` and list them."""
    invalid_records = bad_records(
        validate_records(read_table(spark, data_dir, "csv_records"))
    )
    quarantine = (warehouse or Warehouse.scratch(spark)).save(
        "quarantine", "csv_records", invalid_records
    )
    return quarantine.select(
        "record_id", "table_name", "file_name", "record_no", "reason"
    )


def staged_facts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage the fact table as a snapshot for `run_date` and read it back."""
    staging = Warehouse.scratch(spark).staging
    staging.write(run_date, read_named_tables(spark, data_dir, [FACT_TABLE]))
    return staging.read(run_date, FACT_TABLE)


def staged_row_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage the summary's source tables and count the rows read back from each snapshot."""
    staging = Warehouse.scratch(spark).staging
    staging.write(run_date, read_named_tables(spark, data_dir, SUMMARY_SOURCES))
    return count_rows(staging.read_all(run_date, SUMMARY_SOURCES))


def history_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the score history namespace and table, load it, and read it through the catalog."""
    history = Warehouse.scratch(spark, in_catalog=True).score_history
    history.create_if_absent()
    history.append(read_table(spark, data_dir, "dq_metrics"))
    return spark.table(str(history.catalog_name))


def clustered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the score history clustered by job, table and time to co-locate each job's scores."""
    history = Warehouse.scratch(spark).score_history
    history.append(read_table(spark, data_dir, "dq_metrics"))
    return history.read()


def clustered_log_range_read(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 10, 1),
    end_date: date = date(2022, 12, 31),
) -> DataFrame:
    """Write the load log clustered by key, then read an inclusive date range with file skipping."""
    log = read_table(spark, data_dir, "summary_load_log")
    num_files = max(spark.sparkContext.defaultParallelism, len(log.inputFiles()))
    clustered_log = materialize(range_partition_and_sort(log, SUMMARY_KEY, num_files))
    return clustered_log.filter(F.col("transaction_date").between(start_date, end_date))
