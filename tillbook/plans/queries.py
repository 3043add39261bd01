"""Trial runs of the daily job's steps on a folder of Parquet tables, each in a scratch warehouse.

Each query returns the output of its step. To persist the results, call the step directly with
your own warehouse, or use the CLI.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillbook.plans.restore import restore_records
from tillbook.plans.star_load import StarSchema
from tillbook.quality.profile import count_rows
from tillbook.sales.star import SUMMARY_SOURCES, build_daily_summary
from tillbook.schemas import FACT_TABLE, SCORE_SCHEMA, SOURCE_SCHEMAS, SUMMARY_TABLE
from tillbook.session import run_concurrently
from tillbook.sources.parquet import read_named_tables, read_table, read_tables
from tillbook.warehouse import Warehouse

RUN_DATE = date(2024, 1, 1)


def seed_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the six source tables from `csv_records` and return a per-file load report."""
    return restore_records(
        read_table(spark, data_dir, "csv_records"), Warehouse.scratch(spark)
    )


def warehouse_star_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the sources, then the feed, into a star schema and return sales per dimension member."""
    dimensions = read_named_tables(
        spark, data_dir, [*SOURCE_SCHEMAS, "transaction_feed"]
    )
    facts = dimensions.pop(FACT_TABLE)
    feed = dimensions.pop("transaction_feed")
    star = StarSchema(warehouse or Warehouse.scratch(spark))
    star.load(1, facts, dimensions)
    star.load(2, feed, {})
    return star.member_figures()
