"""Restore the source tables from CSV backups. Each file is loaded atomically and only once.

Each row stores its source file name alongside the declared columns. Files already loaded into a
table are skipped, so restores are idempotent.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions.numbers import sum_or_zero
from tillbook.operators.joins import join_null_safe
from tillbook.schemas import MAX_TEXT_LENGTH, SOURCE_SCHEMAS
from tillbook.scratch import materialize
from tillbook.session import map_concurrently
from tillbook.sources.csv_files import read_backup
from tillbook.sources.csv_records import (
    validate_records,
    filter_valid_records,
    has_length_limit,
    is_header,
    cast_fields,
)
from tillbook.sources.tables import AppendTable
from tillbook.warehouse import Warehouse

_FILE_KEY = ["table_name", "file_name"]


def restore_files(
    backup_paths: Mapping[str, str], warehouse: Warehouse, multiline: bool = True
) -> None:
    """Append each backup in `backup_paths`, keyed by table name, to its typed source table.

    A malformed record or a string over the length limit fails that table's write without adding
    any rows. The other tables are still restored before the error is raised.
    """

    def restore_table(name: str) -> None:
        table = warehouse.source_table(name)
        df = read_backup(warehouse.spark, backup_paths[name], table.schema, multiline)
        length_limited_cols = [
            column.name for column in table.schema if has_length_limit(column)
        ]
        df = df.withColumn("file_name", F.col("_metadata.file_path"))
        _append_unloaded_files(
            table,
            df.withColumns(
                {name: _enforce_max_length(name) for name in length_limited_cols}
            ),
        )

    map_concurrently(warehouse.spark, restore_table, backup_paths)


def restore_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Restore the six source tables from backup records and return a per-file load report.

    A file with any invalid record is rejected; all others are appended to their tables. The report
    counts each file's `records` and `bad_records`, and gives control totals for the loaded data:
    `rows_loaded`, `null_fields`, `empty_fields` and `int_total`, the sum of its integer fields.
    """
    validated = materialize(validate_records(records).drop("record_id", "raw_text"))
    report = materialize(_build_file_report(validated))
    rejected_files = report.filter(F.col("bad_records") > 0).select(_FILE_KEY)
    accepted = filter_valid_records(validated).join(
        rejected_files, _FILE_KEY, "left_anti"
    )

    def restore_table(name: str) -> None:
        table = warehouse.source_table(name)
        table_records = accepted.filter(F.col("table_name") == name)
        _append_unloaded_files(
            table, table_records.select("file_name", *cast_fields(table.schema))
        )

    map_concurrently(warehouse.spark, restore_table, SOURCE_SCHEMAS)
    return report


def _append_unloaded_files(table: AppendTable, df: DataFrame) -> None:
    schema_with_file_name = StructType(
        [*table.schema, StructField("file_name", StringType())]
    )
    target = replace(table, schema=schema_with_file_name)
    loaded_files = target.read().select("file_name").distinct()
    target.append(join_null_safe(df, loaded_files, ["file_name"], "left_anti"))


def _enforce_max_length(col_name: str) -> Column:
    length_error = F.raise_error(
        f"{col_name} holds more than {MAX_TEXT_LENGTH} characters"
    )
    return F.when(F.length(col_name) > MAX_TEXT_LENGTH, length_error).otherwise(
        F.col(col_name)
    )


def _build_file_report(validated: DataFrame) -> DataFrame:
    bad_record_count = F.count("reason")

    def sum_loaded(value: Column) -> Column:
        return F.when(bad_record_count > 0, 0).otherwise(
            sum_or_zero(F.when(~is_header(), value))
        )

    return validated.groupBy(_FILE_KEY).agg(
        F.count_if(~is_header()).alias("records"),
        bad_record_count.alias("bad_records"),
        sum_loaded(F.lit(1)).alias("rows_loaded"),
        sum_loaded(F.size("fields") - F.size(F.array_compact("fields"))).alias(
            "null_fields"
        ),
        sum_loaded(F.size("fields") - F.size(F.array_remove("fields", ""))).alias(
            "empty_fields"
        ),
        sum_loaded(F.col("int_total")).alias("int_total"),
    )
