"""Helpers for building retail tables in tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructType

from tillbook.schemas import (
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    MART_SCHEMA,
    SOURCE_SCHEMAS,
    table_schema,
)
from tillbook.session import create_small_dataframe

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "transaction_feed": FEED_SCHEMA,
    "item_snapshots": StructType(
        [*table_schema(run_date=DateType()), *SOURCE_SCHEMAS["dim_item"]]
    ),
    "summary_load_log": MART_SCHEMA,
    "dq_metrics": HISTORY_SCHEMA,
    "csv_records": table_schema(
        record_id=LongType(),
        file_name=StringType(),
        table_name=StringType(),
        record_no=LongType(),
        raw_text=StringType(),
    ),
}
_DEFAULTS_BY_TYPE = {"string": "x", "int": 1, "bigint": 1, "float": 1.0, "double": 1.0}


def table(spark: SparkSession, name: str, columns: str, rows: list[tuple]) -> DataFrame:
    """Build a table from values for the given columns, filling the rest with valid defaults."""
    schema = SCHEMAS[name]
    defaults = {
        field.name: _DEFAULTS_BY_TYPE.get(field.dataType.simpleString())
        for field in schema
    }
    full_rows = [
        (defaults | dict(zip(columns.split(), row, strict=True))).values()
        for row in rows
    ]
    return create_small_dataframe(spark, full_rows, schema)


def star(spark: SparkSession, facts: list[tuple]) -> dict[str, DataFrame]:
    """Build the summary's star schema: `facts`, items I1/I2 (tea/soap), dates T1/T2 (1/2 May)."""
    return {
        "fct_transactions": table(
            spark,
            "fct_transactions",
            "customer_key item_key time_key total_price",
            facts,
        ),
        "dim_item": table(
            spark, "dim_item", "item_key desc", [("I1", "a. Tea"), ("I2", "Soap")]
        ),
        "dim_time": table(
            spark,
            "dim_time",
            "time_key year month day",
            [("T1", 2023, 5, 1), ("T2", 2023, 5, 2)],
        ),
    }
