"""Strict validation of raw CSV backup records, one record per row.

Spark's CSV reader tolerates stray quotes and does not report why a record is malformed. A restore
needs that reason, so records are parsed and validated here with built-in string functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tillbook.functions.numbers import is_finite
from tillbook.functions.text import is_full_match
from tillbook.schemas import MAX_TEXT_LENGTH, SOURCE_SCHEMAS, UNLIMITED_TEXT_COLUMNS
from tillbook.session import create_small_dataframe

# Matches a comma followed by one RFC 4180 field. Possessive quantifiers keep matching linear
# and prevent stack overflows on long fields.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERNS = {
    "int": "[+-]?[0-9]++",
    "float": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}

HEADER_RECORD_NO = 1


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, or return null for unclosed or misplaced quotes.

    An unquoted empty field is null and a quoted one is an empty string. Whitespace is preserved.
    """
    tokens = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    # The pattern skips badly quoted text, so the tokens rebuild the record only if it is well formed.
    well_formed = F.when(~record.contains('"'), F.split(record, ",")).when(
        F.array_join(tokens, ",") == record, tokens
    )
    return F.transform(well_formed, _unquote)


def is_header() -> Column:
    """Check whether a record is the first in its file."""
    return F.col("record_no") == HEADER_RECORD_NO


def validate_records(records: DataFrame) -> DataFrame:
    """Parse each record's `raw_text` into `fields`, and add `int_total` and a rejection `reason`.

    The reason is null for valid records and for headers, which are not validated. Otherwise it
    names the first failed check: 'quoting', 'field_count', 'number' or 'length'. `int_total`, the
    sum of the integer fields, is a control total. Records from unknown tables are dropped.
    """
    reason = (
        F.when(is_header(), None)
        .when(F.isnull("fields"), "quoting")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(
            _any_field("integers", lambda text: is_invalid_number(text, "int")),
            "number",
        )
        .when(
            _any_field("floats", lambda text: is_invalid_number(text, "float")),
            "number",
        )
        .when(
            _any_field("limited", lambda text: F.length(text) > MAX_TEXT_LENGTH),
            "length",
        )
    )
    int_total = F.aggregate(
        "integers",
        F.lit(0).cast("long"),
        lambda acc, position: acc
        + F.zeroifnull(F.get("fields", position).try_cast("int")),
    )
    return (
        records.withColumn("fields", split_fields(F.col("raw_text")))
        .join(F.broadcast(_build_table_layouts(records.sparkSession)), "table_name")
        .select(
            *records.columns,
            "fields",
            int_total.alias("int_total"),
            reason.alias("reason"),
        )
    )


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, excluding headers."""
    return validated.filter(~is_header() & F.isnull("reason"))


def bad_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw text and rejection reason."""
    return validated.filter(F.isnotnull("reason")).drop("fields", "int_total")


def cast_fields(schema: StructType) -> list[Column]:
    """Cast a valid record's `fields` to the columns of `schema` by position."""
    return [
        F.get("fields", position).try_cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]


def has_length_limit(field: StructField) -> bool:
    """Check whether the source limits this column to `MAX_TEXT_LENGTH` characters."""
    return (
        isinstance(field.dataType, StringType)
        and field.name not in UNLIMITED_TEXT_COLUMNS
    )


def is_invalid_number(text: Column, data_type: str) -> Column:
    """Flag non-null values that are not plain decimals fitting `data_type` ('int' or 'float')."""
    # A cast alone is too permissive: it accepts surrounding whitespace, "1f" and "NaN".
    fits_type = is_finite(text.try_cast(data_type).cast("double")).eqNullSafe(True)
    return text.isNotNull() & ~(
        is_full_match(text, _NUMBER_PATTERNS[data_type]) & fits_type
    )


def _unquote(token: Column) -> Column:
    unquoted = F.replace(
        F.substr(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(token.startswith('"'), unquoted).when(token != "", token)


def _build_table_layouts(spark: SparkSession) -> DataFrame:
    """Build a lookup of each source table's column count and the field positions to validate."""
    layouts = [
        (
            name,
            len(schema),
            [i for i, field in enumerate(schema) if field.dataType == IntegerType()],
            [i for i, field in enumerate(schema) if field.dataType == FloatType()],
            [i for i, field in enumerate(schema) if has_length_limit(field)],
        )
        for name, schema in SOURCE_SCHEMAS.items()
    ]
    positions_ddl = "integers array<int>, floats array<int>, limited array<int>"
    return create_small_dataframe(
        spark, layouts, f"table_name string, width int, {positions_ddl}"
    )


def _any_field(positions_column: str, predicate: Callable[[Column], Column]) -> Column:
    return F.exists(
        positions_column, lambda position: predicate(F.get("fields", position))
    )
