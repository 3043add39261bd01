"""Cast DataFrames to the schema of a target table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FloatType,
    FractionalType,
    IntegralType,
    StructType,
)

from tillbook.functions.numbers import is_finite


def conform_to_schema(
    df: DataFrame, schema: StructType, fill_values: Mapping[str, object] | None = None
) -> DataFrame:
    """Select, order and cast columns to match `schema`, then replace nulls with `fill_values`.

    A value that does not fit its target type fails the job, regardless of ANSI mode. It never
    silently overflows, gets truncated to an integer or becomes null.
    """
    fill_values = fill_values or {}
    if unknown_columns := sorted(set(fill_values) - set(schema.names)):
        raise ValueError(
            f"fill values for columns that the target lacks: {unknown_columns}"
        )

    columns = []
    for field in schema:
        value = _checked_cast(
            field.name, df.schema[field.name].dataType, field.dataType
        )
        if field.name in fill_values:
            value = F.coalesce(
                value, F.lit(fill_values[field.name]).cast(field.dataType)
            )
        columns.append(value.alias(field.name))
    return df.select(columns)


def _checked_cast(name: str, source_type: DataType, target_type: DataType) -> Column:
    value = F.col(name)
    if source_type == target_type:
        return value

    converted = value.try_cast(target_type)
    is_invalid = value.isNotNull() & converted.isNull()
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        is_invalid |= converted != value
    if isinstance(source_type, FractionalType) and isinstance(target_type, FloatType):
        is_invalid |= is_finite(value) & ~is_finite(converted)

    error_prefix = F.lit(f"{name} does not fit {target_type.simpleString()}: ")
    return F.when(
        is_invalid, F.raise_error(F.concat(error_prefix, value.cast("string")))
    ).otherwise(converted)
