"""Read and write CSV backup files with a header row and RFC 4180 quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from tillbook.sources.csv_records import is_invalid_number

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless `nullValue` is overridden. This sentinel is a
# pair of Unicode noncharacters, which are reserved for internal use.
_NULL_SENTINEL = "\ufdd0\ufdd1"
# String representations of non-finite floats in backup files.
_NON_FINITE_FLOATS = ("NaN", "Infinity", "-Infinity")


def read_backup(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read a backup file or folder, mapping fields to the schema by position.

    An unquoted empty field is null and a quoted one is an empty string. A record with the wrong
    field count or a malformed number fails the job that reads it. Files are not splittable in
    `multiline` mode: disable it for a single large file, or write the backup as multiple files.
    """
    raw_df = spark.read.csv(
        path,
        StructType([StructField(name, StringType()) for name in schema.names]),
        mode="FAILFAST",
        multiLine=multiline,
        nullValue=_NULL_SENTINEL,
        unescapedQuoteHandling="RAISE_ERROR",
        **_CSV_OPTIONS,
    )
    return raw_df.select([_parse_column(field).alias(field.name) for field in schema])


def write_backup(df: DataFrame, folder: str) -> None:
    """Write a table to a new folder of CSV files that `read_backup` can restore losslessly."""
    df.write.csv(folder, **_CSV_OPTIONS)


def _parse_column(field: StructField) -> Column:
    text = F.col(field.name)
    if field.dataType == StringType():
        return text
    is_non_finite = text.isin(*_NON_FINITE_FLOATS) & F.lit(
        field.dataType == FloatType()
    )
    is_malformed = (
        is_invalid_number(text, field.dataType.simpleString()) & ~is_non_finite
    )
    error_message = F.concat(F.lit(f"{field.name} holds a malformed number: "), text)
    return F.when(is_malformed, F.raise_error(error_message)).otherwise(
        text.try_cast(field.dataType)
    )
