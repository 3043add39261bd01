"""Column profiling for choosing quality rules and detecting catch-all keys."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillbook.operators.joins import union_all
from tillbook.session import shuffle_partitions, create_small_dataframe


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` per `table_name`, with 0 for an empty table."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null, empty and distinct counts for each column of each table.

    Also reports `max_length` for string columns, and the min and max of numeric columns excluding
    NaN. Each column is scanned once to compute its value counts, from which all statistics are
    derived.
    """
    text = F.col("text")
    number = F.col("number")
    frequency = F.col("count")
    is_null = text.isNull() & number.isNull()
    non_nan_number = F.when(~F.isnan(number), number)
    count_exprs = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(F.when(is_null, frequency)),
        "empty_count": F.sum(F.when(text == "", frequency)),
        "distinct_count": F.count_if(~is_null),
    }
    keys = ["table_name", "column_name"]
    stats = (
        union_all(
            value_counts.withColumn("table_name", F.lit(name))
            for name, df in tables.items()
            for value_counts in _value_counts(df)
        )
        .groupBy(keys)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(F.length(text)).alias("max_length"),
            F.min(non_nan_number).alias("min_number"),
            F.max(non_nan_number).alias("max_number"),
        )
    )
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    all_columns = create_small_dataframe(
        stats.sparkSession, columns, stats.select(keys).schema
    )
    return all_columns.join(stats, keys, "left").fillna(0, list(count_exprs))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the non-null values of string columns that occur in at least `min_share` of all rows.

    The first pass keeps a fixed number of counters per column (Karp, Shenker and Papadimitriou),
    which allows false positives but no false negatives. The second pass counts only those
    candidates. Neither pass shuffles the table, and memory use is independent of cardinality.
    """
    # One task merges the counters from all partitions, so cap the partition count.
    coalesced = df.coalesce(shuffle_partitions(df.sparkSession))
    candidates = coalesced.freqItems(list(columns), min_share / 2).first()
    # Replace non-candidates with null so each column's counts still sum to the total row count.
    masked = df.select(
        [
            F.when(F.col(name).isin(values), F.col(name)).alias(name)
            for name, values in zip(columns, candidates, strict=True)
        ]
    )
    counts = (
        masked.unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
    )
    count = F.col("estimated_rows")
    share = count / F.sum(count).over(Window.partitionBy("column_name"))
    return (
        counts.withColumn("share", share)
        .filter(F.isnotnull("key_value") & (F.col("share") >= min_share))
        .drop("share")
    )


def _value_counts(df: DataFrame) -> Iterator[DataFrame]:
    """Yield value counts per `column_name`, separately for `text` and `number` columns."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    text_cols = [name for name in df.columns if name not in numeric_cols]
    for kind, data_type, names in (
        ("text", "string", text_cols),
        ("number", "double", numeric_cols),
    ):
        if names:
            values = [F.col(name).cast(data_type).alias(name) for name in names]
            unpivoted = df.unpivot([], values, "column_name", kind)
            counts = unpivoted.groupBy("column_name", kind).count()
            yield counts.withColumn("number" if kind == "text" else "text", F.lit(None))
