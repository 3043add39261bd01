"""Helpers for building test corpora."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import create_small_dataframe

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "size",
        "count",
        "position",
        "document",
        "numbers",
        "score",
        "kept",
        "rank",
    ),
    *(
        "toxic",
        "part",
        "place",
        "digest",
        "group",
        "seed",
        "list",
        "id",
        "report",
        "a.b",
    ),
)


def documents(spark: SparkSession, rows: list[tuple], extra_ddl: str = "") -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, any `extra_ddl` columns and conflicting columns."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, f"doc_id long, text string{extra_ddl}")
    )


def make_numbered_docs(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build documents with sequential IDs starting at 0."""
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns to check that operators handle name collisions and quoting."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random lowercase words."""
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
