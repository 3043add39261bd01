"""Register stored Parquet tables in the session catalog so they can be queried with SQL."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class CatalogTable:
    """An external table in a namespace. Dropping either one leaves the data in place."""

    namespace: str
    table: str

    def __str__(self) -> str:
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(self.table)}"

    def point_at(self, spark: SparkSession, schema: StructType, location: str) -> None:
        """Set the table location, creating the namespace and table (with `schema`) if needed."""
        sql_args = {"folder": location}
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self} ({schema.toDDL()}) USING parquet LOCATION :folder",
            sql_args,
        )
        spark.sql(f"ALTER TABLE {self} SET LOCATION :folder", sql_args)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
