"""k-means clustering for DataFrames of any size, including empty ones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.scratch import materialize_and_observe

MAX_ITERATIONS = 10


def with_cluster(
    df: DataFrame,
    output_col: str,
    num_clusters: int,
    weight: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a cluster ID based on each row's `features`. Identical features share a cluster."""
    df, row_count = materialize_and_observe(df, F.count("*"))
    if row_count < 2:
        return df.withColumn(output_col, F.lit(0))
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=num_clusters, maxIter=MAX_ITERATIONS, seed=seed, solver="row")
    if weight:
        k_means.setWeightCol(weight)
    return k_means.setPredictionCol(output_col).fit(df).transform(df)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values, without a Python UDF."""
    # MLlib has a built-in only for dense vectors, but the JSON reader builds either kind.
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(field) for field, value in fields.items()))
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT())).vector
