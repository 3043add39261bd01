"""Connected components and PageRank on undirected graphs, given as edges between `a` and `b`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import fits_broadcast, join_null_safe, apply_join_hint
from tillbook.scratch import materialize, materialize_and_observe

EDGES_PER_SLICE = 50_000
_CHECKPOINT_INTERVAL = 5


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until the graph is a
    star forest. Each iteration roughly halves path lengths, the edge count never grows, and no
    node's full adjacency list is ever collected.
    """
    directed_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    directed_edges = materialize(directed_edges)
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Return each `node` with its degree (`neighbours`) and PageRank `score`. Scores sum to 1.

    `edges` must contain each pair once, with a positive `weight`. To avoid skew, a hub's edges are
    salted into slices of bounded size and its score is replicated to each slice.
    """
    edges = materialize(edges)
    directed_edges = edges.select("a", "b", "weight").union(
        edges.select("b", "a", "weight")
    )
    directed_edges = directed_edges.toDF("source", "node", "weight")
    # Edges are symmetric, so a node's incoming edges also give its out-degree and outgoing weight.
    degree_aggs = [F.count("*").alias("neighbours"), F.sum("weight").alias("strength")]
    num_slices = F.ceil(F.col("neighbours") / edges_per_slice)

    nodes, (node_count, hub_count) = materialize_and_observe(
        directed_edges.groupBy("node").agg(*degree_aggs),
        F.struct(F.count("*"), F.count_if(num_slices > 1)),
    )
    if hub_count:
        with_degree = directed_edges.join(
            nodes.withColumnRenamed("node", "source"), "source"
        )
        salt = F.pmod(F.xxhash64("node"), num_slices).alias("slice")
        directed_edges = materialize(with_degree.select(*directed_edges.columns, salt))
    else:
        directed_edges = directed_edges.withColumn("slice", F.lit(0))

    uniform_score = 1 / max(node_count, 1)
    can_broadcast = fits_broadcast(nodes)
    incoming_score = F.sum(F.col("per_weight") * F.col("weight"))
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    scores = nodes.withColumn("score", F.lit(uniform_score))
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            F.col("node").alias("source"),
            F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice"),
            (F.col("score") / F.col("strength")).alias("per_weight"),
        )
        contributions = (
            F.broadcast(contributions)
            if can_broadcast
            else apply_join_hint(contributions, nodes)
        )
        edge_contributions = directed_edges.join(contributions, ["source", "slice"])
        scores = edge_contributions.groupBy("node").agg(*degree_aggs, new_score)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.drop("strength")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1. Requires one shuffle."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").count() == 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_null_safe(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to the node's minimum neighbour."""
    needs_relink = F.col("root") != F.col("lowest")
    return (
        join_null_safe(edges, _find_min_neighbours(edges), ["node"])
        .select(
            F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("lowest").alias("root"),
        )
        .distinct()
    )
