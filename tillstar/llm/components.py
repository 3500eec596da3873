"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

A component of n nodes converges in O(log^2 n) iterations at worst. Each iteration uses partial
aggregations and joins that adaptive query execution (AQE) can split, so a high-degree node never
overloads a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.staging import Stage, broadcast_if_small


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return ``high, low`` edges from each non-root node to its component's root (minimum node).

    The input edges have the same schema, with ``high > low``, and are read multiple times.
    """
    while not _is_star_forest(edges):
        edges = stage(_run_star_contraction(edges), "stars")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("least"), F.count("*").alias("links")
    )
    return (
        nodes.filter((F.col("least") < F.col("node")) & (F.col("links") > 1)).count()
        == 0
    )


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star connects each node's larger neighbours to the minimum of its neighbourhood.
    Small-star does the same for the node itself and its smaller neighbours.
    """

    def join_min_neighbour(df: DataFrame, endpoint_col: str) -> DataFrame:
        min_neighbours = df.groupBy("high").agg(F.min("low").alias("least"))
        # AQE only splits a skewed join if both sides come directly from a shuffle, which a
        # derived join key ensures.
        min_neighbours = broadcast_if_small(
            min_neighbours.select(F.bitwise_not("high").alias("key"), "least"), edges
        )
        return df.join(
            min_neighbours, F.bitwise_not(endpoint_col) == F.col("key"), "left"
        )

    large_star = join_min_neighbour(edges, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_min_neighbour(large_star, "high")
        .select(source_node, "least")
        .toDF("high", "low")
        .distinct()
    )
