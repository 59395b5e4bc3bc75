"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Uses only min aggregations and joins, so no task has to collect a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from dewline.llm.frames import step


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same orderable type. Root nodes have no output row.
    """
    endpoints = edges.toDF("one", "other")
    directed_edges = endpoints.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    while True:
        graph = step(
            directed_edges.filter(col("node") != col("root")).distinct(), "links"
        )
        non_star_nodes = step(_find_non_star_nodes(graph), "tangles")
        if non_star_nodes.isEmpty():
            return graph
        directed_edges = _small_stars(
            step(_large_stars(graph, non_star_nodes), "large-stars")
        )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that violate the star structure, with their minimum neighbour as ``lowest``."""
    roots = edges.select(col("root").alias("node"))
    endpoints = edges.unionByName(roots, allowMissingColumns=True)
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("degree")
    )
    return nodes.filter(col("lowest").isNotNull() & (col("degree") > 1)).drop("degree")


def _large_stars(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = edges.join(
        non_star_nodes.withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = step(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest"
    )
    neighbour_edges = edges.join(min_neighbours, "node").select("root", "lowest")
    return min_neighbours.union(neighbour_edges).toDF("node", "root")
