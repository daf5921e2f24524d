"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.scratch import saved


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Adjacency lists are never collected. Each node's minimum neighbour is aggregated and joined
    back, so high-degree nodes are reduced map-side and their skewed joins can be split. Every step
    is materialised.

    Args:
        edges: Undirected edges with non-null ``node`` and ``other`` columns.
    """
    oriented = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = saved(oriented.filter("node > other").distinct())
    while True:
        min_neighbours = _min_neighbours(edges)
        if _is_star_forest(min_neighbours):
            return min_neighbours.selectExpr("node", "least AS root")
        edges = saved(_small_star(saved(_large_star(edges, min_neighbours))))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    aggregates = F.min("other").alias("least"), F.max("other").alias("greatest")
    return saved(edges.groupBy("node").agg(*aggregates))


def _is_star_forest(min_neighbours: DataFrame) -> bool:
    """Return whether every node points to a single smaller node that has no outgoing edge."""
    if not min_neighbours.filter("least < greatest").isEmpty():
        return False
    return min_neighbours.join(
        min_neighbours.selectExpr("node AS least"), "least", "left_semi"
    ).isEmpty()


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(
        min_neighbours.selectExpr("node AS other", "least"), "other", "left"
    )
    return joined.selectExpr("node", "coalesce(least, other) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()
