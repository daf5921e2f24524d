"""Correlation networks: each window's minimum spanning tree (Mantegna, 1999) and its topology.

A ``network`` is a :class:`WindowRows` of edges with ``symbol_a``, ``symbol_b`` and ``correlation``.
Trees of up to ``settings.get_tree_nodes_per_task`` symbols are processed in a single task. Larger
trees use the join-based implementations in ``large_trees``.
"""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count_if, lag, lit, sqrt, when

from marketloom.functions import matrices, trees
from marketloom.operators import large_trees
from marketloom.operators.blocks import Columns, Tile, map_groups, map_tiles
from marketloom.operators.panel import WINDOW_KEY, ReturnPanel, WindowRows
from marketloom.operators.risk import MARKET
from marketloom.operators.windows import WindowSchedule
from marketloom.scratch import checkpoint
from marketloom.settings import get_tree_nodes_per_task, vectors_per_task

_EDGE_SCHEMA = "symbol_a string, symbol_b string, correlation double"


class _Graph:
    """One window's edges, sorted by descending correlation, with nodes indexed in symbol order."""

    def __init__(self, edges: pa.Table) -> None:
        self.edges = edges.sort_by(
            [
                ("correlation", "descending"),
                ("symbol_a", "ascending"),
                ("symbol_b", "ascending"),
            ]
        )
        endpoints = self.edges["symbol_a"], self.edges["symbol_b"]
        self.symbols = (
            pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks).unique().sort()
        )
        self.size = len(self.symbols)
        self.a, self.b = (
            pc.index_in(endpoint, self.symbols).to_numpy() for endpoint in endpoints
        )

    def degrees(self) -> np.ndarray:
        return np.bincount(np.concatenate([self.a, self.b]))


def edge_distance() -> Column:
    """Convert an edge's ``correlation`` to a distance."""
    return sqrt(2 * (1 - col("correlation")))


def build_spanning_trees(panel: ReturnPanel, detone: bool = False) -> WindowRows:
    """Build the spanning tree of each window, optionally after removing the market mode.

    An edge that is not in its tile's tree cannot be in the window's tree. Wide windows therefore
    merge the per-tile trees, and the remaining pairs are never shuffled.
    """
    tile_size = vectors_per_task(panel.rows.sparkSession)

    def build_tile_tree(tile: Tile, factor: np.ndarray | None = None) -> Columns:
        unit_vectors = matrices.normalise_rows(tile.returns)
        if factor is not None:
            unit_vectors = matrices.detoned(unit_vectors, factor)
        correlations = matrices.ranking_correlations(unit_vectors, unit_vectors)
        a, b = trees.maximum_spanning_tree(correlations)
        return tile.symbols.take(a), tile.symbols.take(b), correlations[a, b]

    def compute_tile_edges(subpanel: ReturnPanel) -> DataFrame:
        return map_tiles(
            subpanel,
            tile_size,
            build_tile_tree,
            _EDGE_SCHEMA,
            MARKET if detone else None,
        )

    def remove_cycles(graph: _Graph) -> Columns:
        tree_edges = graph.edges.take(
            [
                edge
                for edge, _, _ in trees.iter_component_merges(
                    graph.size, graph.a, graph.b
                )
            ]
        )
        return tree_edges["symbol_a"], tree_edges["symbol_b"], tree_edges["correlation"]

    def merge_tile_trees(wide: ReturnPanel) -> DataFrame:
        candidates = WindowRows(compute_tile_edges(wide), wide.narrowest, wide.widest)
        return _map_graphs(
            candidates, remove_cycles, _EDGE_SCHEMA, large_trees.spanning_trees
        )

    return WindowRows(
        panel.by_size(tile_size, compute_tile_edges, merge_tile_trees),
        panel.narrowest,
        panel.widest,
    )


def centrality(network: WindowRows) -> DataFrame:
    """Compute each symbol's degree, closeness and betweenness using unweighted paths."""

    def kernel(graph: _Graph) -> Columns:
        total_hops, betweenness = trees.path_counts(graph.a, graph.b)
        return (
            graph.symbols,
            graph.degrees(),
            (graph.size - 1) / total_hops,
            betweenness,
        )

    schema = "symbol string, degree int, closeness double, betweenness bigint"
    return _map_graphs(network, kernel, schema, large_trees.centrality)


def clusters(network: WindowRows, threshold: float = 0.6) -> DataFrame:
    """Find connected components at correlation >= ``threshold``, labelled by smallest symbol."""

    def kernel(graph: _Graph) -> Columns:
        meets_threshold = graph.edges["correlation"].to_numpy() >= threshold
        labels, _ = trees.single_linkage(
            graph.size, graph.a[meets_threshold], graph.b[meets_threshold]
        )
        return graph.symbols, graph.symbols.take(labels), np.bincount(labels)[labels]

    schema = "symbol string, cluster string, cluster_size int"
    return _map_graphs(
        network, kernel, schema, lambda edges: large_trees.clusters(edges, threshold)
    )


def leaf_positions(network: WindowRows) -> DataFrame:
    """Return each symbol's 1-based leaf ``position`` in the single-linkage dendrogram."""

    def kernel(graph: _Graph) -> Columns:
        _, position = trees.single_linkage(graph.size, graph.a, graph.b)
        return graph.symbols, position + 1

    return _map_graphs(
        network, kernel, "symbol string, position int", large_trees.leaf_positions
    )


def compute_stability(network: WindowRows, schedule: WindowSchedule) -> DataFrame:
    """Compute each tree's size, shape and edge survival from the immediately preceding window."""

    def compute_shape(graph: _Graph) -> Columns:
        return [np.sum(graph.degrees() == 1)], [trees.diameter(graph.a, graph.b)]

    def in_previous_window(*keys: str) -> Column:
        return (
            lag("index").over(Window.partitionBy(*keys).orderBy("index"))
            == col("index") - 1
        )

    network = replace(network, rows=checkpoint(network.rows))
    shapes = _map_graphs(
        network, compute_shape, "n_leaves int, diameter int", large_trees.shapes
    )
    edge_stats = (
        network.rows.withColumn("index", schedule.index())
        .withColumn("survives", in_previous_window("symbol_a", "symbol_b", "universe"))
        .groupBy(*WINDOW_KEY, "index")
        .agg(
            avg(edge_distance()).alias("mean_distance"),
            count_if("survives").alias("survivors"),
        )
        .withColumn(
            "n_surviving",
            when(in_previous_window("universe"), col("survivors").cast("int")),
        )
    )
    n_edges = col("n_symbols") - 1
    return edge_stats.join(shapes, list(WINDOW_KEY)).select(
        *WINDOW_KEY,
        n_edges.alias("n_edges"),
        "mean_distance",
        "n_leaves",
        "diameter",
        "n_surviving",
        (col("n_surviving") / n_edges).alias("survival_rate"),
    )


def flag_shared_edges(
    network: WindowRows, other: WindowRows, flag_column: str
) -> DataFrame:
    """Return the edges of ``network`` with a boolean column marking those also in ``other``."""
    join_keys = [*WINDOW_KEY, "symbol_a", "symbol_b"]
    other_edges = other.rows.select(*join_keys, lit(True).alias(flag_column))
    return network.rows.join(other_edges, join_keys, "left").fillna(
        {flag_column: False}
    )


def _map_graphs(
    network: WindowRows,
    kernel: Callable[[_Graph], Columns],
    schema: str,
    large_graph_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    max_nodes = get_tree_nodes_per_task(network.rows.sparkSession)
    if network.widest > max_nodes:
        network = replace(network, rows=checkpoint(network.rows))
    return network.by_size(
        max_nodes,
        lambda small: map_groups(
            small.rows, WINDOW_KEY, lambda edges: kernel(_Graph(edges)), schema
        ),
        lambda large: large_graph_fn(large.rows),
    )
