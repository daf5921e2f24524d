"""Test that join-based tree algorithms match their single-task implementations."""

import random

import pytest

from marketloom.operators import large_trees, networks
from marketloom.operators.panel import WindowRows
from marketloom.settings import ROWS_PER_SORT, TREE_NODES_PER_TASK
from tests.support import (
    assert_same_rows,
    day,
    create_dataframe,
    collect_sorted_rows,
    session_settings,
)

N_SYMBOLS = 30
SCHEMA = (
    "universe string, window_end date, n_symbols int, symbol_a string, symbol_b string,"
    " correlation double"
)


def make_edge_rows(correlations, seed):
    rng = random.Random(seed)
    parent_selectors = {
        "path": lambda node: node - 1,
        "star": lambda _: 0,
        "bush": rng.randrange,
    }
    rows = []
    for topology, select_parent in parent_selectors.items():
        symbols = rng.sample([f"S{i:02d}" for i in range(N_SYMBOLS)], N_SYMBOLS)
        for node in range(1, N_SYMBOLS):
            endpoints = sorted([symbols[node], symbols[select_parent(node)]])
            rows.append(
                (
                    topology,
                    day("2025-01-02"),
                    N_SYMBOLS,
                    *endpoints,
                    rng.choice(correlations),
                )
            )
    return rows


TREE_EDGES = make_edge_rows([0.3, 0.5, 0.6, 0.7, 0.9], seed=1)


@pytest.mark.parametrize(
    "measure", [networks.centrality, networks.clusters, networks.leaf_positions]
)
def test_join_based_node_metrics_match_single_task_results(spark, measure):
    network = WindowRows(
        create_dataframe(spark, TREE_EDGES, SCHEMA), N_SYMBOLS, N_SYMBOLS
    )
    expected = measure(network).toArrow()
    with session_settings(spark, {TREE_NODES_PER_TASK: 7}):
        assert_same_rows(measure(network), expected)


def test_centrality_is_unchanged_when_hub_neighbours_are_range_partitioned(spark):
    star_network = WindowRows(
        create_dataframe(spark, TREE_EDGES, SCHEMA).filter("universe = 'star'"),
        N_SYMBOLS,
        N_SYMBOLS,
    )
    expected = networks.centrality(star_network).toArrow()
    with session_settings(spark, {TREE_NODES_PER_TASK: 7, ROWS_PER_SORT: 4}):
        assert_same_rows(networks.centrality(star_network), expected)


def test_computes_leaf_count_and_diameter(spark):
    tree_stats_df = large_trees.shapes(
        create_dataframe(spark, TREE_EDGES, SCHEMA).filter("universe != 'bush'")
    )
    expected = [("path", 2, N_SYMBOLS - 1), ("star", N_SYMBOLS - 1, 2)]
    assert (
        collect_sorted_rows(tree_stats_df, "universe", "n_leaves", "diameter")
        == expected
    )


def test_spanning_trees_drop_weaker_and_duplicate_edges(spark):
    candidate_edges_df = create_dataframe(
        spark, TREE_EDGES * 2 + make_edge_rows([0.1, 0.2], seed=2), SCHEMA
    )
    assert_same_rows(large_trees.spanning_trees(candidate_edges_df), TREE_EDGES)
