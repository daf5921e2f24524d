"""Join-based versions of the tree metrics in ``networks``, for windows too wide for one task.

``edges`` has ``WINDOW_KEY``, ``symbol_a``, ``symbol_b`` and ``correlation``. Every loop here runs
O(log n) iterations for a tree of n nodes, regardless of its shape.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from marketloom.functions import trees
from marketloom.operators.blocks import Columns, map_groups
from marketloom.operators.groups import Groups
from marketloom.operators.panel import WINDOW_KEY
from marketloom.scratch import saved
from marketloom.settings import get_tree_nodes_per_task


def spanning_trees(edges: DataFrame) -> DataFrame:
    """Build maximum spanning trees by repeatedly merging nearest components (Boruvka)."""
    link_cols = ["symbol_a", "symbol_b", "correlation", "part_a", "part_b"]
    links = edges.withColumns({"part_a": col("symbol_a"), "part_b": col("symbol_b")})
    tree_edges = [edges.limit(0)]
    while not links.isEmpty():
        # When two components select each other, the one with the smaller label stays the root.
        best_edges = saved(
            links.withColumn("node", explode(array("part_a", "part_b")))
            .groupBy(*WINDOW_KEY, "node")
            .agg(F.min(struct(-col("correlation"), *link_cols)).alias("best"))
            .groupBy(*WINDOW_KEY, *(f"best.{name}" for name in link_cols))
            .agg(F.max("node").alias("node"), (count("*") == 2).alias("mutual"))
            .withColumn("target", coalesce(nullif("part_a", "node"), "part_b"))
        )
        tree_edges.append(best_edges.select(*edges.columns))
        roots = best_edges.filter("mutual").select(
            *WINDOW_KEY, col("target").alias("node")
        )
        pointers = best_edges.select(*WINDOW_KEY, "node", "target")
        components = _resolve_roots(
            pointers.unionByName(roots, allowMissingColumns=True), lit(0)
        )
        for end in ("part_a", "part_b"):
            relabelled = components.select(*WINDOW_KEY, col("node").alias(end), "root")
            links = (
                links.join(relabelled, [*WINDOW_KEY, end])
                .drop(end)
                .withColumnRenamed("root", end)
            )
        links = saved(links.filter("part_a != part_b"))
    return reduce(DataFrame.unionByName, tree_edges)


def centrality(edges: DataFrame) -> DataFrame:
    """Compute each symbol's degree, closeness and betweenness centrality."""
    n = col("n_symbols").cast("long")
    subtree_size = col("below")
    nodes = _resolve_roots(_root_trees(edges), length=n - 2 * subtree_size)
    children = nodes.dropna(subset="target")
    root_hops = children.groupBy(*WINDOW_KEY).agg(
        F.sum(subtree_size).alias("root_hops")
    )
    child_stats = children.groupBy(*WINDOW_KEY, col("target").alias("node")).agg(
        count("*").alias("n_children"),
        F.sum(subtree_size * subtree_size).alias("squares"),
    )
    paths_through = (
        (n - 1) * (n - 1)
        - zeroifnull("squares")
        - (n - subtree_size) * (n - subtree_size)
    )
    degree = zeroifnull("n_children").cast("int") + col("target").isNotNull().cast(
        "int"
    )
    return (
        nodes.join(child_stats, [*WINDOW_KEY, "node"], "left")
        .join(root_hops, list(WINDOW_KEY))
        .select(
            *WINDOW_KEY,
            col("node").alias("symbol"),
            degree.alias("degree"),
            ((n - 1) / (col("root_hops") + col("length"))).alias("closeness"),
            shiftright(paths_through, 1).alias("betweenness"),
        )
    )


def shapes(edges: DataFrame) -> DataFrame:
    """Compute each tree's leaf count and diameter."""
    depths = _resolve_roots(_root_trees(edges), lit(1))
    farthest = depths.groupBy(*WINDOW_KEY).agg(
        F.max(struct("length", "node"))["node"].alias("root")
    )
    # Re-root at this endpoint of a longest path. The leaves are the childless nodes plus the root.
    return (
        _resolve_roots(_root_trees(edges, farthest), lit(1))
        .groupBy(*WINDOW_KEY)
        .agg(
            (count_if(col("below") == 1) + 1).cast("int").alias("n_leaves"),
            F.max("length").cast("int").alias("diameter"),
        )
    )


def clusters(edges: DataFrame, threshold: float) -> DataFrame:
    """Find the connected components after removing edges with correlation below the threshold."""
    components = _label_components(
        _root_trees(edges), col("correlation") >= threshold, WINDOW_KEY
    )
    return components.withColumnRenamed("node", "symbol")


def leaf_positions(edges: DataFrame) -> DataFrame:
    """Compute each symbol's position in the leaf order of the single-linkage dendrogram.

    Edges are sorted by descending correlation and split into task-sized batches. A batch depends
    only on the leaf lists produced by earlier batches. These are connected components of the tree,
    so all batches run in parallel. A symbol's position is the sum of the offsets at which its lists
    were appended.
    """
    batch_size = get_tree_nodes_per_task(edges.sparkSession)
    endpoints = least("node", "target"), greatest("node", "target")
    ranked = Groups(WINDOW_KEY, split=True).ranked(
        _root_trees(edges), desc("correlation"), *endpoints
    )
    batch_id = floor((col("first_rank") - 1) / batch_size).alias("own_batch")
    nodes = saved(ranked.select(*WINDOW_KEY, "node", "target", "correlation", batch_id))

    batch_key = [*WINDOW_KEY, "batch"]
    batches = explode(sequence(lit(0), floor((col("n_symbols") - 2) / batch_size)))
    in_earlier_batch = col("own_batch") < col("batch")
    components = _label_components(
        nodes.withColumn("batch", batches), in_earlier_batch, batch_key
    )
    links = nodes.dropna(subset="target").withColumnRenamed("own_batch", "batch")
    for end in ("node", "target"):
        end_components = components.toDF(*batch_key, end, f"{end}_head", f"{end}_size")
        links = links.join(end_components, [*batch_key, end])
    links = links.withColumns(dict(zip("ab", endpoints)))

    offsets = map_groups(
        links, batch_key, _concatenate_lists, "node string, target string, offset int"
    )
    roots = nodes.filter(col("target").isNull()).select(*WINDOW_KEY, "node")
    resolved = _resolve_roots(
        offsets.unionByName(roots, allowMissingColumns=True), col("offset")
    )
    position = (col("length") + 1).cast("int").alias("position")
    return resolved.select(*WINDOW_KEY, col("node").alias("symbol"), position)


def _concatenate_lists(links: pa.Table) -> Columns:
    links = links.sort_by(
        [("correlation", "descending"), ("a", "ascending"), ("b", "ascending")]
    )
    heads, sizes = (
        np.concatenate(
            [links[f"{end}_{name}"].to_numpy() for end in ("node", "target")]
        )
        for name in ("head", "size")
    )
    heads, first_indices, head_ids = np.unique(
        heads, return_index=True, return_inverse=True
    )
    target, offset = trees.single_linkage_offsets(
        sizes[first_indices], *np.split(head_ids, 2)
    )
    is_appended = offset > 0
    return heads[is_appended], heads[target[is_appended]], offset[is_appended]


def _resolve_roots(
    pointers: DataFrame, length: Column, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Follow ``target`` pointers to add each node's ``root`` and the path ``length`` to it.

    A root has a null target. Pointer jumping doubles the distance covered in each iteration.
    """
    is_root = col("target").isNull()
    initial_cols = {
        "root": coalesce("target", "node"),
        "length": when(is_root, 0).otherwise(length).cast("long"),
        "done": is_root,
    }
    jump_cols = {
        "root": col("ahead.root"),
        "length": col("length") + col("ahead.length"),
        "done": col("ahead.done"),
    }
    state = saved(pointers.withColumns(initial_cols))
    while not (pending := state.filter("NOT done")).isEmpty():
        ancestors = state.select(
            *keys, col("node").alias("root"), struct(*initial_cols).alias("ahead")
        )
        updated = (
            pending.join(ancestors, [*keys, "root"])
            .withColumns(jump_cols)
            .drop("ahead")
        )
        state = saved(state.filter("done").unionByName(updated))
    return state.drop("done")


def _root_trees(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Root each tree at its ``root``, which defaults to the smallest symbol.

    Returns each ``node`` with its parent as ``target``, their ``correlation``, and its subtree size
    (including itself) as ``below``. An Euler tour traverses every edge once downwards and once
    upwards, and visits exactly that edge's subtree in between.
    """
    if roots is None:
        roots = edges.groupBy(*WINDOW_KEY).agg(F.min("symbol_a").alias("root"))

    def make_arc(tail: Column, head: Column) -> Column:
        return struct(tail.alias("tail"), head.alias("head"))

    a, b, head = map(col, ("symbol_a", "symbol_b", "head"))
    directed = edges.withColumn("node", explode(array(make_arc(a, b), make_arc(b, a))))
    arcs = saved(directed.join(roots, list(WINDOW_KEY)).select("*", "node.*"))
    # A hub may be adjacent to most of the tree, so rank its neighbours with Groups to handle skew.
    by_head = Groups.measure(arcs, [*WINDOW_KEY, "head"])
    ranked = saved(
        by_head.with_totals(by_head.ranked(arcs, "tail"), first_tail=F.min("tail"))
    )
    successors = ranked.selectExpr(
        *by_head.keys, "first_rank - 1 AS first_rank", "tail AS next_tail"
    )
    next_head = coalesce("next_tail", when(head != col("root"), col("first_tail")))
    tour = ranked.join(successors, [*by_head.keys, "first_rank"], "left").select(
        *directed.columns,
        when(next_head.isNotNull(), make_arc(head, next_head)).alias("target"),
    )
    downward_arc = max_by("node", "length")
    children = (
        _resolve_roots(tour, lit(1))
        .groupBy(*WINDOW_KEY, "symbol_a", "symbol_b", "correlation")
        .agg(
            downward_arc["head"].alias("node"),
            downward_arc["tail"].alias("target"),
            shiftright(F.max("length") - F.min("length") + 1, 1).alias("below"),
        )
        .drop("symbol_a", "symbol_b")
    )
    root_nodes = roots.select(
        *WINDOW_KEY, col("root").alias("node"), col("n_symbols").alias("below")
    )
    return children.unionByName(root_nodes, allowMissingColumns=True)


def _label_components(
    nodes: DataFrame, edge_filter: Column, keys: Sequence[str]
) -> DataFrame:
    """Return each node's ``cluster`` and its size, using parent edges matching ``edge_filter``."""
    resolved = _resolve_roots(
        nodes.withColumn("target", when(edge_filter, col("target"))), lit(0), keys
    )
    components = resolved.groupBy(*keys, "root").agg(
        F.min("node").alias("cluster"), count("*").cast("int").alias("cluster_size")
    )
    return resolved.join(components, [*keys, "root"]).select(
        *keys, "node", "cluster", "cluster_size"
    )
