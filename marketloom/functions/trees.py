"""Algorithms for trees that fit in a single task.

Nodes are zero-indexed, and undirected edge i connects ``src[i]`` and ``dst[i]``.
"""

from collections.abc import Iterator

import numpy as np


def maximum_spanning_tree(similarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of the maximum spanning tree, with ``src < dst``.

    Uses Prim's algorithm, breaking ties by the smaller ``src``, then ``dst``. NumPy orders complex
    numbers by real and then imaginary part, so one number encodes both the edge cost and the
    tie-breaking node pair.
    """
    n_nodes = len(similarity)
    unvisited = np.arange(1, n_nodes)
    best_edges = np.full(len(unvisited), np.inf, dtype=complex)
    current, edges = 0, []
    while len(unvisited):
        pair_ids = np.minimum(unvisited, current) * n_nodes + np.maximum(
            unvisited, current
        )
        best_edges = np.minimum(
            best_edges, 1j * pair_ids - similarity[current, unvisited]
        )
        best_idx = best_edges.argmin()
        current = unvisited[best_idx]
        edges.append(best_edges[best_idx].imag)
        unvisited[best_idx], best_edges[best_idx] = unvisited[-1], best_edges[-1]
        unvisited = unvisited[:-1]
        best_edges = best_edges[:-1]
    return np.divmod(np.array(edges, dtype=np.int64), n_nodes)


def iter_component_merges(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Run union-find over the edges in order, yielding the edge index and both roots per merge.

    A component's root is its smallest node. The smaller root comes first and becomes the root of
    the merged component.
    """
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge_idx, endpoints in enumerate(zip(src.tolist(), dst.tolist())):
        left_root, right_root = sorted(map(find_root, endpoints))
        if left_root != right_root:
            parent[right_root] = left_root
            yield edge_idx, left_root, right_root


def single_linkage_offsets(
    sizes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ordered clusters of the given sizes by single linkage, smaller root first.

    For each node, returns the root of the cluster that its own cluster was appended to, and the
    offset within it. A node whose cluster was never appended to another is its own parent.
    """
    sizes = sizes.astype(np.int64)
    parent = np.arange(len(sizes))
    offset = np.zeros_like(sizes)
    for _, left_root, right_root in iter_component_merges(len(sizes), src, dst):
        parent[right_root], offset[right_root] = left_root, sizes[left_root]
        sizes[left_root] += sizes[right_root]
    return parent, offset


def single_linkage(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's final cluster root and its zero-based position in that cluster."""
    root, position = single_linkage_offsets(np.ones(n_nodes), src, dst)
    for node in range(n_nodes):
        position[node] += position[root[node]]
        root[node] = root[root[node]]
    return root, position


def bfs_edges(src: np.ndarray, dst: np.ndarray, root: int = 0) -> list[tuple[int, int]]:
    """Return the tree's edges as ``(parent, child)``, in breadth-first order from the root."""
    neighbours = [[] for _ in range(len(src) + 1)]
    for u, v in zip(src.tolist(), dst.tolist()):
        neighbours[u].append(v)
        neighbours[v].append(u)
    edges = [(root, child) for child in neighbours[root]]
    for parent, node in edges:
        edges.extend((node, child) for child in neighbours[node] if child != parent)
    return edges


def path_counts(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's total hop distance to all others and its unnormalised betweenness."""
    n_nodes = len(src) + 1
    edges = bfs_edges(src, dst)
    subtree_size = [1] * n_nodes
    betweenness = [0] * n_nodes
    for parent, child in reversed(edges):
        betweenness[parent] += (subtree_size[parent] - 1) * subtree_size[child]
        betweenness[child] += (subtree_size[child] - 1) * (
            n_nodes - subtree_size[child]
        )
        subtree_size[parent] += subtree_size[child]
    total_hops = [sum(subtree_size) - n_nodes] * n_nodes
    for parent, child in edges:
        total_hops[child] = total_hops[parent] + n_nodes - 2 * subtree_size[child]
    return np.array(total_hops), np.array(betweenness)


def diameter(src: np.ndarray, dst: np.ndarray) -> int:
    """Count the edges on the longest path, starting at the node farthest from an arbitrary root."""
    _, farthest = bfs_edges(src, dst)[-1]
    depth = {farthest: 0}
    for parent, child in bfs_edges(src, dst, farthest):
        depth[child] = depth[parent] + 1
    return max(depth.values())
