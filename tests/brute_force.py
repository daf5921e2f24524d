"""Brute-force reference implementations of networks and portfolios, on in-memory dense matrices."""

import math
from copy import copy
from functools import cached_property
from itertools import combinations

import numpy as np
import pandas as pd

DAYS = 252
STEP = 21


class DenseWindow:
    """Reference results for one universe and window. Nodes are indices into the sorted symbols."""

    def __init__(self, returns):
        self.symbols = sorted(returns.columns)
        self.x = (returns - returns.mean()).fillna(0)[self.symbols].to_numpy().T
        self.n = len(self.symbols)
        self.covariance = np.array(
            [[math.fsum(a * b) / DAYS for b in self.x] for a in self.x]
        )
        variance = self.covariance.diagonal()
        self.correlation = self.covariance / np.sqrt(np.outer(variance, variance))

    @cached_property
    def shrunk(self):
        target = np.eye(self.n) * self.covariance.trace() / self.n
        dispersion = np.sum((self.covariance - target) ** 2)
        noise = (
            sum(np.sum((np.outer(x, x) - self.covariance) ** 2) for x in self.x.T)
            / DAYS**2
        )
        intensity = min(noise, dispersion) / dispersion
        return (1 - intensity) * self.covariance + intensity * target

    @cached_property
    def market(self):
        eigenvalues, eigenvectors = np.linalg.eigh(self.correlation)
        return eigenvalues[-1], eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())

    @cached_property
    def detoned(self):
        eigenvalue, loadings = self.market
        residual = self.correlation - eigenvalue * np.outer(loadings, loadings)
        return residual / np.sqrt(np.outer(residual.diagonal(), residual.diagonal()))

    def without_market(self):
        """Return a copy of this window whose trees use the detoned correlation matrix."""
        window = copy(self)
        for cached_attr in ("edges", "hops", "ranking", "leaves", "hrp", "portfolios"):
            vars(window).pop(cached_attr, None)
        window.correlation = self.detoned
        return window

    def link(self, correlation):
        """Run single-linkage clustering on all pairs; return edge distances and the leaf order."""
        distance = np.sqrt(2 * (1 - correlation.round(13).clip(max=1)))
        clusters = {node: [node] for node in range(self.n)}
        edges = {}
        for a, b in sorted(
            combinations(range(self.n), 2), key=lambda pair: (distance[pair], pair)
        ):
            if clusters[a] is not clusters[b]:
                edges[a, b] = distance[a, b]
                merged = sum(sorted([clusters[a], clusters[b]], key=min), [])
                clusters.update(dict.fromkeys(merged, merged))
        return edges, clusters[0]

    @cached_property
    def edges(self):
        return self.link(self.correlation)[0]

    @cached_property
    def hops(self):
        return shortest_paths(self.n, self.edges)

    def degree(self, node):
        return int(np.sum(self.hops[node] == 1))

    def closeness(self, node):
        return (self.n - 1) / self.hops[node].sum()

    def betweenness(self, node):
        on_path = np.add.outer(self.hops[node], self.hops[node]) == self.hops
        return int(np.triu(on_path, 1).sum()) - (self.n - 1)

    @cached_property
    def ranking(self):
        return sorted(
            range(self.n), key=lambda i: (-self.closeness(i), -self.degree(i), i)
        )

    @cached_property
    def leaves(self):
        return self.link(self.correlation)[1]

    @cached_property
    def hrp(self):
        def cluster_variance(nodes):
            cluster_cov = self.shrunk[np.ix_(nodes, nodes)]
            weights = 1 / cluster_cov.diagonal() / np.sum(1 / cluster_cov.diagonal())
            return weights @ cluster_cov @ weights

        def bisect(nodes, weight):
            if len(nodes) == 1:
                return np.eye(self.n)[nodes[0]] * weight
            left = nodes[: len(nodes) // 2]
            right = nodes[len(nodes) // 2 :]
            left_share = cluster_variance(right) / (
                cluster_variance(left) + cluster_variance(right)
            )
            return bisect(left, weight * left_share) + bisect(
                right, weight * (1 - left_share)
            )

        return bisect(self.leaves, 1.0)

    @cached_property
    def portfolios(self):
        size = min(25, self.n // 2)
        holdings = {"central": self.ranking[:size], "peripheral": self.ranking[-size:]}
        equal_weighted = {
            name: np.isin(range(self.n), nodes) / size
            for name, nodes in holdings.items()
        }
        return {**equal_weighted, "hrp": self.hrp}

    def budget_weights(self, budgets):
        """Solve risk budgeting by cyclical coordinate descent (Griveau-Billion, Richard and Roncalli, 2013)."""
        weights = np.ones(self.n)
        variances = self.shrunk.diagonal()
        while not np.allclose(
            weights * (self.shrunk @ weights), budgets, rtol=1e-11, atol=0
        ):
            for i in range(self.n):
                cross_term = self.shrunk[i] @ weights - variances[i] * weights[i]
                weights[i] = (
                    2
                    * budgets[i]
                    / (
                        cross_term
                        + math.sqrt(cross_term**2 + 4 * variances[i] * budgets[i])
                    )
                )
        return weights / weights.sum()


def shortest_paths(n_nodes, edges):
    hops = np.where(np.eye(n_nodes), 0, np.inf)
    for a, b in edges:
        hops[a, b] = hops[b, a] = 1
    for via in range(n_nodes):
        hops = np.minimum(hops, np.add.outer(hops[via], hops[via]))
    return hops


def apply_weight_cap(weights, cap):
    """Normalise and cap the weights, redistributing the excess until none exceeds the cap."""
    weights = weights / weights.sum()
    while weights.max() > cap:
        uncapped = weights < cap
        weights = np.where(
            uncapped,
            weights * (1 - cap * np.sum(~uncapped)) / weights[uncapped].sum(),
            cap,
        )
    return weights
