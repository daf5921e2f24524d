"""Numerical routines for hierarchical risk parity and risk budgeting.

The shrunk covariance is represented as ``A A' + ridge I`` and never materialised. Both methods
therefore only need sums over symbols, which Spark can aggregate from blocks when the symbols do
not fit in a single task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marketloom.functions.matrices import shrunk_factors, squared_norms

MAX_SEARCH_STEPS = 300

# Minimum ridge, relative to the mean variance, that keeps the risk budget search well defined.
_MIN_RIDGE = 1e-12
_MIN_VARIANCE = 1e-100


class SearchNotFinishedError(ArithmeticError):
    """The risk budget search hit its iteration limit. A solution may or may not exist."""


def inverse_variance_terms(returns: np.ndarray, shrinkage: np.ndarray) -> np.ndarray:
    """Return ``u``, ``ridge u^2`` and ``u A`` per symbol, where ``u`` is its inverse variance."""
    exposures, ridge = shrunk_factors(returns, shrinkage)
    inv_var = 1 / np.maximum(squared_norms(exposures) + ridge, _MIN_VARIANCE)
    return np.column_stack([inv_var, ridge * inv_var**2, exposures * inv_var[:, None]])


def bisection_weights(terms: np.ndarray) -> np.ndarray:
    """Recursively bisect the ordered rows, weighting each half by its inverse variance.

    Each row holds the :func:`inverse_variance_terms` of one symbol, or their sum over several.
    """
    weights = np.ones(len(terms))
    bounds = np.array([0, len(terms)])
    while len(bounds) <= len(terms):
        lengths = np.diff(bounds)
        midpoints = (bounds[:-1] + lengths // 2)[lengths > 1]
        bounds = np.sort(np.concatenate([bounds, midpoints]))
        sums = np.add.reduceat(terms, bounds[:-1])
        variance = (sums[:, 1] + squared_norms(sums[:, 2:])) / sums[
            :, 0
        ] ** 2 + _MIN_VARIANCE

        right = np.searchsorted(bounds, midpoints)
        total_var = variance[right - 1] + variance[right]
        share = np.ones(len(variance))
        share[right - 1], share[right] = (
            variance[right] / total_var,
            variance[right - 1] / total_var,
        )
        weights *= np.repeat(share, np.diff(bounds))
    return weights


class BudgetBlock:
    """A block of symbols from one window, with their risk budgets.

    Holdings ``y`` satisfy the budgets if ``y (A p + ridge y) = budget`` for every symbol, where
    ``p = A' y`` is the portfolio's scaled return series. For a fixed ``p`` this is one quadratic
    per symbol, so the solver only searches over ``p``, which minimises a convex function and has
    at most one entry per day.
    """

    def __init__(
        self, returns: np.ndarray, shrinkage: np.ndarray, budgets: np.ndarray
    ) -> None:
        self.exposures, ridge = shrunk_factors(returns, shrinkage)
        self.ridge = max(ridge, _MIN_RIDGE * shrinkage[0], _MIN_VARIANCE)
        self.added_ridge = self.ridge - ridge
        self.budgets = budgets

    def holdings(self, point: np.ndarray) -> np.ndarray:
        """Return the positive root of each symbol's quadratic, avoiding numerical cancellation."""
        linear_coef = self.exposures @ point
        stable_sum = np.abs(linear_coef) + np.sqrt(
            linear_coef**2 + 4 * self.ridge * self.budgets
        )
        return np.where(
            linear_coef > 0,
            2 * self.budgets / stable_sum,
            stable_sum / (2 * self.ridge),
        )

    def terms(self, point: np.ndarray) -> np.ndarray:
        """Return this block's partial sums at ``point`` for :meth:`BudgetSearch.advance`."""
        holdings = self.holdings(point)
        sq_norm = holdings @ holdings
        objective = self.budgets @ np.log(holdings) + self.ridge * sq_norm / 2
        hessian = (
            self.exposures.T / (self.ridge + self.budgets / holdings**2)
        ) @ self.exposures
        scalars = [objective, self.added_ridge * sq_norm]
        return np.concatenate([scalars, holdings @ self.exposures, hessian.ravel()])


class BudgetSearch(NamedTuple):
    """The state of a damped Newton search for the series ``p`` of a :class:`BudgetBlock`."""

    point: np.ndarray
    best_point: np.ndarray
    best_value: float = np.inf
    promised: float = 0.0
    done: bool = False
    solved: bool = False

    def advance(self, totals: np.ndarray) -> BudgetSearch:
        """Take a Newton step or backtrack, given the terms at ``point`` summed over the window."""
        if self.done:
            return self
        point = np.asarray(self.point)
        (objective, added_variance), series, hessian = np.split(
            totals, [2, 2 + len(point)]
        )
        value = point @ point / 2 + objective
        if value > self.best_value - self.promised / 100 + 1e-12:
            return self._replace(
                point=(point + self.best_point) / 2, promised=self.promised / 2
            )

        gradient = point - series
        step = np.linalg.solve(
            np.eye(len(point)) + hessian.reshape(len(point), -1), gradient
        )
        expected_decrease = gradient @ step
        converged = bool(expected_decrease < 1e-18)
        # If a zero-risk long-only portfolio exists, the budgets are met only via the added ridge.
        solved = converged and bool(added_variance < 1e-6)
        return BudgetSearch(
            point - step, point, value, expected_decrease, converged, solved
        )


def budget_holdings(
    returns: np.ndarray, shrinkage: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Solve for holdings whose risk contributions match a window's budgets; NaN if infeasible."""
    block = BudgetBlock(returns, shrinkage, budgets)
    if len(returns) < returns.shape[1]:
        # Use a square factor of the same covariance to reduce the size of the linear systems.
        block.exposures = np.linalg.qr(block.exposures.T, mode="r").T
    initial_point = np.zeros(block.exposures.shape[1])
    search = BudgetSearch(initial_point, initial_point)
    for _ in range(MAX_SEARCH_STEPS):
        search = search.advance(block.terms(search.point))
        if search.done:
            return (
                block.holdings(search.point)
                if search.solved
                else np.full(len(budgets), np.nan)
            )
    raise SearchNotFinishedError(f"No convergence within {MAX_SEARCH_STEPS} steps")
