"""The routines that run inside tasks, on solved cases and on generated ones."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.functions import matrices, trees, weights
from tests.brute_force import shortest_paths

RETURNS = 0.01 * np.array(
    [
        [1, -2, 3, 0, -1, 2, -3, 0],
        [2, -3, 4, 1, -2, 3, -4, -1],
        [0, 1, -1, 2, -2, 1, 0, -1],
    ]
)
UPPER_TRIANGLE_INDICES = np.triu_indices(3, 1)

rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)
hypothesis_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def test_shrinkage_of_a_solved_case():
    shrinkage = matrices.ledoit_wolf(RETURNS, 3)
    assert shrinkage == pytest.approx([12.5e-4 / 3, 0.194692], rel=1e-5)
    exposures, ridge = matrices.shrunk_factors(RETURNS, shrinkage)
    shrunk = 1e4 * (exposures @ exposures.T + ridge * np.eye(3))
    assert shrunk.diagonal() == pytest.approx([3.629795, 6.851027, 2.019178], abs=1e-6)
    assert shrunk[UPPER_TRIANGLE_INDICES] == pytest.approx(
        [4.026540, -0.100664, 0.301991], abs=1e-6
    )


def test_detoning_of_a_solved_case():
    unit = matrices.normalise_rows(RETURNS)
    factor = matrices.market_factor(matrices.market_rows(RETURNS))
    residuals = matrices.detoned(unit, factor)
    assert factor @ factor == pytest.approx(1.977589, abs=1e-6)
    expected = [-0.935521, -0.843753, 0.599736]
    assert (residuals @ residuals.T)[UPPER_TRIANGLE_INDICES] == pytest.approx(
        expected, abs=1e-6
    )


def test_nothing_is_left_of_symbols_that_are_the_market():
    unit = matrices.normalise_rows(np.outer([1, 2, -3], RETURNS[0]))
    assert not matrices.detoned(
        unit, matrices.market_factor(matrices.market_rows(unit))
    ).any()


@hypothesis_settings
@given(
    rng_strategy,
    st.integers(3, 60),
    st.integers(4, 40),
    st.floats(0, 3),
    st.floats(-6, 0),
)
def test_risk_shares_equal_the_budgets(rng, n_symbols, n_days, spread, log_intensity):
    factors = rng.normal(size=(n_symbols, 2)) @ rng.normal(size=(2, n_days))
    scale = np.exp(rng.normal(-4, spread / 2, size=(n_symbols, 1)))
    returns = matrices.centre_returns(
        scale * (2 * factors + rng.normal(size=factors.shape))
    )
    shrinkage = np.array([np.mean(returns**2), 10**log_intensity])
    budgets = np.exp(rng.normal(0, spread, n_symbols))
    budgets /= budgets.sum()

    held = weights.budget_holdings(returns, shrinkage, budgets)
    exposures, ridge = matrices.shrunk_factors(returns, shrinkage)
    assert held.min() > 0
    shares = held * (exposures @ (held @ exposures) + ridge * held)
    assert shares == pytest.approx(budgets, rel=1e-6)


def test_budgets_cannot_be_met_if_a_long_portfolio_is_free_of_risk():
    seesaw = np.array([0.01, -0.01] * 4)
    budgets = np.array([0.5, 0.25, 0.25])
    hedged = np.outer([1, -1, 2], seesaw)
    aligned = np.outer([1, 1, 2], seesaw)
    assert np.isnan(
        weights.budget_holdings(hedged, matrices.ledoit_wolf(hedged, 3), budgets)
    ).all()
    held = weights.budget_holdings(aligned, matrices.ledoit_wolf(aligned, 3), budgets)
    assert held / held.sum() == pytest.approx([4 / 7, 2 / 7, 1 / 7])


def test_bisection_of_uncorrelated_symbols_is_inverse_variance():
    variances = np.arange(1.0, 8.0)
    terms = weights.inverse_variance_terms(
        np.diag(np.sqrt(variances)), np.array([1.0, 0.0])
    )
    assert weights.bisection_weights(terms) == pytest.approx(
        1 / variances / np.sum(1 / variances)
    )


@hypothesis_settings
@given(rng_strategy, st.integers(2, 12))
def test_trees_on_graphs_full_of_ties(rng, size):
    similarity = np.triu(rng.integers(-1, 2, (size, size)), 1).astype(float)
    similarity += similarity.T
    expected = []
    for pair in sorted(
        combinations(range(size), 2), key=lambda pair: (-similarity[pair], pair)
    ):
        if np.isinf(shortest_paths(size, expected)[pair]):
            expected.append(pair)

    a, b = trees.maximum_spanning_tree(similarity)
    assert sorted(zip(a, b)) == sorted(expected)
    hops = shortest_paths(size, expected)
    through = [
        np.triu(np.add.outer(row, row) == hops, 1).sum() - (size - 1) for row in hops
    ]
    np.testing.assert_array_equal(trees.path_counts(a, b), [hops.sum(axis=1), through])
    assert trees.diameter(a, b) == hops.max()
