"""Linear algebra on return matrices with one row per symbol and one column per day."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Round correlations to this precision before ranking, so that floating-point error in a matrix
# product cannot break ties between equal values.
RANKING_DECIMALS = 13

# A symbol with less than this fraction of its variance left after detoning gets a zero vector.
MIN_RESIDUAL_VARIANCE = 1e-12


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to matrix rows, with nulls as NaN."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def to_list_array(values: pa.Array, n_lists: int) -> pa.ListArray:
    """Split a flat array into ``n_lists`` equal-length lists."""
    offsets = np.arange(n_lists + 1, dtype=np.int32) * (len(values) // n_lists)
    return pa.ListArray.from_arrays(offsets, values)


def centre_returns(returns: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and fill missing returns with 0."""
    has_return = ~np.isnan(returns)
    row_sums = returns.sum(axis=1, where=has_return, keepdims=True)
    return np.where(
        has_return,
        returns - row_sums / has_return.sum(axis=1, keepdims=True).clip(min=1),
        0.0,
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalise_rows(matrix: np.ndarray, tolerance: float = 0.0) -> np.ndarray:
    """Scale rows to unit length so that their dot products are correlations.

    Rows whose squared norm does not exceed ``tolerance`` are set to 0.
    """
    sq_norms = squared_norms(matrix)[:, None]
    return np.divide(
        matrix, np.sqrt(sq_norms), out=np.zeros_like(matrix), where=sq_norms > tolerance
    )


def ranking_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return correlations between two sets of unit vectors, rounded and clipped for ranking."""
    products = left @ right.T
    return products.round(RANKING_DECIMALS, out=products).clip(-1, 1, out=products)


def gram_matrix_sqrt(gram: np.ndarray) -> np.ndarray:
    """Return a square factor of a day-by-day Gram matrix, to use in place of the tall original."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (eigenvectors * np.sqrt(eigenvalues.clip(min=0))).T


def ledoit_wolf(returns: np.ndarray, n_symbols: int) -> np.ndarray:
    """Return the mean variance and the Ledoit-Wolf (2004) shrinkage intensity."""
    n_days = returns.shape[1]
    daily_sq_norms = squared_norms(returns.T)
    gram = returns @ returns.T if len(returns) < n_days else returns.T @ returns
    squared_covariances = np.sum(gram**2) / n_days**2

    mean_variance = daily_sq_norms.mean() / n_symbols
    dispersion = squared_covariances / n_symbols - mean_variance**2
    noise = (np.mean(daily_sq_norms**2) - squared_covariances) / (n_symbols * n_days)
    return np.array(
        [mean_variance, np.clip(noise / dispersion, 0, 1) if dispersion > 0 else 0.0]
    )


def shrunk_factors(
    returns: np.ndarray, shrinkage: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return ``A`` and ``ridge`` such that the shrunk covariance is ``A A' + ridge I``."""
    mean_variance, intensity = shrinkage
    return (
        returns * np.sqrt((1 - intensity) / returns.shape[1]),
        intensity * mean_variance,
    )


def market_rows(returns: np.ndarray) -> np.ndarray:
    """Normalise the rows and append a column of ones, so the Gram matrix includes their sum."""
    return np.column_stack([normalise_rows(returns), np.ones(len(returns))])


def market_factor(augmented_rows: np.ndarray) -> np.ndarray:
    """Return the first principal component's daily series, given :func:`market_rows` output.

    Its squared norm equals the eigenvalue, and its sign is chosen so the loadings' sum is positive.
    """
    unit_rows = augmented_rows[:, :-1]
    ones = augmented_rows[:, -1]
    if len(unit_rows) < unit_rows.shape[1]:
        factor = np.linalg.eigh(unit_rows @ unit_rows.T)[1][:, -1] @ unit_rows
    else:
        factor = gram_matrix_sqrt(unit_rows.T @ unit_rows)[-1]
    return -factor if ones @ unit_rows @ factor < 0 else factor


def loadings(unit_rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Return each row's loading (eigenvector entry) on the :func:`market_factor`."""
    return unit_rows @ factor / max(factor @ factor, np.finfo(float).tiny)


def detoned(unit_rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Remove the market factor from each row and normalise the residuals."""
    residuals = unit_rows - np.outer(loadings(unit_rows, factor), factor)
    return normalise_rows(residuals, MIN_RESIDUAL_VARIANCE)
