"""Covariances and correlations of log returns, per universe and rolling window.

In pairwise results, ``symbol_a`` sorts before ``symbol_b``. These results grow quadratically with
universe size; nothing else is computed from them.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from marketloom.functions import matrices
from marketloom.operators import blocks
from marketloom.operators.blocks import Block, Columns, Tile, WindowFit
from marketloom.operators.panel import WINDOW_KEY, ReturnPanel
from marketloom.settings import vectors_per_task

SHRINKAGE_FIT = WindowFit(prepare=np.asarray, solve=matrices.ledoit_wolf)
MARKET = WindowFit(
    prepare=matrices.market_rows, solve=lambda rows, _: matrices.market_factor(rows)
)


def compute_covariances(panel: ReturnPanel) -> DataFrame:
    """Compute the sample covariance and correlation of every symbol pair, including self-pairs."""

    def kernel(tile: Tile) -> Columns:
        idx_a, idx_b, products = tile.pair_products(tile.returns, with_itself=True)
        norms = np.sqrt(matrices.squared_norms(tile.returns))
        norms[norms == 0] = np.nan
        correlation = np.where(
            idx_a == idx_b, 1.0, (products / (norms[idx_a] * norms[idx_b])).clip(-1, 1)
        )
        covariance = products / tile.returns.shape[1]
        return (
            tile.symbols.take(idx_a),
            tile.symbols.take(idx_b),
            covariance,
            correlation,
        )

    return _map_symbol_pairs(panel, kernel, "covariance double, correlation double")


def estimate_shrinkage(panel: ReturnPanel) -> DataFrame:
    """Estimate each window's Ledoit-Wolf target ``mean_variance`` and shrinkage ``intensity``."""
    fit = col("fit")
    estimates = (fit[0].alias("mean_variance"), fit[1].alias("intensity"))
    return SHRINKAGE_FIT.of_panel(panel).select(*WINDOW_KEY, *estimates)


def compute_shrunk_covariances(panel: ReturnPanel) -> DataFrame:
    """Compute covariances shrunk towards equal variances and zero correlation."""

    def kernel(tile: Tile, fit: np.ndarray) -> Columns:
        exposures, ridge = matrices.shrunk_factors(tile.returns, fit)
        idx_a, idx_b, products = tile.pair_products(exposures, with_itself=True)
        return (
            tile.symbols.take(idx_a),
            tile.symbols.take(idx_b),
            products + ridge * (idx_a == idx_b),
        )

    return _map_symbol_pairs(panel, kernel, "shrunk_covariance double", SHRINKAGE_FIT)


def compute_market_mode(panel: ReturnPanel) -> DataFrame:
    """Compute symbol loadings on the first principal component of each window's correlations."""
    schema = "symbol string, loading double, eigenvalue double"

    def kernel(block: Block, factor: np.ndarray) -> Columns:
        loadings = matrices.loadings(matrices.normalise_rows(block.returns), factor)
        return block.symbols, loadings, np.full(len(loadings), factor @ factor)

    def compute_window_loadings(block: Block) -> Columns:
        return kernel(block, MARKET.of_block(block))

    def compute_block_loadings(block: Block, window_fit: pa.Table) -> Columns:
        return kernel(block, blocks.first_row_array(window_fit, "fit"))

    symbol_loadings = panel.by_size(
        vectors_per_task(panel.rows.sparkSession),
        lambda narrow_panel: blocks.map_windows(
            narrow_panel, compute_window_loadings, schema
        ),
        lambda wide_panel: blocks.map_blocks(
            wide_panel.vectors(),
            compute_block_loadings,
            schema,
            MARKET.of_panel(wide_panel),
        ),
    )
    return symbol_loadings.withColumn(
        "explained_share", col("eigenvalue") / col("n_symbols")
    )


def compute_detoned_correlations(panel: ReturnPanel) -> DataFrame:
    """Compute correlations with the market mode removed; null if it fully explains a symbol."""

    def kernel(tile: Tile, factor: np.ndarray) -> Columns:
        residuals = matrices.detoned(matrices.normalise_rows(tile.returns), factor)
        residuals[~residuals.any(axis=1)] = np.nan
        idx_a, idx_b, products = tile.pair_products(residuals, with_itself=False)
        return tile.symbols.take(idx_a), tile.symbols.take(idx_b), products.clip(-1, 1)

    return _map_symbol_pairs(panel, kernel, "detoned_correlation double", MARKET)


def find_top_peers(panel: ReturnPanel, k: int = 5) -> DataFrame:
    """Find each symbol's ``k`` most correlated peers. Tiles emit only their top k per symbol."""

    def kernel(tile: Tile) -> Columns:
        unit_vectors = matrices.normalise_rows(tile.returns)
        correlations = matrices.ranking_correlations(
            unit_vectors[tile.left], unit_vectors[tile.right]
        )
        candidates = _top_k_per_row(correlations.copy(), tile.left, tile.right, k)
        if tile.left is not tile.right:
            candidates += _top_k_per_row(
                correlations.T.copy(), tile.right, tile.left, k
            )
        if not candidates:
            return [], [], []
        symbol_idx, peer_idx, correlation = map(np.concatenate, zip(*candidates))
        return tile.symbols.take(symbol_idx), tile.symbols.take(peer_idx), correlation

    tile_size = vectors_per_task(panel.rows.sparkSession)
    rank_window = Window.partitionBy("symbol", *WINDOW_KEY).orderBy(
        desc("correlation"), "peer"
    )
    return (
        blocks.map_tiles(
            panel, tile_size, kernel, "symbol string, peer string, correlation double"
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .select(*WINDOW_KEY, "symbol", "position", "peer", "correlation")
    )


def _top_k_per_row(
    scores: np.ndarray, row_idx: np.ndarray, col_idx: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Select the top ``k`` scores per row, modifying ``scores``. Ties go to the first column."""
    if row_idx is col_idx:
        np.fill_diagonal(scores, -np.inf)
    top_k = []
    for _ in range(min(k, len(col_idx) - (row_idx is col_idx))):
        max_idx = np.arange(len(row_idx)), scores.argmax(axis=1)
        top_k.append((row_idx, col_idx[max_idx[1]], scores[max_idx]))
        scores[max_idx] = -np.inf
    return top_k


def _map_symbol_pairs(
    panel: ReturnPanel,
    kernel: Callable[..., Columns],
    value_schema: str,
    fit: WindowFit | None = None,
) -> DataFrame:
    # Halve the usual tile size, because every pair produces an output row.
    tile_size = vectors_per_task(panel.rows.sparkSession) // 2
    schema = f"symbol_a string, symbol_b string, {value_schema}"
    return blocks.map_tiles(panel, tile_size, kernel, schema, fit)
