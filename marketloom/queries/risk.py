"""Queries on rolling windows: eligibility, risk estimates and correlation networks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import bars, close_pairs, networks, risk, windows
from marketloom.operators.panel import WindowRows
from marketloom.operators.windows import WindowSchedule
from marketloom.plans.network_cache import refresh_networks
from marketloom.queries.common import (
    RUN_DATE,
    read_fetches,
    read_members,
    create_empty_warehouse,
    load_return_panel,
)
from marketloom.settings import WindowRules
from marketloom.sources.inputs import Inputs

LAST_CACHE_REFRESH = datetime(2025, 7, 1, tzinfo=UTC)


def window_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each member has enough valid prices in each window."""
    return _load_member_windows(spark, data_dir, _build_schedule(spark, data_dir))


def window_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each universe has enough eligible symbols in each window."""
    schedule = _build_schedule(spark, data_dir)
    return windows.check_universe_eligibility(
        _load_member_windows(spark, data_dir, schedule), schedule
    )


def window_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance and annualised volatility for each eligible member and window."""
    schedule = _build_schedule(spark, data_dir)
    return windows.compute_volatility(
        _load_member_histories(spark, data_dir, schedule), schedule
    )


def window_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation for each universe and window."""
    return risk.compute_covariances(load_return_panel(spark, data_dir)).drop(
        "n_symbols"
    )


def shrinkage_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Ledoit-Wolf target variance and intensity for each universe and window."""
    return risk.estimate_shrinkage(load_return_panel(spark, data_dir))


def shrunk_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shrunk covariances used for portfolio optimisation."""
    return risk.compute_shrunk_covariances(load_return_panel(spark, data_dir)).drop(
        "n_symbols"
    )


def market_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's market mode (common factor) and every symbol's loading on it."""
    return risk.compute_market_mode(load_return_panel(spark, data_dir)).drop(
        "n_symbols"
    )


def detoned_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations with the market mode removed."""
    return risk.compute_detoned_correlations(load_return_panel(spark, data_dir)).drop(
        "n_symbols"
    )


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers in each universe and window."""
    return risk.find_top_peers(load_return_panel(spark, data_dir)).drop("n_symbols")


def correlated_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs market-wide in the latest window. May miss a few pairs."""
    schedule = _build_schedule(spark, data_dir).latest()
    closes = windows.select_last_window_closes(read_fetches(spark, data_dir), schedule)
    histories = windows.build_symbol_histories(closes, schedule)
    eligible_windows = windows.build_symbol_windows(histories, schedule).filter(
        "eligible"
    )
    return close_pairs.find_correlated_pairs(eligible_windows)


def network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum spanning tree edges for each universe and window."""
    edges = _build_spanning_trees(spark, data_dir).rows
    return edges.withColumn("distance", networks.edge_distance()).drop("n_symbols")


def network_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a cache built as of ``LAST_CACHE_REFRESH`` and return each network's outcome."""
    warehouse = create_empty_warehouse(spark)
    last_refresh = LAST_CACHE_REFRESH
    refresh_networks(
        Inputs(spark, data_dir, last_refresh), warehouse, last_refresh.date()
    )
    return refresh_networks(Inputs(spark, data_dir), warehouse, RUN_DATE)


def detoned_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detoned spanning tree edges, flagging those also present without detoning."""
    panel = load_return_panel(spark, data_dir)
    detoned_trees = networks.build_spanning_trees(panel, detone=True)
    plain_trees = networks.build_spanning_trees(panel)
    edges = networks.flag_shared_edges(detoned_trees, plain_trees, "in_plain_network")
    distance = networks.edge_distance().alias("distance")
    return edges.select(
        "universe", "window_end", "symbol_a", "symbol_b", distance, "in_plain_network"
    )


def network_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree, closeness and betweenness centrality for every symbol in each tree."""
    return networks.centrality(_build_spanning_trees(spark, data_dir)).drop("n_symbols")


def network_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure changes in each universe's tree length and edges between consecutive windows."""
    panel = load_return_panel(spark, data_dir)
    return networks.compute_stability(
        networks.build_spanning_trees(panel), panel.schedule
    ).drop("n_symbols")


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of symbols connected by strong correlations, per universe and window."""
    return networks.clusters(_build_spanning_trees(spark, data_dir)).drop("n_symbols")


def _build_schedule(spark: SparkSession, data_dir: str) -> WindowSchedule:
    calendar = bars.build_trading_calendar(read_fetches(spark, data_dir))
    return WindowSchedule.rolling(calendar.before(RUN_DATE), WindowRules())


def _load_member_histories(
    spark: SparkSession, data_dir: str, schedule: WindowSchedule
) -> DataFrame:
    closes = bars.get_current_closes(read_fetches(spark, data_dir))
    return windows.build_member_histories(
        closes, read_members(spark, data_dir), schedule
    )


def _load_member_windows(
    spark: SparkSession, data_dir: str, schedule: WindowSchedule
) -> DataFrame:
    histories = _load_member_histories(spark, data_dir, schedule)
    return windows.build_member_windows(
        histories, read_members(spark, data_dir), schedule
    )


def _build_spanning_trees(spark: SparkSession, data_dir: str) -> WindowRows:
    return networks.build_spanning_trees(load_return_panel(spark, data_dir))
