"""Queries for portfolio construction and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import allocation, bars, portfolios, predictions
from marketloom.operators.panel import ReturnPanel
from marketloom.plans import portfolios as jobs
from marketloom.queries.common import (
    RUN_DATE,
    read_fetches,
    create_empty_warehouse,
    load_return_panel,
)
from marketloom.queries.membership import equal_weight_index
from marketloom.sources.inputs import Inputs, read_input


def network_portfolio_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return portfolios of the most central and most peripheral symbols."""
    warehouse = create_empty_warehouse(spark)
    jobs.build_network_portfolios(Inputs(spark, data_dir), warehouse, RUN_DATE)
    return warehouse.table(jobs.NETWORK_PORTFOLIOS).read()


def point_in_time_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the central and peripheral portfolios using membership as of each window's end."""
    warehouse = create_empty_warehouse(spark)
    jobs.build_network_portfolios(
        Inputs(spark, data_dir), warehouse, RUN_DATE, timeline=True
    )
    return warehouse.table(
        jobs.get_variant_spec(jobs.NETWORK_PORTFOLIOS, timeline=True)
    ).read()


def configured_allocation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the main universe's uncapped and capped weights for the run date."""
    warehouse = create_empty_warehouse(spark)
    jobs.allocate(Inputs(spark, data_dir), warehouse, RUN_DATE)
    return warehouse.table(jobs.ALLOCATIONS).read()


def detoned_allocation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return central, peripheral and risk parity portfolios without the market mode."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    return jobs.allocate_rolling(inputs, warehouse, RUN_DATE, detone=True)


def hrp_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hierarchical risk parity weights for each universe and window."""
    return allocation.hrp_weights(load_return_panel(spark, data_dir)).drop("n_symbols")


def risk_budget_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for weights that match each symbol's risk contribution to its risk budget."""
    return jobs.solve_risk_budgets(Inputs(spark, data_dir), RUN_DATE).weights.drop(
        "n_symbols"
    )


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap hierarchical risk parity weights at 1.5 times the equal weight."""
    return allocation.cap_weights(
        _compute_hrp_weights(load_return_panel(spark, data_dir))
    ).drop("n_symbols")


def prediction_tilted_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tilt hierarchical risk parity weights towards higher predictions, then cap them."""
    panel = load_return_panel(spark, data_dir)
    stored_predictions = read_input(spark, data_dir, "stored_predictions")
    signals = portfolios.rebalance_signals(
        stored_predictions, _load_holding_days(spark, data_dir, panel)
    )
    scores = allocation.signal_scores(panel, signals)
    return allocation.tilt_weights(_compute_hrp_weights(panel), scores).drop(
        "n_symbols"
    )


def risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's risk contribution in every capped portfolio."""
    panel = load_return_panel(spark, data_dir)
    holdings = portfolios.union_holdings(
        capped=allocation.cap_weights(_compute_hrp_weights(panel))
    )
    return portfolios.risk_contributions(panel, holdings).drop("n_symbols", "portfolio")


def portfolio_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected volatility and concentration for each of the four allocation methods."""
    panel = load_return_panel(spark, data_dir)
    budgets = read_input(spark, data_dir, "risk_budgets")
    holdings = portfolios.union_holdings(
        _build_backtest_holdings(panel),
        risk_budget=allocation.risk_budget_weights(panel, budgets),
    )
    return portfolios.compute_diagnostics(panel, holdings).drop("n_symbols")


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily out-of-sample returns of the central, peripheral and risk parity portfolios."""
    panel = load_return_panel(spark, data_dir)
    return portfolios.backtest(panel, _build_backtest_holdings(panel))


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth, volatility and drawdown for each backtested portfolio."""
    return portfolios.compute_performance(portfolio_backtest(spark, data_dir))


def portfolio_benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each backtest's performance and active risk against its universe's benchmark."""
    benchmark = equal_weight_index(spark, data_dir)
    return portfolios.compare_to_benchmark(
        portfolio_backtest(spark, data_dir), benchmark
    )


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each backtested portfolio's turnover at every rebalance."""
    return portfolios.compute_turnover(
        _build_backtest_holdings(load_return_panel(spark, data_dir))
    )


def portfolio_predicted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's predicted daily returns for the central and peripheral portfolios."""
    panel = load_return_panel(spark, data_dir)
    latest_predictions = predictions.get_latest_runs(
        read_input(spark, data_dir, "stored_predictions")
    )
    holding_days = _load_holding_days(spark, data_dir, panel)
    return portfolios.predicted_returns(
        allocation.network_portfolios(panel), latest_predictions, holding_days
    )


def _compute_hrp_weights(panel: ReturnPanel) -> DataFrame:
    return allocation.hrp_weights(panel).drop("position")


def _build_backtest_holdings(panel: ReturnPanel) -> DataFrame:
    return portfolios.union_holdings(
        allocation.network_portfolios(panel), hrp=_compute_hrp_weights(panel)
    )


def _load_holding_days(
    spark: SparkSession, data_dir: str, panel: ReturnPanel
) -> DataFrame:
    return panel.schedule.holding_days(
        spark, bars.build_trading_calendar(read_fetches(spark, data_dir))
    )
