"""Portfolio risk, performance and turnover.

``holdings`` has the ``WINDOW_KEY`` columns, the ``portfolio`` name, ``symbol`` and ``weight``.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_samp,
    expm1,
    greatest,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    product,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from marketloom.functions import matrices
from marketloom.functions.times import utc_date
from marketloom.operators import blocks
from marketloom.operators.blocks import Block, Columns
from marketloom.operators.panel import WINDOW_KEY, ReturnPanel
from marketloom.operators.predictions import MODEL_KEY, get_latest_runs
from marketloom.operators.risk import SHRINKAGE_FIT
from marketloom.partitioning import with_shuffle_hint
from marketloom.scratch import checkpoint
from marketloom.settings import TRADING_DAYS_PER_YEAR, vectors_per_task

# Standard deviations below this are floating-point noise and are never used as divisors.
MIN_DEVIATION = 1e-12

STRATEGY_KEY = ("universe", "portfolio")

_PART_SCHEMA = "symbol string, weight double, part double, variance double"


def union_holdings(*portfolios: DataFrame, **named_weights: DataFrame) -> DataFrame:
    """Union holdings, taking each portfolio name from its ``portfolio`` column or its keyword."""
    labelled = [
        weights.withColumn("portfolio", lit(name))
        for name, weights in named_weights.items()
    ]
    columns = [*WINDOW_KEY, "portfolio", "symbol", "weight"]
    holdings = reduce(
        DataFrame.union, (df.select(*columns) for df in [*portfolios, *labelled])
    )
    return holdings.filter(col("weight").isNotNull())


def variance_parts(panel: ReturnPanel, holdings: DataFrame) -> DataFrame:
    """Add the daily portfolio ``variance`` under covariance shrinkage and each holding's ``part``.

    ``part`` is the holding's variance contribution. It is computed from the covariance with the
    portfolio's daily series, so the cost is linear rather than quadratic in the number of holdings.
    """
    max_vectors = vectors_per_task(holdings.sparkSession)
    if panel.widest > max_vectors:
        holdings = checkpoint(holdings)
    return panel.by_size(
        max_vectors,
        lambda narrow: _variance_parts_by_window(narrow, narrow.same_windows(holdings)),
        lambda wide: _variance_parts_by_blocks(wide, wide.same_windows(holdings)),
    )


def risk_contributions(panel: ReturnPanel, holdings: DataFrame) -> DataFrame:
    """Compute each holding's risk share and its contribution to annualised volatility."""
    risk_share = try_divide("part", "variance")
    contribution = risk_share * sqrt(TRADING_DAYS_PER_YEAR * col("variance"))
    return (
        variance_parts(panel, holdings)
        .withColumns(
            {"risk_share": risk_share, "volatility_contribution": contribution}
        )
        .drop("part", "variance")
    )


def compute_diagnostics(panel: ReturnPanel, holdings: DataFrame) -> DataFrame:
    """Compute expected annualised volatility and concentration per portfolio and window."""
    variance = F.max("variance")
    return (
        variance_parts(panel, holdings)
        .groupBy(*WINDOW_KEY, "portfolio")
        .agg(
            count("*").cast("int").alias("n_holdings"),
            sqrt(TRADING_DAYS_PER_YEAR * variance).alias("volatility"),
            least(1 / F.sum(col("weight") ** 2), count("*")).alias(
                "effective_holdings"
            ),
            F.max("weight").alias("max_weight"),
            try_divide(F.max("part"), variance).alias("max_risk_share"),
        )
    )


def backtest(panel: ReturnPanel, holdings: DataFrame) -> DataFrame:
    """Compute daily returns and compounded levels, holding each window's weights until the next.

    Assumes daily rebalancing with no transaction costs. Missing returns are treated as zero.
    """
    schedule = panel.schedule
    day_index = schedule.first_day() + schedule.rules.lookback + col("offset")
    cumulative_window = Window.partitionBy(*STRATEGY_KEY).orderBy("date")
    return (
        panel.with_later_returns(holdings)
        .select(
            *STRATEGY_KEY,
            "window_end",
            "weight",
            posexplode("returns").alias("offset", "ret"),
        )
        .groupBy(*STRATEGY_KEY, "window_end", "offset")
        .agg(F.sum(col("weight") * zeroifnull(expm1("ret"))).alias("daily_ret"))
        .select(
            *STRATEGY_KEY,
            schedule.calendar.date_of(day_index).alias("date"),
            "window_end",
            "daily_ret",
        )
        .withColumn("level", product(1 + col("daily_ret")).over(cumulative_window))
    )


def compute_performance(daily_returns: DataFrame) -> DataFrame:
    """Compute growth, volatility, Sharpe ratio and maximum drawdown for each :func:`backtest`."""
    cumulative_window = Window.partitionBy(*STRATEGY_KEY).orderBy("date")
    peak = greatest(lit(1.0), F.max("level").over(cumulative_window))
    final_level = max_by("level", "date")
    volatility = stddev_samp("daily_ret") * math.sqrt(TRADING_DAYS_PER_YEAR)
    return (
        daily_returns.withColumn("drawdown", 1 - col("level") / peak)
        .groupBy(*STRATEGY_KEY)
        .agg(
            count("*").alias("n_days"),
            final_level.alias("final_level"),
            F.pow(final_level, TRADING_DAYS_PER_YEAR / count("*")).alias(
                "annual_growth"
            ),
            volatility.alias("volatility"),
            try_divide(TRADING_DAYS_PER_YEAR * avg("daily_ret"), volatility).alias(
                "sharpe"
            ),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def compare_to_benchmark(
    daily_returns: DataFrame, index_returns: DataFrame
) -> DataFrame:
    """Compare each :func:`backtest` with its universe's equal-weight index on common dates."""
    portfolio_ret = col("daily_ret")
    benchmark_ret = col("mean_ret")
    tracking_error = stddev_samp(portfolio_ret - benchmark_ret) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    beta = covar_samp(portfolio_ret, benchmark_ret) / var_samp(benchmark_ret)
    information_ratio = (
        TRADING_DAYS_PER_YEAR * avg(portfolio_ret - benchmark_ret) / tracking_error
    )
    return (
        daily_returns.join(
            index_returns.select("universe", "date", benchmark_ret),
            ["universe", "date"],
        )
        .groupBy(*STRATEGY_KEY)
        .agg(
            count("*").alias("n_days"),
            product(1 + portfolio_ret).alias("growth"),
            product(1 + benchmark_ret).alias("benchmark_growth"),
            when(stddev_samp(benchmark_ret) >= MIN_DEVIATION, beta).alias("beta"),
            tracking_error.alias("tracking_error"),
            when(tracking_error >= MIN_DEVIATION, information_ratio).alias(
                "information_ratio"
            ),
        )
    )


def compute_turnover(holdings: DataFrame) -> DataFrame:
    """Compute turnover between each portfolio's successive windows, ignoring weight drift."""
    holdings = checkpoint(holdings.drop("n_symbols"))
    prev_window_end = lag("window_end").over(
        Window.partitionBy(*STRATEGY_KEY).orderBy("window_end")
    )
    rebalances = (
        holdings.select(*STRATEGY_KEY, "window_end")
        .distinct()
        .withColumn("prev_window_end", prev_window_end)
        .dropna()
    )
    new_holdings = holdings.join(rebalances, [*STRATEGY_KEY, "window_end"])
    old_holdings = holdings.withColumnsRenamed(
        {"window_end": "prev_window_end", "weight": "old_weight"}
    )
    old_holdings = old_holdings.join(rebalances, [*STRATEGY_KEY, "prev_window_end"])
    traded_weight = F.abs(zeroifnull("weight") - zeroifnull("old_weight"))
    return (
        new_holdings.join(old_holdings, [*rebalances.columns, "symbol"], "full")
        .groupBy(*rebalances.columns)
        .agg(
            count_if(col("old_weight").isNull()).cast("int").alias("n_entered"),
            count_if(col("weight").isNull()).cast("int").alias("n_exited"),
            least(F.sum(traded_weight) / 2, lit(1.0)).alias("turnover"),
        )
    )


def predicted_returns(
    holdings: DataFrame, latest_predictions: DataFrame, holding_days: DataFrame
) -> DataFrame:
    """Compute the weighted mean prediction per model, portfolio and day over covered holdings."""
    weighted_mean = F.sum(col("weight") * col("pred_log_ret")) / F.sum("weight")
    return (
        latest_predictions.join(holding_days, "date")
        .join(with_shuffle_hint(holdings), ["universe", "window_end", "symbol"])
        .groupBy(*STRATEGY_KEY, "date", *MODEL_KEY)
        .agg(
            count("*").cast("int").alias("n_predicted"),
            least(F.sum("weight"), lit(1.0)).alias("covered_weight"),
            F.round(weighted_mean, 12).alias("pred_log_ret"),
        )
    )


def rebalance_signals(predictions: DataFrame, holding_days: DataFrame) -> DataFrame:
    """Average the models' predictions for the first day of each window's holding period.

    Only runs made before that day are used, to avoid look-ahead bias from later reruns.
    """
    first_days = holding_days.filter(col("prev_date") == col("window_end"))
    prior_runs = predictions.join(first_days, "date").filter(
        utc_date("run_timestamp") < col("date")
    )
    return (
        get_latest_runs(prior_runs)
        .groupBy("universe", "window_end", "symbol")
        .agg(F.round(avg("pred_log_ret"), 12).alias("pred_log_ret"))
    )


def _variance_parts_by_window(panel: ReturnPanel, holdings: DataFrame) -> DataFrame:
    def kernel(vectors: pa.Table, window_holdings: pa.Table) -> Columns:
        block = Block(vectors)
        exposures, ridge = matrices.shrunk_factors(
            block.returns, SHRINKAGE_FIT.of_block(block)
        )
        portfolio_names = window_holdings["portfolio"].unique()
        portfolio_idx = pc.index_in(
            window_holdings["portfolio"], portfolio_names
        ).to_numpy()
        symbol_idx = pc.index_in(window_holdings["symbol"], block.symbols).to_numpy()
        weights = np.zeros((len(portfolio_names), len(exposures)))
        weights[portfolio_idx, symbol_idx] = window_holdings["weight"]
        series = weights @ exposures
        contributions = weights * (series @ exposures.T + ridge * weights)
        variance = matrices.squared_norms(series) + ridge * matrices.squared_norms(
            weights
        )
        holding_columns = window_holdings.select(["portfolio", "symbol", "weight"])
        return [
            *holding_columns,
            contributions[portfolio_idx, symbol_idx],
            variance[portfolio_idx],
        ]

    schema = f"portfolio string, {_PART_SCHEMA}"
    return blocks.map_groups(panel.vectors(), WINDOW_KEY, kernel, schema, holdings)


def _variance_parts_by_blocks(panel: ReturnPanel, holdings: DataFrame) -> DataFrame:
    def compute_factors(block: Block) -> tuple[np.ndarray, float]:
        return matrices.shrunk_factors(
            block.returns, blocks.first_row_array(block.rows, "fit")
        )

    def compute_partial_sums(block: Block) -> np.ndarray:
        (exposures, ridge), weights = compute_factors(block), block["weight"]
        return np.append(weights @ exposures, ridge * weights @ weights)

    def kernel(block: Block, portfolio_totals: pa.Table) -> Columns:
        (exposures, ridge), weights = compute_factors(block), block["weight"]
        totals = blocks.first_row_array(portfolio_totals, "totals")
        series, ridge_variance = totals[:-1], totals[-1]
        variance = np.full(len(weights), series @ series + ridge_variance)
        return (
            block.symbols,
            weights,
            weights * (exposures @ series + ridge * weights),
            variance,
        )

    keys = [*WINDOW_KEY, "portfolio"]
    vectors = panel.with_returns(
        holdings.join(SHRINKAGE_FIT.of_panel(panel), list(WINDOW_KEY))
    )
    totals = blocks.sum_blocks(vectors, compute_partial_sums, keys=keys)
    return blocks.map_blocks(vectors, kernel, _PART_SCHEMA, totals, keys)
