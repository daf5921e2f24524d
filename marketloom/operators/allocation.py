"""Portfolio weights for every universe and window, keyed by ``WINDOW_KEY`` and symbol."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    shiftright,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from marketloom.functions import matrices, trees, weights
from marketloom.functions.numbers import finite_or_null
from marketloom.functions.weights import BudgetBlock, BudgetSearch
from marketloom.operators import blocks, networks
from marketloom.operators.blocks import Block, Columns
from marketloom.operators.groups import Groups
from marketloom.operators.panel import WINDOW_KEY, ReturnPanel
from marketloom.operators.risk import MARKET, SHRINKAGE_FIT
from marketloom.scratch import checkpoint, saved
from marketloom.settings import PORTFOLIO_SIZE, vectors_per_task

# The default cap, as a multiple of the equal weight.
CAP_MULTIPLE = 1.5

_HRP_SCHEMA = "symbol string, position int, weight double"
_BUDGET_SCHEMA = "symbol string, budget_share double, weight double"
_SEARCH_SCHEMA = (
    "fit array<double>, point array<double>, best_point array<double>, best_value double,"
    " promised double, done boolean, solved boolean"
)


def network_portfolios(
    panel: ReturnPanel, size: int = PORTFOLIO_SIZE, detone: bool = False
) -> DataFrame:
    """Build equal-weight portfolios of the most ``central`` and the most ``peripheral`` symbols.

    Each holds ``size`` symbols, capped at half of the window's symbols. ``meets_floor`` flags the
    windows that meet the schedule's minimum symbol count. With ``detone``, the market factor is
    removed before the network is built.
    """
    n = col("n_symbols")
    rank = col("rank")
    is_central = col("portfolio") == "central"
    n_holdings = least(lit(size), floor(n / 2))
    sort_keys = [-col("closeness"), -col("degree"), col("symbol")]
    rank_window = Window.partitionBy(*WINDOW_KEY, "portfolio").orderBy(
        *(when(is_central, key) for key in sort_keys),
        *(key.desc() for key in sort_keys),
    )
    # A constant rank limit lets each task keep only its top rows per portfolio before the shuffle.
    return (
        networks.centrality(networks.build_spanning_trees(panel, detone))
        .withColumn("portfolio", explode(lit(["central", "peripheral"])))
        .withColumn("rank", row_number().over(rank_window))
        .filter((rank <= size) & (rank <= n_holdings))
        .select(
            *WINDOW_KEY,
            "symbol",
            "portfolio",
            when(is_central, rank).otherwise(n + 1 - rank).alias("position"),
            (1 / n_holdings).alias("weight"),
            (n >= panel.schedule.rules.min_symbols).alias("meets_floor"),
        )
    )


def hrp_weights(panel: ReturnPanel, detone: bool = False) -> DataFrame:
    """Compute hierarchical risk parity weights (Lopez de Prado, 2016) from shrunk covariances.

    Single-linkage clustering gives a leaf order, ``position``, that keeps similar symbols together.
    Recursive bisection of that order then gives the riskier half the smaller weight at each split.
    With ``detone``, the market factor is removed for the linkage, but not for the variances.
    """

    def compute_window_weights(block: Block) -> Columns:
        unit_vectors = matrices.normalise_rows(block.returns)
        if detone:
            unit_vectors = matrices.detoned(unit_vectors, MARKET.of_block(block))
        correlations = matrices.ranking_correlations(unit_vectors, unit_vectors)
        src, dst = trees.maximum_spanning_tree(correlations)
        edge_order = np.lexsort([dst, src, -correlations[src, dst]])
        _, position = trees.single_linkage(
            len(unit_vectors), src[edge_order], dst[edge_order]
        )
        terms = weights.inverse_variance_terms(
            block.returns, SHRINKAGE_FIT.of_block(block)
        )
        weight = weights.bisection_weights(terms[np.argsort(position)])[position]
        return block.symbols, position + 1, weight

    return panel.by_size(
        vectors_per_task(panel.rows.sparkSession),
        lambda small_panel: blocks.map_windows(
            small_panel, compute_window_weights, _HRP_SCHEMA
        ),
        lambda large_panel: _hrp_by_branches(large_panel, detone),
    )


def risk_budget_weights(panel: ReturnPanel, budgets: DataFrame) -> DataFrame:
    """Compute long-only weights whose risk contributions match the symbols' budget shares.

    A symbol's budget is the largest positive value listed for it in its universe, defaulting to 1.
    All weights are null in a window with no solution; see :func:`unsolved_windows`. If the solver
    reaches its iteration limit, the job fails instead.
    """
    valid_budgets = (
        budgets.filter(finite_or_null(col("budget")) > 0)
        .groupBy("universe", "symbol")
        .agg(F.max("budget").alias("budget"))
    )

    def join_budgets(subpanel: ReturnPanel) -> DataFrame:
        return subpanel.rows.join(valid_budgets, ["universe", "symbol"], "left").fillna(
            {"budget": 1.0}
        )

    def solve_window(rows: pa.Table) -> Columns:
        block = Block(rows)
        scaled_budgets = block["budget"] / block["budget"].max()
        shares = scaled_budgets / scaled_budgets.sum()
        holdings = weights.budget_holdings(
            block.returns, SHRINKAGE_FIT.of_block(block), shares
        )
        return block.symbols, shares, holdings / holdings.sum()

    def solve_small_windows(small_panel: ReturnPanel) -> DataFrame:
        vectors = small_panel.with_returns(join_budgets(small_panel))
        return blocks.map_groups(vectors, WINDOW_KEY, solve_window, _BUDGET_SCHEMA)

    return panel.by_size(
        vectors_per_task(panel.rows.sparkSession),
        solve_small_windows,
        lambda large_panel: _budgets_by_blocks(large_panel, join_budgets(large_panel)),
    )


def unsolved_windows(budget_weights: DataFrame) -> DataFrame:
    """Return the windows in which no long-only weights satisfy the risk budgets."""
    return budget_weights.filter(col("weight").isNull()).select(*WINDOW_KEY).distinct()


def cap_weights(
    holdings: DataFrame, cap: float | None = None, multiple: float = CAP_MULTIPLE
) -> DataFrame:
    """Cap each ``weight`` and redistribute the excess pro rata across the other holdings.

    The limit is the absolute ``cap`` if given, otherwise a ``multiple`` of the equal weight. A
    limit below the equal weight is infeasible and raises an error. The original weight is returned
    as ``uncapped``. ``holdings`` must have a row for every symbol in a window.

    Each row gives a candidate scale factor for the uncapped weights, assuming that exactly the
    larger holdings are capped. Any wrong cutoff underestimates it, so the maximum is correct.
    """
    if multiple < 1:
        raise ValueError("A cap below the equal weight cannot be met")
    rows = checkpoint(holdings.withColumnRenamed("weight", "uncapped"))
    windows = Groups.measure(rows, WINDOW_KEY)
    n = col("n_symbols")
    if cap is not None and (infeasible := rows.filter(1 / n > cap).first()):
        raise ValueError(
            f"The cap {cap} is below 1/{infeasible.n_symbols} in {infeasible.universe} on {infeasible.window_end}"
        )

    limit = multiple / n if cap is None else lit(float(cap))
    ranked = windows.ranked(
        rows.withColumn("cap", limit), "uncapped", "symbol", amount="uncapped"
    )
    remaining_weight = 1 - (n - col("last_rank")) * col("cap")
    scaled = windows.with_totals(
        ranked, factor=F.max(try_divide(remaining_weight, "running_amount"))
    )
    weight = least("cap", col("factor") * col("uncapped"))
    return scaled.select(*rows.columns, "cap", weight.alias("weight"))


def signal_scores(
    panel: ReturnPanel, signals: DataFrame, max_score: float = 3.0
) -> DataFrame:
    """Standardise each symbol's ``pred_log_ret`` signal into a ``score``, or 0 if it is missing.

    The score is the z-score within the window, clipped to ``[-max_score, max_score]``.
    """
    signal = col("pred_log_ret")
    panel_signals = checkpoint(
        panel.rows.join(signals, ["universe", "window_end", "symbol"], "left")
    )
    z_score = zeroifnull(try_divide(signal - col("mean"), "deviation"))
    score = greatest(lit(-max_score), least(lit(max_score), z_score)).alias("score")
    windows = Groups.measure(panel_signals, WINDOW_KEY)
    with_stats = windows.with_totals(
        panel_signals, mean=avg(signal), deviation=stddev_pop(signal)
    )
    return with_stats.select(*WINDOW_KEY, "symbol", signal, score)


def tilt_weights(
    holdings: DataFrame, scores: DataFrame, strength: float = 0.25
) -> DataFrame:
    """Tilt the weights towards higher :func:`signal_scores`, then cap them.

    Each ``base_weight`` is multiplied by ``exp(strength * score)``, so no weight becomes negative.
    """
    tilted = (
        holdings.withColumnRenamed("weight", "base_weight")
        .join(scores, [*WINDOW_KEY, "symbol"])
        .withColumn("weight", col("base_weight") * exp(strength * col("score")))
    )
    return cap_weights(tilted).drop("uncapped")


def _hrp_by_branches(panel: ReturnPanel, detone: bool) -> DataFrame:
    """Bisect into task-sized branches, then compute intra- and inter-branch weights separately."""
    leaves = (
        networks.leaf_positions(networks.build_spanning_trees(panel, detone))
        .join(SHRINKAGE_FIT.of_panel(panel), list(WINDOW_KEY))
        .withColumn("branch", _branch_start(vectors_per_task(panel.rows.sparkSession)))
    )

    def compute_terms(block: Block) -> np.ndarray:
        return weights.inverse_variance_terms(
            block.returns, blocks.first_row_array(block.rows, "fit")
        )

    def allocate_within_branch(rows: pa.Table) -> Columns:
        block = Block(rows, order="position")
        return (
            block.symbols,
            block["position"],
            weights.bisection_weights(compute_terms(block)),
        )

    def sum_branch_terms(rows: pa.Table) -> Columns:
        return [[compute_terms(Block(rows)).sum(axis=0)]]

    def allocate_across_branches(rows: pa.Table) -> Columns:
        rows = rows.sort_by("branch")
        return rows["branch"], weights.bisection_weights(
            matrices.to_matrix(rows["terms"])
        )

    branch_key = [*WINDOW_KEY, "branch"]
    vectors = panel.with_returns(checkpoint(leaves))
    branch_totals = blocks.map_groups(
        vectors, branch_key, sum_branch_terms, "terms array<double>"
    )
    return (
        blocks.map_groups(vectors, branch_key, allocate_within_branch, _HRP_SCHEMA)
        .join(
            blocks.map_groups(
                branch_totals,
                WINDOW_KEY,
                allocate_across_branches,
                "branch int, share double",
            ),
            branch_key,
        )
        .select(
            *WINDOW_KEY,
            "symbol",
            "position",
            (col("weight") * col("share")).alias("weight"),
        )
    )


def _branch_start(max_size: int) -> Column:
    """Return the start of the row's branch at the first depth where none exceeds ``max_size``."""

    def bisect(bounds: Column, _: Column) -> Column:
        start, end = bounds[0], bounds[1]
        middle = shiftright(start + end, 1)
        in_first_half = col("position") < middle
        return when(in_first_half, array(start, middle)).otherwise(array(middle, end))

    depths = sequence(lit(1), ceil(log2(col("n_symbols") / max_size)))
    return aggregate(depths, array(lit(1), col("n_symbols") + 1), bisect)[0]


def _budgets_by_blocks(panel: ReturnPanel, budget_rows: DataFrame) -> DataFrame:
    """Run the risk budget solver with one pass over the blocks per iteration."""

    def read_state(window: pa.Table) -> BudgetSearch:
        return BudgetSearch(**window.select(BudgetSearch._fields).to_pylist()[0])

    def build_problem(block: Block, window: pa.Table) -> BudgetBlock:
        return BudgetBlock(
            block.returns, blocks.first_row_array(window, "fit"), block["budget"]
        )

    def compute_terms(block: Block, window: pa.Table) -> np.ndarray:
        return build_problem(block, window).terms(
            blocks.first_row_array(window, "point")
        )

    def advance_search(window: pa.Table) -> Columns:
        search = read_state(window).advance(blocks.first_row_array(window, "totals"))
        return [window["fit"], *([value] for value in search)]

    def compute_holdings(block: Block, window: pa.Table) -> Columns:
        search = read_state(window)
        holdings = build_problem(block, window).holdings(search.point) * (
            1 if search.solved else np.nan
        )
        return block.symbols, block["budget"], holdings

    vectors = checkpoint(
        panel.with_returns(_normalise_by_window(budget_rows, "budget"))
    )
    origin = array_repeat(lit(0.0), panel.schedule.rules.lookback)
    initial_state = {
        name: lit(value)
        for name, value in BudgetSearch(origin, origin)._asdict().items()
    }
    state = saved(SHRINKAGE_FIT.of_panel(panel).withColumns(initial_state))
    for _ in range(weights.MAX_SEARCH_STEPS):
        evaluated = blocks.sum_blocks(vectors, compute_terms, state).join(
            state, list(WINDOW_KEY)
        )
        state = saved(
            blocks.map_groups(evaluated, WINDOW_KEY, advance_search, _SEARCH_SCHEMA)
        )
        if state.filter("NOT done").isEmpty():
            return _normalise_by_window(
                blocks.map_blocks(vectors, compute_holdings, _BUDGET_SCHEMA, state),
                "weight",
            )
    raise weights.SearchNotFinishedError(
        f"No convergence within {weights.MAX_SEARCH_STEPS} steps"
    )


def _normalise_by_window(rows: DataFrame, column: str) -> DataFrame:
    """Scale the column to sum to 1 per window, dividing by its maximum first to avoid overflow."""
    for divisor in (F.max(column), F.sum(column)):
        with_divisor = Groups(WINDOW_KEY, split=True).with_totals(
            saved(rows), total=divisor
        )
        rows = with_divisor.withColumn(column, col(column) / col("total")).drop("total")
    return rows
