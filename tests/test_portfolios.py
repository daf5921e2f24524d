import numpy as np
import pytest

from marketloom.functions import weights as solvers
from marketloom.operators import allocation, risk
from marketloom.plans import portfolios
from marketloom.plans.network_cache import NETWORK_CACHE, refresh_networks
from marketloom.plans.portfolios import AllocationConfig
from marketloom.queries.common import RUN_DATE
from marketloom.settings import VECTORS_PER_TASK, WindowRules
from marketloom.sources.inputs import Inputs
from tests.awkward_market import DAYS
from tests.support import (
    assert_same_rows,
    make_bar,
    create_dataframe,
    collect_sorted_rows,
    session_settings,
)

SHORT_WINDOW_RULES = WindowRules(lookback=8, step=4, min_symbols=4)


def make_market_inputs(make_inputs, universes, **tables):
    """Build test inputs from a ``{universe: {symbol: closes}}`` mapping."""
    series = {
        symbol: closes
        for members in universes.values()
        for symbol, closes in members.items()
    }
    return make_inputs(
        price_bars=[
            make_bar(date, s, float(c))
            for s in series
            for date, c in zip(DAYS, series[s])
        ],
        constituents=[
            (name, symbol) for name, members in universes.items() for symbol in members
        ],
        **tables,
    )


def generate_random_closes(n_symbols, n_days):
    closes = np.random.default_rng(0).uniform(1, 2, (n_symbols, n_days))
    return {f"S{i}": series for i, series in enumerate(closes)}


def make_holdings_df(spark, weights):
    rows = [
        ("U", DAYS[0], len(weights), str(i), weight) for i, weight in enumerate(weights)
    ]
    return create_dataframe(
        spark,
        rows,
        "universe string, window_end date, n_symbols int, symbol string, weight double",
    )


def test_cap_is_reapplied_after_redistributing_excess_weight(spark):
    capped_df = allocation.cap_weights(
        make_holdings_df(spark, [0.6, 0.25, 0.1, 0.05]), cap=0.35
    )
    expected = [("0", 0.35), ("1", 0.35), ("2", 0.2), ("3", 0.1)]
    assert_same_rows(capped_df.select("symbol", "weight"), expected)


def test_rejects_cap_below_equal_weight(spark):
    holdings_df = make_holdings_df(spark, [0.5, 0.3, 0.2])
    assert_same_rows(
        allocation.cap_weights(holdings_df, cap=1 / 3).select("weight"), [(1 / 3,)] * 3
    )
    with pytest.raises(ValueError, match="below 1/3"):
        allocation.cap_weights(holdings_df, cap=0.33)
    with pytest.raises(ValueError, match="cannot be met"):
        allocation.cap_weights(holdings_df, multiple=0.99)


@pytest.mark.parametrize("vectors_per_task", [100, 2])
def test_reports_windows_with_infeasible_budgets(spark, make_inputs, vectors_per_task):
    base = [1, 2] * 5
    inverse = [2, 1] * 5
    volatile = [1, 4] * 5
    inputs = make_market_inputs(
        make_inputs,
        {
            "HEDGED": {"A": base, "B": inverse, "C": volatile},
            "OK": {"A": base, "D": base, "C": volatile},
        },
    )
    with session_settings(spark, {VECTORS_PER_TASK: vectors_per_task}):
        result = portfolios.solve_risk_budgets(inputs, RUN_DATE, SHORT_WINDOW_RULES)
    assert collect_sorted_rows(result.unsolved) == [("HEDGED", DAYS[8], 3)]
    expected = [("HEDGED", None)] * 3 + [("OK", 0.4), ("OK", 0.4), ("OK", 0.2)]
    assert_same_rows(result.weights.select("universe", "weight"), expected)


@pytest.mark.parametrize("vectors_per_task", [100, 2])
def test_solver_handles_large_budgets_and_raises_on_non_convergence(
    spark, make_inputs, monkeypatch, vectors_per_task
):
    closes = {"A": [1, 2] * 5, "B": [1, 2] * 5, "C": [1, 4] * 5}
    inputs = make_market_inputs(
        make_inputs, {"U": closes}, risk_budgets=[("U", s, 1e308) for s in closes]
    )
    with session_settings(spark, {VECTORS_PER_TASK: vectors_per_task}):
        weights_df = portfolios.solve_risk_budgets(
            inputs, RUN_DATE, SHORT_WINDOW_RULES
        ).weights
        assert_same_rows(
            weights_df.select("symbol", "weight"), [("A", 0.4), ("B", 0.4), ("C", 0.2)]
        )
        monkeypatch.setattr(solvers, "MAX_SEARCH_STEPS", 1)
        with pytest.raises(Exception, match="No convergence within 1 steps"):
            portfolios.solve_risk_budgets(inputs, RUN_DATE, SHORT_WINDOW_RULES)


def test_zero_variance_symbol_is_retained_with_null_correlations(make_inputs):
    closes = {
        "A": 2.0 ** np.arange(9),
        "B": [3, 1, 4, 1, 5, 9, 2, 6, 5],
        "C": [2, 7, 1] * 3,
    }
    panel = portfolios.build_rolling_panel(
        make_market_inputs(make_inputs, {"U": closes}), RUN_DATE, SHORT_WINDOW_RULES
    )
    pairs = collect_sorted_rows(
        risk.compute_covariances(panel), "symbol_a", "symbol_b", "correlation"
    )
    assert pairs[:3] == [("A", "A", 1.0), ("A", "B", None), ("A", "C", None)]
    assert np.sum(
        collect_sorted_rows(allocation.hrp_weights(panel), "weight")
    ) == pytest.approx(1)


def test_large_universe_produces_full_size_portfolios(make_inputs, warehouse):
    inputs = make_market_inputs(make_inputs, {"U": generate_random_closes(60, 13)})
    for _ in range(2):
        portfolios.build_network_portfolios(
            inputs, warehouse, RUN_DATE, SHORT_WINDOW_RULES
        )
    stored_df = warehouse.table(portfolios.NETWORK_PORTFOLIOS).read()
    ranks_by_portfolio = {"central": range(1, 26), "peripheral": range(36, 61)}
    assert collect_sorted_rows(stored_df.drop("universe", "symbol")) == [
        (DAYS[end_index], name, rank, 1 / 25, True)
        for end_index in (8, 12)
        for name, ranks in ranks_by_portfolio.items()
        for rank in ranks
    ]


def test_each_variant_writes_to_a_separate_table(make_inputs, warehouse):
    spans = [("THEN", f"S{i}", DAYS[0], None) for i in range(4)]
    inputs = make_market_inputs(
        make_inputs, {"NOW": generate_random_closes(12, 9)}, membership_spans=spans
    )
    variants = [{}, {"timeline": True}, {"detone": True}]
    for variant in variants:
        portfolios.build_network_portfolios(
            inputs, warehouse, RUN_DATE, SHORT_WINDOW_RULES, **variant
        )
    specs = (
        portfolios.get_variant_spec(portfolios.NETWORK_PORTFOLIOS, **v)
        for v in variants
    )
    default, timeline, detoned = (
        collect_sorted_rows(warehouse.table(spec).read()) for spec in specs
    )
    assert [(rows[0][0], len(rows)) for rows in (default, timeline)] == [
        ("NOW", 12),
        ("THEN", 4),
    ]
    assert len(detoned) == 12 and detoned != default


def test_allocations_support_weight_cap_and_detoning(make_inputs, warehouse):
    inputs = make_market_inputs(make_inputs, {"U": generate_random_closes(8, 9)})
    with pytest.raises(ValueError, match="below 1/8"):
        portfolios.allocate_rolling(
            inputs, warehouse, RUN_DATE, SHORT_WINDOW_RULES, cap=0.1
        )
    hrp_results = []
    for detone in (False, True):
        rolling_df = portfolios.allocate_rolling(
            inputs, warehouse, RUN_DATE, SHORT_WINDOW_RULES, detone, cap=0.15
        )
        hrp_results.append(
            collect_sorted_rows(
                rolling_df.filter("portfolio = 'hrp'"), "symbol", "weight"
            )
        )
        config = AllocationConfig(
            "U", min_history_days=8, window_days=8, detone=detone, cap=0.15
        )
        portfolios.allocate(inputs, warehouse, RUN_DATE, config)
        spec = portfolios.get_variant_spec(portfolios.ALLOCATIONS, detone=detone)
        latest_df = warehouse.table(spec).read()
        assert_same_rows(latest_df.select("symbol", "weight"), hrp_results[-1])
        assert max(weight for _, weight in hrp_results[-1]) == 0.15
    assert hrp_results[0] != hrp_results[1]


def test_network_cache_builds_only_new_or_changed_windows(make_inputs, warehouse):
    def refresh(universes):
        report_df = refresh_networks(
            make_market_inputs(make_inputs, universes),
            warehouse,
            RUN_DATE,
            SHORT_WINDOW_RULES,
        )
        return collect_sorted_rows(
            report_df, "universe", "window_end", "action", "n_edges"
        )

    a, b, c, d = generate_random_closes(4, 13).values()
    initial_closes = {"A": a[:9], "B": b[:9], "C": c[:9]}
    refresh(
        {
            "SAME": initial_closes,
            "GONE": initial_closes,
            "RESTATED": {**initial_closes, "D": [7, *d[1:9]]},
        }
    )
    updated_universes = {
        "SAME": {"A": a, "B": b, "C": c},
        "RESTATED": {"A": a, "B": b, "C": c, "D": d},
    }
    assert refresh(updated_universes) == [
        ("GONE", DAYS[8], "removed", 0),
        ("RESTATED", DAYS[8], "rebuilt", 3),
        ("RESTATED", DAYS[12], "added", 3),
        ("SAME", DAYS[8], "kept", 2),
        ("SAME", DAYS[12], "added", 2),
    ]
    files = warehouse.table(NETWORK_CACHE).read().inputFiles()
    assert [action for _, _, action, _ in refresh(updated_universes)] == ["kept"] * 4
    assert warehouse.table(NETWORK_CACHE).read().inputFiles() == files


def test_dry_run_does_not_read_or_write(spark, warehouse, tmp_path):
    missing_inputs = Inputs(spark, str(tmp_path / "absent"))
    params = portfolios.build_network_portfolios(
        missing_inputs, warehouse, RUN_DATE, SHORT_WINDOW_RULES, dry_run=True
    )
    assert (params["lookback"], params["step"], params["coverage"]) == (8, 4, 0.9)
    assert not any(tmp_path.iterdir())


def test_rolling_weights_have_no_lookahead_bias(spark, awkward_dir):
    def compute_weights_as_of(run_date):
        panel = portfolios.build_rolling_panel(Inputs(spark, awkward_dir), run_date)
        return allocation.hrp_weights(panel)

    earlier_weights = collect_sorted_rows(compute_weights_as_of(DAYS[274]))
    assert {row[1] for row in earlier_weights} == {DAYS[252], DAYS[273]}
    assert_same_rows(
        compute_weights_as_of(RUN_DATE).filter(f"window_end <= '{DAYS[273]}'"),
        earlier_weights,
    )


def test_allocation_overwrites_only_matching_universe_and_date(
    spark, awkward_dir, warehouse
):
    def allocate_and_count(**overrides):
        config = AllocationConfig(end=DAYS[100], window_days=20, **overrides)
        portfolios.allocate(Inputs(spark, awkward_dir), warehouse, RUN_DATE, config)
        stored_df = warehouse.table(portfolios.ALLOCATIONS).read()
        return collect_sorted_rows(stored_df.groupBy("universe", "window_end").count())

    allocate_and_count(universe="DOW30", min_history_days=20)
    assert allocate_and_count(universe="007", min_history_days=62)[0] == (
        "007",
        DAYS[100],
        5,
    )
    expected = [("007", DAYS[100], 4), ("DOW30", DAYS[100], 3)]
    assert allocate_and_count(universe="007", min_history_days=63) == expected


def test_window_rules():
    assert WindowRules().min_observed == 227
    assert WindowRules(lookback=100, coverage=0.07).min_observed == 7
    for invalid_kwargs in ({"lookback": 1}, {"step": 0}, {"coverage": 90}):
        with pytest.raises(ValueError):
            WindowRules(**invalid_kwargs)
