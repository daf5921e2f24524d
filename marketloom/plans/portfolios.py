"""Jobs that build and store portfolios from prices, using risk models and correlation networks."""

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketloom.functions.times import ONE_DAY
from marketloom.operators import allocation, bars, universes
from marketloom.operators.panel import ReturnPanel
from marketloom.operators.windows import WindowSchedule, select_last_window_closes
from marketloom.partitioning import filter_to_member_symbols
from marketloom.scratch import checkpoint
from marketloom.settings import (
    HISTORY_START,
    MAIN_UNIVERSE,
    MIN_HISTORY_DAYS,
    PORTFOLIO_SIZE,
    STUDY_START,
    WindowRules,
)
from marketloom.sources.inputs import Inputs
from marketloom.sources.tables import TableSpec
from marketloom.sources.warehouse import Warehouse

_HOLDING_COLUMNS = {"universe": "string", "window_end": "date", "symbol": "string"}

NETWORK_PORTFOLIOS = TableSpec(
    name="network_portfolios",
    columns={
        **_HOLDING_COLUMNS,
        "portfolio": "string",
        "position": "int",
        "weight": "double",
        "meets_floor": "boolean",
    },
    key=("universe", "window_end", "symbol"),
    dated_by="window_end",
)

ROLLING_ALLOCATIONS = TableSpec(
    name="rolling_allocations",
    columns={
        "universe": "string",
        "window_end": "date",
        "portfolio": "string",
        "symbol": "string",
        "position": "int",
        "weight": "double",
    },
    key=("universe", "window_end", "portfolio", "symbol"),
    dated_by="window_end",
)

# The merge key identifies a whole allocation, so a rerun also removes symbols no longer held.
ALLOCATIONS = TableSpec(
    name="allocations",
    columns={**_HOLDING_COLUMNS, "hrp_weight": "double", "weight": "double"},
    key=("universe", "window_end"),
    dated_by="window_end",
)


@dataclass(frozen=True)
class AllocationConfig:
    """Configuration for :func:`allocate`.

    ``end`` is inclusive and defaults to the day before the run date. If ``cap`` is None, weights
    are capped at the default multiple of the equal weight.
    """

    universe: str = MAIN_UNIVERSE
    start: date = STUDY_START
    end: date | None = None
    min_history_days: int = MIN_HISTORY_DAYS
    window_days: int = WindowRules.lookback
    detone: bool = False
    cap: float | None = None


@dataclass(frozen=True)
class BudgetResult:
    """Risk-budgeted weights, and the windows in which the budgets cannot be met."""

    weights: DataFrame
    unsolved: DataFrame


def get_variant_spec(
    spec: TableSpec, timeline: bool = False, detone: bool = False
) -> TableSpec:
    """Return a job variant's own table spec, so that variants do not overwrite each other."""
    return replace(
        spec, name="point_in_time_" * timeline + "detoned_" * detone + spec.name
    )


def build_rolling_panel(
    inputs: Inputs,
    run_date: date,
    rules: WindowRules = WindowRules(),
    start: date = HISTORY_START,
    timeline: bool = False,
) -> ReturnPanel:
    """Build the return panel for all universes over rolling windows before the run date.

    Uses current membership or, with ``timeline``, point-in-time membership at each window end.
    """
    fetches = bars.filter_valid_fetches(inputs["price_bars"], start, run_date - ONE_DAY)
    schedule = WindowSchedule.rolling(bars.build_trading_calendar(fetches), rules)
    if timeline:
        members = universes.merge_spans(inputs["membership_spans"])
    else:
        members = universes.get_listed_members(inputs["constituents"])
    return ReturnPanel.build(bars.get_current_closes(fetches), members, schedule)


def build_network_portfolios(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    rules: WindowRules = WindowRules(),
    start: date = HISTORY_START,
    timeline: bool = False,
    dry_run: bool = False,
    detone: bool = False,
) -> dict[str, object]:
    """Store the central and peripheral portfolios of every window, and return the settings used.

    A rerun overwrites the variant's entire table. A dry run performs no reads or writes.
    """
    spec = get_variant_spec(NETWORK_PORTFOLIOS, timeline, detone)
    if not dry_run:
        panel = build_rolling_panel(inputs, run_date, rules, start, timeline)
        warehouse.table(spec).replace(
            allocation.network_portfolios(panel, detone=detone)
        )
    return {
        "start": start,
        "run_date": run_date,
        **asdict(rules),
        "members": "timeline" if timeline else "current",
        "portfolio_size": PORTFOLIO_SIZE,
        "detone": detone,
        "destination": str(warehouse.root / spec.name),
        "dry_run": dry_run,
    }


def allocate(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    config: AllocationConfig = AllocationConfig(),
) -> None:
    """Upsert one universe's capped hierarchical risk parity weights for its latest window."""
    end = config.end or run_date - ONE_DAY
    fetches = bars.filter_valid_fetches(inputs["price_bars"], config.start, end)
    rules = WindowRules(
        lookback=config.window_days, min_history=config.min_history_days
    )
    schedule = WindowSchedule.trailing(bars.build_trading_calendar(fetches), rules)
    members = universes.get_universe_members(inputs["constituents"], config.universe)
    closes = select_last_window_closes(
        filter_to_member_symbols(fetches, members), schedule
    )

    weights = allocation.hrp_weights(
        ReturnPanel.build(closes, members, schedule), config.detone
    )
    capped_weights = allocation.cap_weights(weights, config.cap).withColumnRenamed(
        "uncapped", "hrp_weight"
    )
    warehouse.table(get_variant_spec(ALLOCATIONS, detone=config.detone)).merge(
        capped_weights
    )


def allocate_rolling(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    rules: WindowRules = WindowRules(),
    detone: bool = False,
    cap: float | None = None,
) -> DataFrame:
    """Store and return the central, peripheral and capped risk parity portfolios of every window.

    Raises:
        ValueError: If the cap is below the equal weight in any window. No data is written.
    """
    panel = build_rolling_panel(inputs, run_date, rules)
    capped_weights = allocation.cap_weights(allocation.hrp_weights(panel, detone), cap)
    holdings = allocation.network_portfolios(panel, detone=detone).unionByName(
        capped_weights.withColumn("portfolio", lit("hrp")), allowMissingColumns=True
    )
    table = warehouse.table(get_variant_spec(ROLLING_ALLOCATIONS, detone=detone))
    table.replace(holdings)
    return table.read()


def solve_risk_budgets(
    inputs: Inputs, run_date: date, rules: WindowRules = WindowRules()
) -> BudgetResult:
    """Solve for weights that meet the input risk budgets in every universe and rolling window."""
    panel = build_rolling_panel(inputs, run_date, rules)
    weights = checkpoint(allocation.risk_budget_weights(panel, inputs["risk_budgets"]))
    return BudgetResult(weights, allocation.unsolved_windows(weights))
