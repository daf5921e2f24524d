"""Rolling window schedules, per-window statistics and symbol eligibility checks."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    sqrt,
)

from marketloom.functions import series
from marketloom.functions.matrices import to_list_array
from marketloom.functions.times import ONE_DAY, in_date_range
from marketloom.operators.bars import get_current_closes
from marketloom.operators.trading_days import TradingCalendar
from marketloom.partitioning import map_symbol_batches, filter_to_member_symbols
from marketloom.scratch import checkpoint
from marketloom.settings import MIN_NETWORK_SYMBOLS, TRADING_DAYS_PER_YEAR, WindowRules

_HISTORY_SCHEMA = (
    "symbol string, returns array<double>, windows array<struct<n_closes_so_far int,"
    " n_observed int, long_gap boolean, flat boolean, n_returns int, variance double>>"
)


@dataclass(frozen=True)
class WindowSchedule:
    """Fixed-length windows, defined by their start indices in the trading calendar."""

    calendar: TradingCalendar
    rules: WindowRules
    first_days: range

    @classmethod
    def rolling(cls, calendar: TradingCalendar, rules: WindowRules) -> Self:
        """Schedule all complete windows from the second day on, as the first has no return."""
        return cls(
            calendar, rules, range(1, len(calendar) - rules.lookback + 1, rules.step)
        )

    @classmethod
    def trailing(cls, calendar: TradingCalendar, rules: WindowRules) -> Self:
        """Schedule one window ending on the last day, or none if the calendar is too short."""
        return cls(calendar, rules, range(len(calendar) - rules.lookback + 1)).latest()

    def latest(self) -> Self:
        """Return a schedule containing only the last window."""
        return replace(self, first_days=self.first_days[-1:])

    def ends(self) -> TradingCalendar:
        """Return a calendar of the window end dates."""
        end_indices = (start + self.rules.lookback - 1 for start in self.first_days)
        return TradingCalendar(tuple(self.calendar.days[i] for i in end_indices))

    def each_window(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``window_end``."""
        return df.withColumn("window_end", explode(self.ends().as_array()))

    def index(self) -> Column:
        """Return the zero-based window index for the row's ``window_end``."""
        return (array_position(self.ends().as_array(), col("window_end")) - 1).cast(
            "int"
        )

    def first_day(self) -> Column:
        """Return the calendar index at which the row's window starts."""
        return self.first_days.start + self.index() * self.first_days.step

    def inside(self, array_col: str) -> Column:
        """Slice a daily array column to the row's window."""
        return F.slice(array_col, self.first_day() + 1, self.rules.lookback)

    def after(self, array_col: str) -> Column:
        """Slice a daily array column to the holding period that follows the row's window."""
        return F.slice(
            array_col, self.first_day() + self.rules.lookback + 1, self.rules.step
        )

    def holding_days(self, spark: SparkSession, calendar: TradingCalendar) -> DataFrame:
        """Return each ``date`` and ``prev_date`` in the holding period of every ``window_end``.

        ``calendar`` may extend past the schedule's own calendar.
        """
        day_offset = col("day") - self.first_day() - self.rules.lookback + 1
        days = self.each_window(calendar.table(spark)).where(
            day_offset.between(1, self.rules.step)
        )
        return days.drop("day")


def select_last_window_closes(
    fetches: DataFrame, schedule: WindowSchedule
) -> DataFrame:
    """Select the current closes needed to compute eligibility and returns for the last window.

    Reads the window plus the preceding days from which a close can be forward-filled into it.
    Older closes are read only for symbols with no close by the window start or too little history.
    """
    if not schedule.first_days:
        return get_current_closes(fetches.limit(0))
    days = schedule.calendar.days
    rules = schedule.rules
    first_day = schedule.first_days[-1]
    cutoff = days[max(first_day - 1 - rules.max_fill, 0)]
    recent_closes = checkpoint(
        get_current_closes(fetches.where(in_date_range(cutoff, None))).where(
            "close > 0"
        )
    )
    n_closes = F.count("*")
    starts_late = F.min("date") > days[first_day]
    needs_history = (n_closes >= rules.min_observed) & (
        starts_late | (n_closes < rules.min_history)
    )
    symbols_needing_history = (
        recent_closes.groupBy("symbol")
        .agg(needs_history.alias("in_doubt"))
        .where("in_doubt")
    )
    older_fetches = filter_to_member_symbols(
        fetches.where(in_date_range(None, cutoff - ONE_DAY)), symbols_needing_history
    )
    return recent_closes.unionByName(get_current_closes(older_fetches))


def build_symbol_histories(closes: DataFrame, schedule: WindowSchedule) -> DataFrame:
    """Build one row per symbol with its daily log ``returns`` and statistics for all ``windows``.

    Returns use closes filled as in ``gaps.forward_fill``. By default each day falls in twelve
    windows, so statistics are computed on NumPy views of each series to avoid duplicating rows.
    """
    calendar = schedule.calendar
    rules = schedule.rules

    def compute_histories(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols = batch["symbol"].dictionary_encode()
        prices = np.full((len(symbols.dictionary), len(calendar)), np.nan)
        prices[symbols.indices.to_numpy(), batch["day"].to_numpy()] = batch[
            "close"
        ].to_numpy()
        returns, unfilled = series.filled_log_returns(prices, rules.max_fill)
        stats = series.window_statistics(
            prices, returns, unfilled, schedule.first_days, rules.lookback
        )
        windows = pa.StructArray.from_arrays(
            [stat.ravel() for stat in stats.values()], list(stats)
        )
        return pa.record_batch(
            {
                "symbol": symbols.dictionary,
                "returns": to_list_array(
                    pa.array(returns.ravel(), from_pandas=True), len(prices)
                ),
                "windows": to_list_array(windows, len(prices)),
            }
        )

    valid_closes = closes.where((col("close") > 0) & lit(len(schedule.first_days) > 0))
    return map_symbol_batches(
        calendar.number(valid_closes).drop("date"), compute_histories, _HISTORY_SCHEMA
    )


def build_member_histories(
    closes: DataFrame, members: DataFrame, schedule: WindowSchedule
) -> DataFrame:
    """Run :func:`build_symbol_histories` on the symbols that belong to any universe."""
    return build_symbol_histories(
        closes.join(members.select("symbol"), "symbol", "left_semi"), schedule
    )


def build_symbol_windows(histories: DataFrame, schedule: WindowSchedule) -> DataFrame:
    """Build one row per symbol and window with statistics, ``returns`` and an ``eligible`` flag.

    Eligibility requires enough observed closes, no gap too long to fill, and a non-constant price.
    """
    is_eligible = (
        (col("n_observed") >= schedule.rules.min_observed)
        & (col("n_closes_so_far") >= schedule.rules.min_history)
        & ~col("long_gap")
        & ~col("flat")
    )
    window_end = schedule.ends().date_of("index").alias("window_end")
    return (
        histories.select(
            "symbol", "returns", posexplode("windows").alias("index", "statistics")
        )
        .select(window_end, "symbol", "statistics.*", "returns")
        .withColumns({"eligible": is_eligible, "returns": schedule.inside("returns")})
    )


def build_member_windows(
    histories: DataFrame, members: DataFrame, schedule: WindowSchedule
) -> DataFrame:
    """Return the :func:`build_symbol_windows` checks for all members, even those with no closes."""
    defaults = {"n_observed": 0, "long_gap": False, "flat": True, "eligible": False}
    return (
        schedule.each_window(members)
        .join(
            build_symbol_windows(histories, schedule), ["symbol", "window_end"], "left"
        )
        .select("universe", "window_end", "symbol", *defaults)
        .fillna(defaults)
    )


def check_universe_eligibility(
    member_windows: DataFrame, schedule: WindowSchedule
) -> DataFrame:
    """Check the :func:`build_member_windows` output for enough symbols per universe and window."""
    rules = schedule.rules
    counts = {
        "n_members": F.count("*"),
        "n_covered": count_if(col("n_observed") >= rules.min_observed),
        "n_eligible": count_if("eligible"),
    }
    return (
        member_windows.groupBy("universe", "window_end")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(
            "universe",
            schedule.index().alias("window_index"),
            schedule.calendar.date_of(schedule.first_day()).alias("window_start"),
            "window_end",
            *counts,
            (col("n_eligible") >= rules.min_symbols).alias("meets_floor"),
            (col("n_eligible") >= MIN_NETWORK_SYMBOLS).alias("analysed"),
        )
    )


def compute_volatility(histories: DataFrame, schedule: WindowSchedule) -> DataFrame:
    """Compute daily variance and annualised volatility per eligible symbol and window.

    Missing returns are imputed with the mean, consistent with the covariance calculation.
    """
    volatility = sqrt(TRADING_DAYS_PER_YEAR * col("variance")).alias("volatility")
    eligible_windows = build_symbol_windows(histories, schedule).where("eligible")
    return eligible_windows.select(
        "window_end", "symbol", "n_returns", "variance", volatility
    )
