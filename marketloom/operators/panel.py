"""The panel of returns by universe and window, from which risk and networks are computed."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marketloom.operators.universes import span_covers
from marketloom.operators.windows import (
    WindowSchedule,
    build_member_histories,
    build_symbol_windows,
)
from marketloom.partitioning import (
    skew_join_members,
    find_skewed_symbols,
    with_shuffle_hint,
)
from marketloom.scratch import checkpoint
from marketloom.settings import MIN_NETWORK_SYMBOLS

# Identifies one universe in one window. The key also includes its eligible symbol count.
WINDOW_KEY = ("universe", "window_end", "n_symbols")


@dataclass(frozen=True)
class WindowRows:
    """Rows keyed by ``WINDOW_KEY``, with lower and upper bounds on their ``n_symbols``.

    Knowing the bounds up front lets operators omit the steps for very wide windows from the query
    plan when there are none.
    """

    rows: DataFrame
    narrowest: int
    widest: int

    def by_size(
        self,
        limit: int,
        narrow_fn: Callable[[Self], DataFrame],
        wide_fn: Callable[[Self], DataFrame],
    ) -> DataFrame:
        """Apply ``narrow_fn`` to windows of up to ``limit`` symbols and ``wide_fn`` to the rest."""
        if self.widest <= limit:
            return narrow_fn(self)
        if self.narrowest > limit:
            return wide_fn(self)
        within_limit = col("n_symbols") <= limit
        narrow = replace(self, rows=self.rows.filter(within_limit), widest=limit)
        wide = replace(self, rows=self.rows.filter(~within_limit), narrowest=limit + 1)
        return narrow_fn(narrow).unionByName(wide_fn(wide))

    def same_windows(self, df: DataFrame) -> DataFrame:
        """Filter rows keyed by ``WINDOW_KEY`` to the size range selected by :meth:`by_size`."""
        return df.filter(col("n_symbols").between(self.narrowest, self.widest))


@dataclass(frozen=True)
class ReturnPanel(WindowRows):
    """The eligible symbols of every analysed window, used by all risk and network operators.

    ``rows`` holds only ``WINDOW_KEY`` and ``symbol``. Returns are stored once per symbol in
    ``series``, shared across universes and overlapping windows, and joined as late as possible.
    """

    series: DataFrame
    schedule: WindowSchedule
    hot: dict[str, int]

    @classmethod
    def build(
        cls, closes: DataFrame, members: DataFrame, schedule: WindowSchedule
    ) -> Self:
        """Compute and checkpoint the panel.

        ``members`` holds either distinct ``universe`` and ``symbol`` pairs or merged membership
        spans. With spans, each window includes the symbols that were members on its last day.
        """
        histories = checkpoint(build_member_histories(closes, members, schedule))
        skewed_symbols = find_skewed_symbols(members)
        eligible = build_symbol_windows(histories, schedule).filter("eligible")
        window_members = skew_join_members(
            eligible.select("symbol", "window_end"), members, skewed_symbols
        )
        if "valid_from" in members.columns:
            window_members = window_members.filter(span_covers("window_end"))
        symbol_counts = (
            window_members.groupBy("universe", "window_end")
            .agg(count("*").cast("int").alias("n_symbols"))
            .filter(col("n_symbols") >= MIN_NETWORK_SYMBOLS)
        )
        rows = checkpoint(
            window_members.join(symbol_counts, ["universe", "window_end"]).select(
                *WINDOW_KEY, "symbol"
            )
        )
        max_symbols = rows.agg(F.max("n_symbols")).first()[0] or MIN_NETWORK_SYMBOLS
        series = histories.select("symbol", "returns")
        return cls(
            rows, MIN_NETWORK_SYMBOLS, max_symbols, series, schedule, skewed_symbols
        )

    def vectors(self) -> DataFrame:
        """Return the panel's rows joined with their ``returns``."""
        return self.with_returns(self.rows)

    def with_returns(self, df: DataFrame) -> DataFrame:
        """Add an array of each symbol's log ``returns`` within the window."""
        return self._with_series(df).withColumn(
            "returns", self.schedule.inside("returns")
        )

    def with_later_returns(self, df: DataFrame) -> DataFrame:
        """Add an array of each symbol's log ``returns`` over the window's holding period."""
        return self._with_series(df).withColumn(
            "returns", self.schedule.after("returns")
        )

    def _with_series(self, df: DataFrame) -> DataFrame:
        return skew_join_members(with_shuffle_hint(self.series), df, self.hot)
