"""Daily returns under the three missing-close policies.

For the closes 100, 110, missing and 121, the arithmetic and log returns are:

============  ===========  ===========  ===========  ===========
policy        100          110          missing      121
============  ===========  ===========  ===========  ===========
padded        null / null  0.1 / 0.095  0.0 / null   0.1 / null
strict        no row       0.1 / 0.095  no row       no row
skip_missing  no row       0.1 / 0.095  no row       0.1 / 0.095
============  ===========  ===========  ===========  ===========

``closes`` must have ``date``, ``symbol`` and ``close`` columns and be unique on date and symbol.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, when

from marketloom.functions.numbers import arith_return, log_return
from marketloom.operators.bars import (
    get_current_closes,
    build_trading_calendar,
    filter_valid_fetches,
)
from marketloom.operators.trading_days import TradingCalendar
from marketloom.partitioning import filter_to_member_symbols


def compute_gap_spanning_returns(closes: DataFrame) -> DataFrame:
    """Compute returns between each symbol's successive non-null closes, regardless of gaps."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    lagged_closes = closes.filter(col("close").isNotNull()).select(
        "date",
        "symbol",
        "close",
        lag("date").over(symbol_window).alias("prev_date"),
        lag("close").over(symbol_window).alias("prev_close"),
    )
    return lagged_closes.filter(col("prev_date").isNotNull()).withColumns(
        {
            "arith_ret": arith_return("close", "prev_close"),
            "log_ret": log_return("close", "prev_close"),
        }
    )


def compute_strict_returns(closes: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Compute returns between consecutive trading days, where both return types are defined."""
    return (
        compute_gap_spanning_returns(closes)
        .join(calendar.table(closes.sparkSession), ["date", "prev_date"], "left_semi")
        .filter(col("log_ret").isNotNull())
        .drop("prev_date")
    )


def compute_padded_returns(closes: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Compute returns for every symbol and trading day, including days without a bar.

    ``arith_ret`` uses forward-filled closes, while ``log_ret`` requires closes on two consecutive
    trading days. ``last_close`` is the latest close before the day. Any extra columns of
    ``closes`` are preserved, and are null on days without a bar.
    """
    return with_padded_returns(pad_closes(closes, calendar))


def pad_closes(
    closes: DataFrame, calendar: TradingCalendar, *partition_cols: str
) -> DataFrame:
    """Pad closes to every trading day, adding ``last_close`` and the prior day's ``prev_close``.

    ``partition_cols`` are columns determined by the symbol that already partition ``closes``.
    """
    symbol_window = Window.partitionBy(*partition_cols, "symbol").orderBy("day")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    is_consecutive = lag("day").over(symbol_window) == col("day") - 1
    bars = calendar.number(closes).withColumns(
        {
            "last_close": F.last("close", ignorenulls=True).over(preceding_window),
            "prev_close": when(is_consecutive, lag("close").over(symbol_window)),
        }
    )

    age = col("age")
    value_cols = [
        name
        for name in closes.columns
        if name not in (*partition_cols, "date", "symbol")
    ]
    return calendar.pad(bars, *partition_cols).select(
        *partition_cols,
        "date",
        "symbol",
        *(
            when(age == 0, col(name)).alias(name)
            for name in [*value_cols, "prev_close"]
        ),
        when(age == 0, col("last_close"))
        .when(age > 0, _filled_close())
        .alias("last_close"),
    )


def with_padded_returns(padded_closes: DataFrame) -> DataFrame:
    """Add returns to the output of :func:`pad_closes`. Works row-wise, under any partitioning."""
    return padded_closes.withColumns(
        {
            "arith_ret": arith_return(_filled_close(), "last_close"),
            "log_ret": log_return("close", "prev_close"),
        }
    ).drop("prev_close")


def _filled_close() -> Column:
    return coalesce("close", "last_close")


def daily_returns(
    fetches: DataFrame,
    first: date | None = None,
    last: date | None = None,
    calendar: TradingCalendar | None = None,
) -> DataFrame:
    """Compute strict returns on adjusted closes from the price feed.

    With a date range, only its bars and those of the preceding trading day are processed. Pass the
    feed's ``calendar``, if available, to avoid rebuilding it.
    """
    calendar = build_trading_calendar(fetches) if calendar is None else calendar
    if first is not None:
        first = calendar.previous(first)
    return compute_strict_returns(
        get_current_closes(filter_valid_fetches(fetches, first, last)), calendar
    )


def compute_member_returns(fetches: DataFrame, members: DataFrame) -> DataFrame:
    """Compute daily returns for member symbols, using a calendar built from all symbols."""
    return daily_returns(
        filter_to_member_symbols(fetches, members),
        calendar=build_trading_calendar(fetches),
    )
