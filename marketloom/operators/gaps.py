"""Detect and fill gaps in a symbol's prices. A close counts as observed only if it is positive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, row_number, when

from marketloom.operators.trading_days import TradingCalendar
from marketloom.settings import MAX_FILL_DAYS, MIN_HISTORY_DAYS


def with_min_history(closes: DataFrame, min_days: int = MIN_HISTORY_DAYS) -> DataFrame:
    """Number each symbol's observed closes as ``n_closes``, keeping ``n_closes >= min_days``."""
    n_closes = (
        row_number().over(Window.partitionBy("symbol").orderBy("date")).cast("long")
    )
    return (
        _filter_observed(closes)
        .withColumn("n_closes", n_closes)
        .filter(col("n_closes") >= min_days)
    )


def forward_fill(
    closes: DataFrame, calendar: TradingCalendar, max_fill: int = MAX_FILL_DAYS
) -> DataFrame:
    """Forward-fill every trading day from a symbol's first close, adding each close's ``age``.

    The close is null once it is more than ``max_fill`` trading days old.
    """
    padded = calendar.pad(calendar.number(_filter_observed(closes))).filter(
        col("age") >= 0
    )
    close = when(col("age") <= max_fill, col("close"))
    return padded.select("date", "symbol", close.alias("close"), "age")


def find_price_gaps(
    closes: DataFrame, calendar: TradingCalendar, max_fill: int = MAX_FILL_DAYS
) -> DataFrame:
    """Find each run of trading days without an observed close, after the symbol's first close."""
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    next_day = lead("day", default=len(calendar)).over(symbol_window)
    n_days = col("next_day") - col("day") - 1
    return (
        calendar.number(_filter_observed(closes))
        .withColumn("next_day", next_day)
        .filter(n_days > 0)
        .select(
            "symbol",
            calendar.date_of(col("day") + 1).alias("gap_start"),
            calendar.date_of(col("next_day") - 1).alias("gap_end"),
            n_days.alias("n_days"),
            (n_days > max_fill).alias("too_long"),
            (col("next_day") == len(calendar)).alias("still_open"),
        )
    )


def _filter_observed(closes: DataFrame) -> DataFrame:
    return closes.filter(col("close") > 0)
