"""Deduplicate the raw price feed, including restatements, to one bar per symbol and day."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    max_by,
    when,
)

from marketloom.functions.numbers import finite_or_null, safe_divide
from marketloom.functions.times import in_date_range, utc_date
from marketloom.operators.trading_days import TradingCalendar
from marketloom.packing import in_shares
from marketloom.partitioning import (
    exceeds_one_task,
    profile_symbol_skew,
    estimate_task_count,
)
from marketloom.settings import HISTORY_START, PRICE_CACHE_AGE

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")

_FETCH_KEY = ("symbol", "date", "fetched_at")
_SCALED_COLUMNS = ("open", "high", "low")


def filter_valid_fetches(
    fetches: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep fetches that have a symbol and a valid date, optionally within a date range."""
    is_valid = col("symbol").isNotNull() & (col("date") >= HISTORY_START)
    return fetches.filter(is_valid & in_date_range(first, last))


def build_trading_calendar(fetches: DataFrame) -> TradingCalendar:
    """Build a calendar of the days on which any symbol has a bar."""
    return TradingCalendar.of(filter_valid_fetches(fetches))


def get_current_bars(fetches: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest fetch per symbol and date, with NaN and infinite prices set to null.

    Fetches with the same timestamp are exact duplicates, so a per-column ``max_by`` still yields a
    consistent row. It also keeps this a hash aggregation, which pre-aggregates heavily polled
    symbols before the shuffle and allows column pruning. If the feed is already partitioned by
    columns derived from the symbol, pass them as ``partition_cols`` to avoid the shuffle.
    """
    prices = [
        finite_or_null(max_by(name, "fetched_at")).alias(name) for name in PRICE_COLUMNS
    ]
    return (
        filter_valid_fetches(fetches)
        .groupBy(*partition_cols, "date", "symbol")
        .agg(
            *prices,
            max_by("volume", "fetched_at").alias("volume"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )


def repartition_by_symbol(fetches: DataFrame) -> DataFrame:
    """Repartition the feed by symbol into bounded-size partitions, preserving its current bars.

    :func:`get_current_bars` and all later per-symbol steps reuse this partitioning. Heavily polled
    symbols are deduplicated before the shuffle. A feed that fits in one task is returned unchanged.
    """
    n_rows, is_skewed = profile_symbol_skew(fetches)
    if not exceeds_one_task(n_rows):
        return fetches
    n_partitions = estimate_task_count(fetches.sparkSession, n_rows)
    return _deduplicate_polled(fetches, is_skewed).repartition(n_partitions, "symbol")


def repartition_packed(fetches: DataFrame) -> DataFrame:
    """Like :func:`repartition_by_symbol`, but pack the rows so the shuffle uses far less disk.

    The added ``share`` column identifies the partition. Later steps avoid a shuffle by including
    it in their partition columns.
    """
    n_rows, is_skewed = profile_symbol_skew(fetches)
    n_partitions = estimate_task_count(fetches.sparkSession, n_rows)
    return in_shares(
        _deduplicate_polled(fetches, is_skewed), n_partitions, "symbol", _FETCH_KEY
    )


def _deduplicate_polled(fetches: DataFrame, is_skewed: Column) -> DataFrame:
    deduplicated = get_current_bars(fetches.filter(is_skewed))
    return fetches.filter(~is_skewed).select(*deduplicated.columns).union(deduplicated)


def get_current_closes(fetches: DataFrame, adjusted: bool = True) -> DataFrame:
    """Return ``date``, ``symbol`` and the adjusted or raw ``close`` of the current bars."""
    close = col("adj_close" if adjusted else "close")
    return get_current_bars(fetches).select("date", "symbol", close.alias("close"))


def get_closes_packed(fetches: DataFrame) -> DataFrame:
    """Return current adjusted closes via :func:`repartition_packed`, nulling other values first."""
    dtypes = dict(fetches.dtypes)
    unused = {
        name: lit(None).cast(dtypes[name])
        for name in (*_SCALED_COLUMNS, "close", "volume")
    }
    current = get_unscaled_bars(
        repartition_packed(fetches.withColumns(unused)), "share"
    )
    return current.select("share", "date", "symbol", "close")


def get_adjusted_bars(fetches: DataFrame) -> DataFrame:
    """Return the current bars with OHLC prices adjusted for splits and dividends."""
    return scale_prices(get_unscaled_bars(fetches))


def get_unscaled_bars(fetches: DataFrame, *partition_cols: str) -> DataFrame:
    """Return current bars with the adjusted ``close`` and a ``raw_close`` to scale other prices."""
    closes = col("close").alias("raw_close"), col("adj_close").alias("close")
    current = get_current_bars(fetches, *partition_cols)
    return current.select(
        *partition_cols, "date", "symbol", *_SCALED_COLUMNS, *closes, "volume"
    )


def scale_prices(bars: DataFrame) -> DataFrame:
    """Scale open, high and low from :func:`get_unscaled_bars` by the close's adjustment factor."""
    scaled = {
        name: safe_divide(col(name) * col("close"), "raw_close")
        for name in _SCALED_COLUMNS
    }
    return bars.withColumns(scaled).drop("raw_close")


def feed_quality(fetches: DataFrame) -> DataFrame:
    """Count duplicate, refetched, late and invalid raw rows per symbol.

    A large feed is repartitioned by symbol into bounded-size partitions. To avoid skew, heavily
    polled symbols are counted separately, in the same number of partitions split by fetch key.
    """
    n_rows, is_skewed = profile_symbol_skew(fetches)
    if not exceeds_one_task(n_rows):
        return _count_quality_issues(_flag_quality_issues(fetches))
    n_partitions = estimate_task_count(fetches.sparkSession, n_rows)
    unskewed = _flag_quality_issues(fetches.filter(~is_skewed)).repartition(
        n_partitions, "symbol"
    )
    skewed = _flag_quality_issues(fetches.filter(is_skewed)).repartition(
        n_partitions, *_FETCH_KEY
    )
    return _count_quality_issues(unskewed).union(_count_quality_issues(skewed))


def _flag_quality_issues(fetches: DataFrame) -> DataFrame:
    is_valid_date = coalesce(col("date") >= HISTORY_START, lit(False))
    close = finite_or_null(col("adj_close"))
    issue_flags = {
        "n_bad_dates": ~is_valid_date,
        "n_late": is_valid_date & (utc_date("fetched_at") > col("date")),
        "n_missing": close.isNull(),
        "n_not_positive": close <= 0,
        "n_bad_range": finite_or_null(col("high")) < finite_or_null(col("low")),
    }
    return fetches.withColumns(issue_flags).select(*_FETCH_KEY, *issue_flags)


def _count_quality_issues(flagged: DataFrame) -> DataFrame:
    flag_cols = [name for name in flagged.columns if name not in _FETCH_KEY]
    totals = [F.sum(name).alias(name) for name in flag_cols]
    per_fetch = flagged.groupBy(*_FETCH_KEY).agg(
        count("*").alias("n_rows"), *(count_if(name).alias(name) for name in flag_cols)
    )
    per_day = per_fetch.groupBy("symbol", "date").agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_fetches"), *totals
    )
    return per_day.groupBy("symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(col("n_rows") - col("n_fetches")).alias("n_repeats"),
        count_if(col("date").isNotNull() & (col("n_fetches") > 1)).alias(
            "n_refetched_days"
        ),
        *totals,
    )


def build_refresh_plan(
    bars: DataFrame,
    constituents: DataFrame,
    run_time: datetime,
    max_age: timedelta = PRICE_CACHE_AGE,
) -> DataFrame:
    """Mark each listed symbol's prices as fresh, stale or missing, and add a fetch start date."""
    cached = bars.groupBy("symbol").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(when(col("adj_close").isNotNull(), col("date"))).alias(
            "last_priced_date"
        ),
    )
    status = (
        when(col("last_fetched_at").isNull(), "missing")
        .when(col("last_fetched_at") < run_time - max_age, "stale")
        .otherwise("fresh")
    )
    first_unpriced = coalesce(date_add("last_priced_date", 1), lit(HISTORY_START))
    symbols = constituents.select("symbol").filter(col("symbol") != "").distinct()
    return (
        symbols.join(cached, "symbol", "left")
        .withColumn("status", status)
        .withColumn("fetch_from", when(col("status") != "fresh", first_unpriced))
    )
