"""Deduplicate stored predictions to their latest runs and join them to realised returns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from marketloom.functions.numbers import finite_or_null
from marketloom.functions.times import ONE_DAY, date_literal
from marketloom.operators.bars import build_trading_calendar
from marketloom.operators.returns import daily_returns
from marketloom.operators.trading_days import TradingCalendar, get_date_range
from marketloom.partitioning import (
    skew_join_members,
    find_skewed_symbols,
    filter_to_member_symbols,
    with_shuffle_hint,
    repartition_if_small,
)
from marketloom.settings import HISTORY_START

MODEL_KEY = ("model_name", "version")
PREDICTION_KEY = ("symbol", "date", "universe", *MODEL_KEY)

# Calendar days of prices to read before the first predicted date, to find its previous close.
PRICE_LOOKBACK_DAYS = 2

# Fallback lookback when no earlier trading day is known; long enough to span a market closure.
SAFE_LOOKBACK_DAYS = 10

# 2 ** 14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def get_latest_runs(predictions: DataFrame) -> DataFrame:
    """Return the latest valid run for each model, version, date, universe and symbol.

    A null run timestamp sorts as the oldest, and ties are broken by the highest prediction. Any
    extra columns come from the selected row.
    """
    order_cols = ["run_timestamp", "pred_log_ret"]
    extra_cols = [
        name
        for name in predictions.columns
        if name not in (*PREDICTION_KEY, *order_cols)
    ]
    return (
        repartition_if_small(predictions, "symbol", "date")
        .dropna(subset=["date", "universe", "symbol"])
        .filter(finite_or_null(col("pred_log_ret")).isNotNull())
        .groupBy(*PREDICTION_KEY)
        .agg(F.max(struct(*order_cols, *extra_cols)).alias("winner"))
        .select(*PREDICTION_KEY, "winner.*")
        .select(*predictions.columns)
    )


def compute_returns_for_predictions(
    predictions: DataFrame, fetches: DataFrame, calendar: TradingCalendar | None = None
) -> DataFrame:
    """Compute daily returns for the predictions' date range, usually a small part of history."""
    first_date, last_date = get_date_range(predictions)
    return daily_returns(fetches, first_date, last_date, calendar)


def join_realised_returns(predictions: DataFrame, returns: DataFrame) -> DataFrame:
    """Inner join predictions to realised returns and add the prediction ``error``."""
    return predictions.join(with_shuffle_hint(returns), ["symbol", "date"]).select(
        "*", _prediction_error()
    )


def scored_pairs(
    predictions: DataFrame, fetches: DataFrame, calendar: TradingCalendar | None = None
) -> DataFrame:
    """Join the latest prediction runs to realised returns computed from the price feed."""
    return join_realised_returns(
        get_latest_runs(predictions),
        compute_returns_for_predictions(predictions, fetches, calendar),
    )


def join_predictions_to_returns(
    predictions: DataFrame, fetches: DataFrame, members: DataFrame
) -> DataFrame:
    """Left join every member's daily log returns to the latest predictions.

    Most of the history predates the first prediction, so those rows bypass the join.
    """
    calendar = build_trading_calendar(fetches)
    skewed_symbols = find_skewed_symbols(members)
    fetches = filter_to_member_symbols(fetches, members)

    def compute_realised_returns(
        first_date: date | None, last_date: date | None
    ) -> DataFrame:
        member_returns = skew_join_members(
            daily_returns(fetches, first_date, last_date, calendar),
            members,
            skewed_symbols,
        )
        return member_returns.select("date", "universe", "symbol", "log_ret")

    first_prediction_date = max(
        get_date_range(predictions)[0] or HISTORY_START, HISTORY_START
    )
    earlier_returns = compute_realised_returns(None, first_prediction_date - ONE_DAY)
    joined_returns = (
        compute_realised_returns(first_prediction_date, None)
        .join(
            with_shuffle_hint(get_latest_runs(predictions)),
            ["symbol", "date", "universe"],
            "left",
        )
        .select(
            *earlier_returns.columns, *MODEL_KEY, "pred_log_ret", _prediction_error()
        )
    )
    return joined_returns.unionByName(earlier_returns, allowMissingColumns=True)


def coverage(
    latest_runs: DataFrame, members: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute universe coverage and the number of scorable predictions per model and date."""
    realised_keys = returns.select("date", "symbol", lit(True).alias("is_realised"))
    counts = (
        latest_runs.join(with_shuffle_hint(realised_keys), ["symbol", "date"], "left")
        .join(
            members.withColumn("is_member", lit(True)), ["universe", "symbol"], "left"
        )
        .groupBy("universe", *MODEL_KEY, "date")
        .agg(
            count("*").alias("n_predicted"),
            count("is_member").alias("n_covered"),
            count("is_realised").alias("n_realised"),
        )
    )
    universe_sizes = members.groupBy("universe").agg(count("*").alias("n_members"))
    return counts.join(universe_sizes, "universe", "left").select(
        "universe",
        *MODEL_KEY,
        "date",
        "n_predicted",
        zeroifnull("n_members").alias("n_members"),
        "n_covered",
        "n_realised",
        try_divide("n_covered", "n_members").alias("coverage"),
    )


def estimate_distinct_counts(predictions: DataFrame) -> DataFrame:
    """Estimate distinct symbols and symbol-days per model and month; a null month means all time.

    The all-time figures are unions of the monthly sketches, so the table is scanned only once.
    """
    monthly_sketches = (
        predictions.dropna(subset=["date", "symbol"])
        .groupBy(*MODEL_KEY, trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("symbol"), SKETCH_BITS).alias("symbols"),
            hll_sketch_agg(xxhash64("symbol", "date"), SKETCH_BITS).alias(
                "symbol_days"
            ),
        )
    )
    return (
        monthly_sketches.withColumn("month", explode(array("month", lit(None))))
        .groupBy(*MODEL_KEY, "month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("approx_symbols"),
            hll_sketch_estimate(hll_union_agg("symbol_days")).alias(
                "approx_symbol_days"
            ),
        )
    )


def compute_fetch_range(
    keys: DataFrame, *group_cols: str, lookback_days: int = PRICE_LOOKBACK_DAYS
) -> DataFrame:
    """Compute the price date range needed to score the keys, overall or by ``group_cols``.

    ``fetch_from`` is inclusive and ``fetch_until`` exclusive, as price feeds expect.
    """
    start = date_sub(F.min("date"), lookback_days)
    end = date_add(F.max("date"), 1)
    # Clamp to Python's date range, which sentinel dates such as 9999-12-31 would overflow.
    min_date = date_literal(date.min)
    max_date = date_literal(date.max)
    return keys.groupBy(*group_cols).agg(
        when(start < min_date, min_date).otherwise(start).alias("fetch_from"),
        when(end > max_date, max_date).otherwise(end).alias("fetch_until"),
    )


def build_fetch_plan(keys: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Build each symbol's fetch range, starting the trading day before its first predicted date."""
    fetch_ranges = compute_fetch_range(keys, "symbol", lookback_days=0)
    first_date = col("fetch_from")
    fallback_date = greatest(
        date_sub(first_date, SAFE_LOOKBACK_DAYS), date_literal(date.min)
    )
    prev_trading_date = calendar.date_of(calendar.count_before(first_date) - 1)
    return fetch_ranges.withColumn(
        "fetch_from", coalesce(prev_trading_date, fallback_date)
    )


def _prediction_error() -> Column:
    return (col("pred_log_ret") - col("log_ret")).alias("error")
