"""Audit reports that explain discrepancies between computations of the same return."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    inline,
    lag,
    lit,
    struct,
    when,
)

from marketloom.functions.numbers import log_return
from marketloom.functions.times import ONE_DAY
from marketloom.operators.returns import daily_returns, compute_padded_returns
from marketloom.operators.trading_days import TradingCalendar


def compare_policies(closes: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Compute return counts and the mean absolute return per symbol and missing-close policy.

    The strict and skip_missing rows are subsets of the padded rows, so one pass counts all three.
    """

    def aggregate_policy(policy: str, has_row: Column, log_ret: Column) -> Column:
        arith_ret = when(has_row, col("arith_ret"))
        return struct(
            lit(policy).alias("policy"),
            count_if(has_row).alias("n_rows"),
            count(arith_ret).alias("n_arith"),
            count(when(has_row, log_ret)).alias("n_log"),
            avg(F.abs(arith_ret)).alias("mean_abs_ret"),
        )

    log_ret = col("log_ret")
    has_both_closes = col("close").isNotNull() & col("last_close").isNotNull()
    policy_stats = array(
        aggregate_policy("padded", lit(True), log_ret),
        aggregate_policy("strict", log_ret.isNotNull(), log_ret),
        aggregate_policy(
            "skip_missing", has_both_closes, log_return("close", "last_close")
        ),
    )
    symbol_stats = (
        compute_padded_returns(closes, calendar)
        .groupBy("symbol")
        .agg(policy_stats.alias("policies"))
    )
    return symbol_stats.select("symbol", inline("policies"))


def find_basis_differences(bars: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find bars whose raw and adjusted log returns differ, as they do on splits and dividends."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    returns = bars.filter((col("close") > 0) & (col("adj_close") > 0)).select(
        "date",
        "symbol",
        lag("date").over(symbol_window).alias("prev_date"),
        log_return("close", lag("close").over(symbol_window)).alias("raw_log_ret"),
        log_return("adj_close", lag("adj_close").over(symbol_window)).alias(
            "adj_log_ret"
        ),
    )
    difference = col("adj_log_ret") - col("raw_log_ret")
    return returns.filter(F.abs(difference) > tolerance).withColumn(
        "factor", exp(difference)
    )


def find_revisions(fetches: DataFrame, published_at: datetime) -> DataFrame:
    """Find daily returns before ``published_at`` that later fetches added, removed or changed."""
    last_date = published_at.astimezone(UTC).date() - ONE_DAY

    def build_snapshot(prefix: str, snapshot_fetches: DataFrame) -> DataFrame:
        value_cols = ("close", "prev_close", "log_ret")
        prefixed_cols = (col(name).alias(f"{prefix}_{name}") for name in value_cols)
        return daily_returns(snapshot_fetches, last=last_date).select(
            "date", "symbol", *prefixed_cols
        )

    old_snapshot = build_snapshot(
        "old", fetches.filter(col("fetched_at") < published_at)
    )
    change_type = (
        when(col("old_close").isNull(), "added")
        .when(col("new_close").isNull(), "removed")
        .when(col("old_close") != col("new_close"), "changed")
        .when(col("old_prev_close") != col("new_prev_close"), "changed")
    )
    return (
        old_snapshot.join(build_snapshot("new", fetches), ["symbol", "date"], "full")
        .withColumn("change", change_type)
        .filter(col("change").isNotNull())
        .select(
            "date",
            "symbol",
            "change",
            "old_close",
            "new_close",
            "old_log_ret",
            "new_log_ret",
        )
    )
