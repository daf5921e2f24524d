"""Metrics that evaluate models against realised returns.

``pairs`` are latest predictions with realised returns, from ``predictions.join_realised_returns``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    sqrt,
    trunc,
    try_divide,
    var_pop,
)

from marketloom.functions.numbers import same_sign
from marketloom.operators.groups import Groups
from marketloom.operators.predictions import MODEL_KEY
from marketloom.operators.trading_days import TradingCalendar
from marketloom.scratch import checkpoint

SERIES_KEY = ("universe", *MODEL_KEY)


def compute_daily_skill(pairs: DataFrame) -> DataFrame:
    """Compute mean absolute error and directional hit count per universe, model and date."""
    return pairs.groupBy(*SERIES_KEY, "date").agg(
        count("*").alias("n_pairs"),
        avg(F.abs("error")).alias("mae"),
        count_if(same_sign("pred_log_ret", "log_ret")).alias("n_hits"),
    )


def compute_monthly_skill(pairs: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and directional hit rate per universe, model and month."""
    return pairs.groupBy(*SERIES_KEY, trunc("date", "month").alias("month")).agg(
        count("*").alias("n_pairs"),
        avg(F.abs("error")).alias("mae"),
        sqrt(avg(col("error") ** 2)).alias("rmse"),
        avg(same_sign("pred_log_ret", "log_ret").cast("double")).alias("hit_rate"),
    )


def compute_rolling_skill(
    pairs: DataFrame, calendar: TradingCalendar, window_days: int = 21
) -> DataFrame:
    """Compute RMSE over the trailing trading days, and its ratio to a zero-forecast baseline."""
    daily_totals = pairs.groupBy(*SERIES_KEY, "date").agg(
        count("*").alias("pairs"),
        F.sum(col("error") ** 2).alias("squared_errors"),
        F.sum(col("log_ret") ** 2).alias("squared_returns"),
    )
    rolling_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("day").rangeBetween(1 - window_days, 0)
    )
    n_pairs, sum_squared_errors, sum_squared_returns = (
        F.sum(name).over(rolling_window)
        for name in ("pairs", "squared_errors", "squared_returns")
    )
    return calendar.number(daily_totals).select(
        *SERIES_KEY,
        "date",
        count("*").over(rolling_window).alias("n_days"),
        n_pairs.alias("n_pairs"),
        sqrt(sum_squared_errors / n_pairs).alias("rmse"),
        sqrt(try_divide(sum_squared_errors, sum_squared_returns)).alias(
            "relative_rmse"
        ),
    )


def compute_rank_correlation(pairs: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute Spearman correlation of predicted and realised returns per universe, model and date."""
    gross_return = (col("close") / col("prev_close")).alias("growth")
    ranked = checkpoint(pairs.select(*SERIES_KEY, "date", "pred_log_ret", gross_return))
    daily_groups = Groups.measure(ranked, [*SERIES_KEY, "date"])
    mean_rank = (col("first_rank") + col("last_rank")) / 2
    for rank_col, value_col in (("predicted", "pred_log_ret"), ("realised", "growth")):
        ranked = daily_groups.ranked(ranked, value_col).withColumn(rank_col, mean_rank)
    # The built-in correlation raises an error if either column has zero variance.
    stddev_product = sqrt(var_pop("predicted") * var_pop("realised"))
    correlation = try_divide(covar_pop("predicted", "realised"), stddev_product)
    return (
        ranked.groupBy(*SERIES_KEY, "date")
        .agg(count("*").alias("n_pairs"), F.round(correlation, 9).alias("rank_corr"))
        .filter(col("n_pairs") >= min_pairs)
    )


def compute_quintile_returns(pairs: DataFrame) -> DataFrame:
    """Compute mean daily returns of equal-weight quintile portfolios, by ascending prediction."""
    checkpointed_pairs = checkpoint(
        pairs.select(*SERIES_KEY, "date", "symbol", "pred_log_ret", "arith_ret")
    )
    daily_groups = Groups.measure(checkpointed_pairs, [*SERIES_KEY, "date"])
    quintile = (1 + floor((col("first_rank") - 1) * 5 / col("n"))).cast("int")
    daily_returns = (
        daily_groups.with_totals(
            daily_groups.ranked(checkpointed_pairs, "pred_log_ret", "symbol"),
            n=count("*"),
        )
        .filter(col("n") >= 5)
        .groupBy(*SERIES_KEY, "date", quintile.alias("quintile"))
        .agg(count("*").alias("n_pairs"), avg("arith_ret").alias("mean_ret"))
    )
    return daily_returns.groupBy(*SERIES_KEY, "quintile").agg(
        count("*").alias("n_days"),
        F.sum("n_pairs").alias("n_pairs"),
        avg("mean_ret").alias("mean_ret"),
    )


def join_model_pairs(
    pairs: DataFrame, *value_cols: str, with_itself: bool = False
) -> DataFrame:
    """Self-join predictions on symbol, date and universe to pair models with non-null keys.

    The model columns and ``value_cols`` get the suffixes ``_a`` and ``_b``, with model ``_a``
    sorting first, and share the realised ``log_ret``. Each join key has one row per model, so
    neither a large universe nor a frequently predicted symbol skews the join.
    """
    join_keys = ["symbol", "date", "universe", "log_ret"]

    def select_with_suffix(suffix: str) -> DataFrame:
        return pairs.dropna(subset=list(MODEL_KEY)).select(
            *join_keys,
            col("model_name").alias(f"model_{suffix}"),
            *(col(name).alias(f"{name}_{suffix}") for name in ("version", *value_cols)),
        )

    model_a, model_b = (
        array(f"model_{suffix}", f"version_{suffix}") for suffix in "ab"
    )
    return (
        select_with_suffix("a")
        .join(select_with_suffix("b"), join_keys)
        .filter(model_a <= model_b if with_itself else model_a < model_b)
    )


def compare_model_pairs(pairs: DataFrame) -> DataFrame:
    """Compare each pair of models in a universe on the dates and symbols that both predicted."""
    abs_error_a = F.abs("error_a")
    abs_error_b = F.abs("error_b")
    return (
        join_model_pairs(pairs, "error")
        .groupBy("universe", "model_a", "version_a", "model_b", "version_b")
        .agg(
            count("*").alias("n_common"),
            avg(abs_error_a).alias("mae_a"),
            avg(abs_error_b).alias("mae_b"),
            count_if(abs_error_a < abs_error_b).alias("wins_a"),
            count_if(abs_error_b < abs_error_a).alias("wins_b"),
        )
    )
