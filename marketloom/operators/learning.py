"""Small linear models fitted from sufficient statistics aggregated in Spark."""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lag,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from marketloom.operators.blocks import Columns, map_groups
from marketloom.operators.linear_systems import solve_by_joins
from marketloom.operators.predictions import MODEL_KEY
from marketloom.operators.skill import join_model_pairs
from marketloom.operators.trading_days import TradingCalendar
from marketloom.partitioning import with_shuffle_hint
from marketloom.scratch import saved
from marketloom.settings import get_models_per_task

# Partial sums are merged in nondeterministic order, so round coefficients for reproducible fits.
COEFFICIENT_DECIMALS = 10

# In exact arithmetic, conjugate gradient would converge in at most one iteration per model.
STEPS_PER_MODEL = 10


@dataclass(frozen=True)
class ForecastModel:
    """A first-order autoregression of daily log returns, pooled over all symbols."""

    intercept: float
    slope: float

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``pred_log_ret``, predicted from the previous day's return ``prev_log_ret``."""
        prediction = self.intercept + self.slope * col("prev_log_ret")
        return examples.withColumn("pred_log_ret", prediction)


def build_forecast_examples(returns: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Add the previous trading day's return as ``prev_log_ret``, dropping rows without one."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    lag_columns = {
        f"prev_{name}": lag(name).over(symbol_window) for name in ("date", "log_ret")
    }
    return (
        returns.withColumns(lag_columns)
        .join(calendar.table(returns.sparkSession), ["date", "prev_date"], "left_semi")
        .select("date", "symbol", "log_ret", "prev_log_ret")
    )


def fit_forecast(examples: DataFrame) -> ForecastModel | None:
    """Fit the model by least squares, or return None if there are no examples."""
    intercept, slope = examples.agg(
        coalesce(regr_intercept("log_ret", "prev_log_ret"), avg("log_ret")),
        coalesce(regr_slope("log_ret", "prev_log_ret"), lit(0.0)),
    ).first()
    if intercept is None:
        return None
    return ForecastModel(
        round(intercept, COEFFICIENT_DECIMALS), round(slope, COEFFICIENT_DECIMALS)
    )


def calibrate(pairs: DataFrame, test_from: date) -> DataFrame:
    """Fit a linear calibration per model before ``test_from`` and report RMSE on the rest."""
    is_train = col("date") < test_from
    train_pred, test_pred = (
        when(split, col("pred_log_ret")) for split in (is_train, ~is_train)
    )
    test_actual = when(~is_train, col("log_ret"))
    intercept = regr_intercept("log_ret", train_pred)
    slope = regr_slope("log_ret", train_pred)
    return (
        pairs.dropna(subset=list(MODEL_KEY))
        .groupBy(*MODEL_KEY)
        .agg(
            count(train_pred).alias("n_train"),
            count(test_pred).alias("n_test"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            sqrt(avg((test_pred - test_actual) ** 2)).alias("raw_rmse"),
            _line_rmse(intercept, slope, test_pred, test_actual).alias(
                "calibrated_rmse"
            ),
            (F.min(train_pred) < F.max(train_pred)).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )


def fit_blend_weights(pairs: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Fit ridge weights to blend each universe's models, treating missing predictions as zero.

    Spark aggregates the normal equations, so tasks get one row per model pair, not raw predictions.
    Universes that exceed the per-task model limit are solved with joins, with the same result.
    """
    equations = saved(
        join_model_pairs(pairs, "pred_log_ret", with_itself=True)
        .groupBy("universe", "model_a", "version_a", "model_b", "version_b")
        .agg(
            count("*").alias("n_pairs"),
            F.sum(col("pred_log_ret_a") * col("pred_log_ret_b")).alias("products"),
            F.sum(col("pred_log_ret_a") * col("log_ret")).alias("with_outcome"),
        )
    )
    model_counts = (
        equations.filter(_model_key("a") == _model_key("b")).groupBy("universe").count()
    )
    large_universes = with_shuffle_hint(
        model_counts.filter(col("count") > get_models_per_task(pairs.sparkSession))
    )
    (max_models,) = large_universes.agg(F.max("count")).first()
    if max_models is None:
        return _blend_in_tasks(equations, penalty)
    small_systems, large_systems = (
        equations.join(large_universes, "universe", how)
        for how in ("left_anti", "left_semi")
    )
    large_system_weights = _blend_by_joins(
        large_systems, penalty, max_steps=STEPS_PER_MODEL * max_models
    )
    return _blend_in_tasks(small_systems, penalty).unionByName(large_system_weights)


def _model_key(side: str) -> Column:
    return array(f"model_{side}", f"version_{side}")


def _blend_in_tasks(equations: DataFrame, penalty: float) -> DataFrame:
    def solve(sums: pa.Table) -> Columns:
        keys_a, keys_b = (
            zip(sums[f"model_{side}"].to_pylist(), sums[f"version_{side}"].to_pylist())
            for side in "ab"
        )
        model_ids: dict[tuple[str, str], int] = {}
        rows, columns = (
            np.array([model_ids.setdefault(key, len(model_ids)) for key in keys])
            for keys in (keys_a, keys_b)
        )
        gram = np.zeros((len(model_ids), len(model_ids)))
        moments = np.zeros(len(model_ids))
        is_diagonal = rows == columns
        gram[rows, columns] = gram[columns, rows] = sums["products"]
        moments[rows[is_diagonal]] = sums["with_outcome"].filter(is_diagonal)
        weights = np.linalg.solve(gram + penalty * np.eye(len(gram)), moments)
        return [
            *sums.filter(is_diagonal).select(["model_a", "version_a", "n_pairs"]),
            weights[rows[is_diagonal]],
        ]

    schema = "model_name string, version string, n_pairs bigint, weight double"
    return map_groups(equations, ["universe"], solve, schema)


def _blend_by_joins(equations: DataFrame, penalty: float, max_steps: int) -> DataFrame:
    is_diagonal = _model_key("a") == _model_key("b")
    system_columns = {
        "system": col("universe"),
        "row": _model_key("a"),
        "column": _model_key("b"),
        "entry": col("products") + when(is_diagonal, penalty).otherwise(0),
        "target": col("with_outcome"),
    }
    upper = equations.withColumns(system_columns)
    lower = upper.filter(~is_diagonal).withColumns(
        {"row": _model_key("b"), "column": _model_key("a")}
    )
    matrices = saved(upper.union(lower).select("system", "row", "column", "entry"))
    diagonal = upper.filter(is_diagonal)
    weights = solve_by_joins(
        matrices, diagonal.select("system", "row", "target"), max_steps
    )
    return diagonal.join(with_shuffle_hint(weights), ["system", "row"]).selectExpr(
        "universe",
        "model_a AS model_name",
        "version_a AS version",
        "n_pairs",
        "solution AS weight",
    )


def _line_rmse(intercept: Column, slope: Column, x: Column, y: Column) -> Column:
    """Compute the RMSE of a linear fit from the moments of ``x, y``, avoiding a second pass."""
    bias = intercept + slope * avg(x) - avg(y)
    residual_variance = slope**2 * var_pop(x) - 2 * slope * covar_pop(x, y) + var_pop(y)
    return sqrt(bias**2 + greatest(residual_variance, lit(0.0)))
