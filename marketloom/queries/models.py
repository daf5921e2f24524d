"""Queries that score, compare, calibrate and blend the models' stored predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import bars, learning, predictions, skill
from marketloom.plans import models
from marketloom.queries.common import (
    RUN_TIME,
    read_fetches,
    read_members,
    create_empty_warehouse,
)
from marketloom.scratch import new_scratch_path
from marketloom.sources.inputs import read_input
from marketloom.sources.tables import METRICS

# Start dates of the test periods, which are excluded from training.
FORECAST_TEST_START = date(2025, 7, 1)
CALIBRATION_TEST_START = date(2025, 10, 1)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run of each model for every date, universe and symbol."""
    return predictions.get_latest_runs(_stored(spark, data_dir))


def prediction_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest predictions to the realised returns of all members."""
    stored_predictions = _stored(spark, data_dir)
    fetches = read_fetches(spark, data_dir)
    return predictions.join_predictions_to_returns(
        stored_predictions, fetches, read_members(spark, data_dir)
    )


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the universe is predicted and can be scored, per model and day."""
    stored_predictions = _stored(spark, data_dir)
    daily_returns = predictions.compute_returns_for_predictions(
        stored_predictions, read_fetches(spark, data_dir)
    )
    return predictions.coverage(
        predictions.get_latest_runs(stored_predictions),
        read_members(spark, data_dir),
        daily_returns,
    )


def prediction_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's distinct symbol and symbol-day counts, by month and overall."""
    return predictions.estimate_distinct_counts(_stored(spark, data_dir))


def model_skill_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics and hit rate by universe and month."""
    return skill.compute_monthly_skill(_load_scored_pairs(spark, data_dir))


def model_skill_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each model's monthly scores and return the metrics table."""
    warehouse = create_empty_warehouse(spark)
    models.log_skill(
        _stored(spark, data_dir), read_fetches(spark, data_dir), warehouse, RUN_TIME
    )
    return warehouse.table(METRICS).read()


def model_skill_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's rolling 21-trading-day error and compare it with a zero forecast."""
    fetches = read_fetches(spark, data_dir)
    calendar = bars.build_trading_calendar(fetches)
    scored_pairs = predictions.scored_pairs(_stored(spark, data_dir), fetches, calendar)
    return skill.compute_rolling_skill(scored_pairs, calendar)


def model_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation of predictions and returns per model and universe."""
    return skill.compute_rank_correlation(_load_scored_pairs(spark, data_dir))


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models in a universe on their overlapping predictions."""
    return skill.compare_model_pairs(_load_scored_pairs(spark, data_dir))


def prediction_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised returns by prediction quintile for each model."""
    return skill.compute_quintile_returns(_load_scored_pairs(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration for each model and evaluate it on the test period."""
    return learning.calibrate(
        _load_scored_pairs(spark, data_dir), CALIBRATION_TEST_START
    )


def model_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the optimal ensemble weights for each universe's models."""
    return learning.fit_blend_weights(_load_scored_pairs(spark, data_dir))


def return_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline model and return its test-period predictions with realised returns."""
    fetches = read_fetches(spark, data_dir)
    forecast_dir = new_scratch_path(spark, "forecast")
    model = models.train_forecast(fetches, FORECAST_TEST_START, forecast_dir)
    if model is None:
        schema = "date date, symbol string, log_ret double, pred_log_ret double"
        return spark.createDataFrame([], schema)
    return models.deliver_forecast(
        model, fetches, FORECAST_TEST_START, f"{forecast_dir}/drop", RUN_TIME
    )


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_predictions")


def _load_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.scored_pairs(
        _stored(spark, data_dir), read_fetches(spark, data_dir)
    )
