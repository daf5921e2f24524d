"""Jobs that train the baseline model and log forecast skill metrics for all models."""

from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketloom.functions.times import ONE_DAY
from marketloom.operators import bars, learning, metrics, predictions, returns, skill
from marketloom.operators.learning import ForecastModel
from marketloom.scratch import checkpoint
from marketloom.sources.csv_files import write_prediction_files
from marketloom.sources.locations import new_version
from marketloom.sources.tables import METRICS
from marketloom.sources.warehouse import Warehouse

# Metadata for the baseline's prediction files. It covers the whole market, regardless of universe.
FORECAST_UNIVERSE = "MARKET"
FORECAST_MODEL = "autoregression"
FORECAST_VERSION = "v1"

_MODEL_SCHEMA = "intercept double, slope double"


def train_forecast(
    fetches: DataFrame, cutoff: date, model_dir: str
) -> ForecastModel | None:
    """Fit and save the baseline on returns before ``cutoff``. Return None if no examples exist."""
    history = bars.filter_valid_fetches(fetches, last=cutoff - ONE_DAY)
    calendar = bars.build_trading_calendar(history)
    daily_returns = returns.daily_returns(history, calendar=calendar)
    model = learning.fit_forecast(
        learning.build_forecast_examples(daily_returns, calendar)
    )
    if model is not None:
        coefficients = (lit(value).alias(name) for name, value in asdict(model).items())
        model_row = fetches.sparkSession.range(1, numPartitions=1).select(*coefficients)
        with new_version(fetches.sparkSession, model_dir, "forecast_model") as path:
            model_row.write.json(path)
    return model


def load_forecast(spark: SparkSession, model_dir: str) -> ForecastModel:
    """Load the model that :func:`train_forecast` saved in ``model_dir``."""
    return ForecastModel(
        *spark.read.json(f"{model_dir}/forecast_model", _MODEL_SCHEMA).first()
    )


def deliver_forecast(
    model: ForecastModel,
    fetches: DataFrame,
    start: date,
    drop_dir: str,
    run_time: datetime,
) -> DataFrame:
    """Predict returns from ``start`` onwards and write them to ``drop_dir`` as CSV files.

    Returns the predictions with the realised ``log_ret``. Reruns write only new or changed output.
    """
    calendar = bars.build_trading_calendar(fetches)
    daily_returns = returns.daily_returns(
        fetches, calendar.previous(start), calendar=calendar
    )
    examples = learning.build_forecast_examples(daily_returns, calendar)
    forecasts = checkpoint(model.predict(examples).drop("prev_log_ret"))
    _write_to_drop(forecasts, drop_dir, run_time)
    return forecasts


def deliver_next_day(
    model: ForecastModel,
    fetches: DataFrame,
    target_date: date,
    drop_dir: str,
    run_time: datetime,
) -> DataFrame:
    """Write and return predictions for ``target_date``, which does not need to have bars yet.

    Only symbols with a return on the feed's last trading day before ``target_date`` are predicted.
    """
    history = bars.filter_valid_fetches(fetches, last=target_date - ONE_DAY)
    calendar = bars.build_trading_calendar(history)
    features = returns.daily_returns(
        history, calendar.previous(target_date), calendar=calendar
    ).select(
        lit(target_date).alias("date"), "symbol", col("log_ret").alias("prev_log_ret")
    )
    forecasts = checkpoint(model.predict(features).drop("prev_log_ret"))
    _write_to_drop(forecasts, drop_dir, run_time)
    return forecasts


def log_skill(
    stored_predictions: DataFrame,
    fetches: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
) -> None:
    """Append monthly skill scores for the stored predictions to the metrics table."""
    monthly_skill = skill.compute_monthly_skill(
        predictions.scored_pairs(stored_predictions, fetches)
    )
    warehouse.table(METRICS).append(metrics.skill_metrics(monthly_skill, run_time))


def _write_to_drop(forecasts: DataFrame, drop_dir: str, run_time: datetime) -> None:
    metadata = {
        "model_name": lit(FORECAST_MODEL),
        "version": lit(FORECAST_VERSION),
        "run_timestamp": lit(run_time),
    }
    write_prediction_files(
        forecasts.withColumns(metadata), f"{drop_dir}/{FORECAST_UNIVERSE}"
    )
