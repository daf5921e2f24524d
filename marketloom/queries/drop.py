"""Queries over the prediction files in the drop folder."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import bars, prediction_files, predictions
from marketloom.plans import drop
from marketloom.queries.common import (
    RUN_TIME,
    read_fetches,
    create_seeded_warehouse,
    create_empty_warehouse,
)
from marketloom.scratch import checkpoint, new_scratch_path
from marketloom.sources.inputs import read_input
from marketloom.sources.tables import METRICS, PREDICTIONS, TRUTH


def prediction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's resolved header names and whether it can be loaded."""
    return drop.audit_drop(
        spark, _read_prediction_files(spark, data_dir), RUN_TIME
    ).drop("modified_at")


def predictions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prediction files into an empty warehouse and return the predictions table."""
    warehouse = create_empty_warehouse(spark)
    drop.load_predictions(_read_prediction_files(spark, data_dir), warehouse, RUN_TIME)
    return warehouse.table(PREDICTIONS).read()


def predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the files into the stored predictions and return each row with its merge outcome."""
    warehouse = create_seeded_warehouse(spark, data_dir, PREDICTIONS)
    return drop.merge_predictions(
        _read_prediction_files(spark, data_dir), warehouse, RUN_TIME
    ).rows


def model_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the files' prediction counts per universe and return the metrics table."""
    warehouse = create_empty_warehouse(spark)
    drop.track_models(
        spark, _read_prediction_files(spark, data_dir), RUN_TIME, warehouse
    )
    return warehouse.table(METRICS).read()


def prediction_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates, symbols and universes in the prediction files."""
    return drop.index_predictions(spark, _read_prediction_files(spark, data_dir)).rows


def prediction_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of prices to fetch per symbol to score the prediction files."""
    records = checkpoint(
        prediction_files.parse_key_records(_read_prediction_files(spark, data_dir))
    )
    calendar = bars.build_trading_calendar(read_fetches(spark, data_dir))
    return predictions.build_fetch_plan(
        prediction_files.get_prediction_keys(records).dropna(), calendar
    )


def prediction_truth_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill realised returns for all predictions in the files and return the truth table."""
    warehouse = create_empty_warehouse(spark)
    snapshot_path = new_scratch_path(spark, "snapshot")
    fetches = read_fetches(spark, data_dir)
    files = _read_prediction_files(spark, data_dir)
    drop.backfill_prediction_truth(fetches, files, snapshot_path, warehouse)
    return warehouse.table(TRUTH).read()


def _read_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prediction_files")
