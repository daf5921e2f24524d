"""Jobs that process the prediction drop, either a directory tree or a table with one row per file.

Invalid files are skipped and reported. With ``strict``, they fail the job before it writes.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.times import ONE_DAY
from marketloom.operators import bars, metrics, prediction_files, predictions, returns
from marketloom.partitioning import filter_to_member_symbols, with_shuffle_hint
from marketloom.scratch import checkpoint
from marketloom.sources.csv_files import write_truth_snapshot
from marketloom.sources.drop_folder import read_drop
from marketloom.sources.tables import METRICS, PREDICTIONS, TRUTH
from marketloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DropResult:
    """A job's output rows and the audit records for rejected or skipped files."""

    rows: DataFrame
    problems: DataFrame


@dataclass(frozen=True)
class TrackerResult(DropResult):
    """Metric rows and the total prediction count across all universes."""

    total: int


@dataclass(frozen=True)
class IndexResult(DropResult):
    """Prediction keys and the price date range they require, if any. The end is exclusive."""

    fetch_from: date | None
    fetch_until: date | None


def audit_drop(
    spark: SparkSession, drop: DataFrame | str, run_time: datetime
) -> DataFrame:
    """Report each CSV file's resolved header names and whether it can be loaded."""
    records = prediction_files.parse_prediction_records(
        read_drop(spark, drop), run_time
    )
    return prediction_files.audit_files(records)


def read_predictions(
    spark: SparkSession, drop: DataFrame | str, run_time: datetime, strict: bool = False
) -> DropResult:
    """Parse the drop's files into the predictions table schema."""
    records = checkpoint(
        prediction_files.parse_prediction_records(read_drop(spark, drop), run_time)
    )
    problems = prediction_files.problem_files(records, strict)
    return DropResult(prediction_files.to_predictions(records), problems)


def load_predictions(
    drop: DataFrame | str,
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
) -> DropResult:
    """Append the drop's predictions to the predictions table."""
    parsed = read_predictions(warehouse.spark, drop, run_time, strict)
    warehouse.table(PREDICTIONS).append(parsed.rows)
    return parsed


def merge_predictions(
    drop: DataFrame | str,
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
) -> DropResult:
    """Upsert the drop into the predictions table so that resent files create no duplicates.

    The result holds the table's rows with their merge outcomes.
    """
    parsed = read_predictions(warehouse.spark, drop, run_time, strict)
    merged = warehouse.table(PREDICTIONS).merge_with_outcome(
        deduplicate_predictions(parsed.rows)
    )
    return DropResult(merged, parsed.problems)


def deduplicate_predictions(df: DataFrame) -> DataFrame:
    """Deduplicate predictions by key, keeping the maximum ``pred_log_ret``."""
    return df.groupBy(*PREDICTIONS.key).agg(F.max("pred_log_ret").alias("pred_log_ret"))


def track_models(
    spark: SparkSession,
    drop: DataFrame | str,
    run_time: datetime,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> TrackerResult:
    """Count the drop's predictions per universe, optionally appending to the metrics table."""
    parsed = read_predictions(spark, drop, run_time, strict)
    counts = checkpoint(metrics.prediction_counts(parsed.rows, run_time))
    if warehouse is not None:
        warehouse.table(METRICS).append(counts)
    total = counts.agg(F.sum("value")).first()[0] or 0
    return TrackerResult(counts, parsed.problems, int(total))


def index_predictions(
    spark: SparkSession,
    drop: DataFrame | str,
    lookback_days: int = predictions.PRICE_LOOKBACK_DAYS,
    strict: bool = False,
) -> IndexResult:
    """Return the drop's prediction keys and the price date range needed to score them."""
    records = checkpoint(prediction_files.parse_key_records(read_drop(spark, drop)))
    problems = prediction_files.problem_files(records, strict)
    keys = checkpoint(prediction_files.get_prediction_keys(records))
    fetch_range = predictions.compute_fetch_range(
        keys, lookback_days=lookback_days
    ).first()
    return IndexResult(keys, problems, fetch_range.fetch_from, fetch_range.fetch_until)


def backfill_prediction_truth(
    fetches: DataFrame,
    drop: DataFrame | str,
    snapshot_dir: str,
    warehouse: Warehouse | None = None,
    lookback_days: int = predictions.PRICE_LOOKBACK_DAYS,
    strict: bool = False,
) -> DropResult:
    """Append the realised return for each prediction key to the truth table and a CSV snapshot.

    Prices are read from ``lookback_days`` before the first prediction date. That date gets no
    return if the market was closed for the whole lookback, e.g. a Monday with the default value.
    """
    index = index_predictions(fetches.sparkSession, drop, lookback_days, strict)
    fetches_in_range = fetches.limit(0)
    if index.fetch_until is not None:
        fetches_in_range = bars.filter_valid_fetches(
            fetches, index.fetch_from, index.fetch_until - ONE_DAY
        )

    closes = filter_to_member_symbols(
        bars.get_current_closes(fetches_in_range), index.rows
    )
    realised_returns = returns.compute_strict_returns(
        closes, bars.build_trading_calendar(fetches_in_range)
    )
    matched = index.rows.join(with_shuffle_hint(realised_returns), ["symbol", "date"])
    truth = checkpoint(matched.select(*TRUTH.columns))
    if warehouse is not None:
        warehouse.table(TRUTH).append(truth)
    write_truth_snapshot(truth, snapshot_dir)
    return DropResult(truth, index.problems)
