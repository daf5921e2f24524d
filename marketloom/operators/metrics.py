"""Build metric log rows and compute trends from the log."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    lag,
    lead,
    lit,
    regexp_replace,
    struct,
)

from marketloom.functions.numbers import finite_or_null
from marketloom.operators.predictions import MODEL_KEY
from marketloom.sources.tables import METRICS

SERIES_KEY = ("universe", "metric", "window")


def prediction_counts(predictions: DataFrame, run_time: datetime) -> DataFrame:
    """Count predictions per universe, including duplicates, as the ``pred_count`` metric."""
    counts = predictions.groupBy("universe").agg(
        count("*").cast("double").alias("value")
    )
    metrics = counts.withColumns({"metric": lit("pred_count"), "window": lit("all")})
    return _with_run_metadata(metrics, run_time)


def skill_metrics(monthly_skill: DataFrame, run_time: datetime) -> DataFrame:
    r"""Unpivot monthly model scores into metrics named ``<score>:<model>:<version>``.

    Backslashes and colons in names are backslash-escaped, and null names are written as ``\N``.
    """

    def escape_name(column_name: str) -> Column:
        return coalesce(regexp_replace(column_name, r"[\\:]", r"\\$0"), lit(r"\N"))

    scores = monthly_skill.unpivot(
        ["universe", *MODEL_KEY, "month"], ["mae", "rmse", "hit_rate"], "score", "value"
    )
    metric_name = concat_ws(":", "score", *map(escape_name, MODEL_KEY))
    metrics = scores.withColumns(
        {"metric": metric_name, "window": date_format("month", "yyyy-MM")}
    )
    return _with_run_metadata(metrics, run_time)


def compute_trend(metric_log: DataFrame) -> DataFrame:
    """Return the latest value per series and run date, and its change since the prior run date."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("run_date")
    return (
        metric_log.dropna(subset=[*SERIES_KEY, "run_date"])
        .filter(finite_or_null(col("value")).isNotNull())
        .groupBy(*SERIES_KEY, "run_date")
        .agg(F.max(struct("run_timestamp", "value"))["value"].alias("value"))
        .withColumns(
            {
                "prev_run_date": lag("run_date").over(series_window),
                "change": col("value") - lag("value").over(series_window),
                "is_latest": lead("run_date").over(series_window).isNull(),
            }
        )
    )


def _with_run_metadata(metrics: DataFrame, run_time: datetime) -> DataFrame:
    metadata = {
        "run_date": lit(run_time.astimezone(UTC).date()),
        "run_timestamp": lit(run_time),
    }
    return metrics.withColumns(metadata).select(*METRICS.columns)
