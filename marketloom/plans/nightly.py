"""The nightly job that updates all four core tables."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from marketloom.functions.numbers import finite_or_null
from marketloom.operators import bars, metrics
from marketloom.plans import drop as drop_jobs
from marketloom.plans.backfill import Backfill
from marketloom.plans.maintenance import create_index_views
from marketloom.settings import INDEX_UNIVERSES, PRICE_CACHE_AGE
from marketloom.sources.inputs import Inputs
from marketloom.sources.tables import MEMBERSHIP, METRICS, PREDICTIONS, TRUTH
from marketloom.sources.warehouse import Warehouse

_ROW_COUNT_TABLES = {
    "truth_rows": TRUTH,
    "membership_rows": MEMBERSHIP,
    "prediction_rows": PREDICTIONS,
    "metric_rows": METRICS,
}


@dataclass(frozen=True)
class NightlyReport:
    """Stale prices, skipped universes and problem files found by a nightly run."""

    stale_prices: DataFrame
    skipped_universes: DataFrame
    problem_files: DataFrame


def run_nightly(
    inputs: Inputs,
    drop: DataFrame | str,
    warehouse: Warehouse,
    run_time: datetime,
    cache_age: timedelta = PRICE_CACHE_AGE,
) -> NightlyReport:
    """Upsert returns and membership through the previous day, then predictions; log their counts.

    All writes are idempotent, so an interrupted run can be retried with the same run time.
    Members are reported as stale if their last fetch is missing or older than ``cache_age``.
    """
    run_date = run_time.astimezone(UTC).date()
    backfill = Backfill(inputs, end=run_date)
    warehouse.table(TRUTH).merge(backfill.truth())
    warehouse.table(MEMBERSHIP).merge(backfill.membership(), in_place=True)

    parsed = drop_jobs.read_predictions(inputs.spark, drop, run_time)
    warehouse.table(PREDICTIONS).merge(drop_jobs.deduplicate_predictions(parsed.rows))
    metrics_table = warehouse.table(METRICS)
    metrics_table.append(
        metrics.prediction_counts(parsed.rows, run_time).subtract(
            metrics_table.read_days([run_date])
        )
    )
    create_index_views(warehouse)

    refresh_plan = bars.build_refresh_plan(
        bars.get_current_bars(backfill.fetches), backfill.members, run_time, cache_age
    )
    return NightlyReport(
        refresh_plan.filter("status != 'fresh'"),
        backfill.summary().filter("status IN ('no_symbols', 'no_prices')"),
        parsed.problems,
    )


def summarise_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return core table and view row counts and the mean absolute return per universe and date."""

    def tag_source(df: DataFrame, date_col: str, source: str) -> DataFrame:
        abs_return = (
            F.abs(finite_or_null(col("log_ret")))
            if source == "truth_rows"
            else lit(None)
        )
        projected = df.select("universe", date_col, lit(source), abs_return)
        return projected.toDF("universe", "date", "source", "move")

    views = (
        warehouse.spark.table(warehouse.view_name(name)) for name in INDEX_UNIVERSES
    )
    sources = [
        *(
            tag_source(warehouse.table(spec).read(), spec.dated_by, name)
            for name, spec in _ROW_COUNT_TABLES.items()
        ),
        *(tag_source(view, "date", "view_rows") for view in views),
    ]
    source = col("source")
    has_view = col("universe").isin(*INDEX_UNIVERSES)
    return (
        reduce(DataFrame.union, sources)
        .dropna(subset=["universe", "date"])
        .groupBy("universe", "date")
        .agg(
            *(count_if(source == name).alias(name) for name in _ROW_COUNT_TABLES),
            when(has_view, count_if(source == "view_rows")).alias("view_rows"),
            avg("move").alias("mean_abs_ret"),
        )
    )
