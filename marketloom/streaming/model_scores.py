"""Incremental prediction scoring. A model rerun overwrites the scores of the run it supersedes."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketloom.operators import bars, predictions, returns, skill
from marketloom.operators.trading_days import TradingCalendar
from marketloom.scratch import checkpoint
from marketloom.sources.tables import PREDICTIONS, TableSpec
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.runner import process_available

# Append-only. Rows are deduplicated to the latest run on read, so replaying a batch is safe.
ARRIVED_RUNS = replace(PREDICTIONS, name="arrived_runs")

# A checksum of each day's fetches as of the last score update, used to detect price changes.
SCORED_PRICES = TableSpec(
    name="scored_prices",
    columns={"date": "date", "checksum": "bigint", "last_date": "date"},
    key=("date",),
    dated_by="last_date",
)

MODEL_SCORES = TableSpec(
    name="model_scores",
    columns={
        "universe": "string",
        "model_name": "string",
        "version": "string",
        "date": "date",
        "n_pairs": "bigint",
        "mae": "double",
        "n_hits": "bigint",
    },
    key=("universe", "model_name", "version", "date"),
)


def score_predictions(
    prediction_stream: DataFrame, fetches: DataFrame, warehouse: Warehouse
) -> None:
    """Update the daily scores for dates affected by new predictions or changed prices.

    All predictions are retained. Those that arrive before their prices are scored by the first job
    run after the prices are available. A restated bar triggers rescoring of the dependent dates.
    """
    runs_table, checksums_table, scores_table = map(
        warehouse.table, (ARRIVED_RUNS, SCORED_PRICES, MODEL_SCORES)
    )
    checksum_col = F.sum(F.hash("symbol", "adj_close", "fetched_at")).alias("checksum")
    checksums = checkpoint(
        bars.filter_valid_fetches(fetches).groupBy("date").agg(checksum_col)
    )
    current = set(checksums.collect())
    previous = set(checksums_table.read().select(checksums.columns).collect())
    calendar = TradingCalendar(tuple(sorted(day for day, _ in current)))

    def update_scores(dates: TradingCalendar) -> None:
        if dates:
            latest_runs = predictions.get_latest_runs(runs_table.read_days(dates.days))
            realised = returns.daily_returns(
                fetches, dates.days[0], dates.days[-1], calendar
            )
            pairs = predictions.join_realised_returns(latest_runs, realised)
            scores_table.replace_days(skill.compute_daily_skill(pairs), dates.days)

    def process_batch(batch: DataFrame, _: int) -> None:
        runs_table.append(predictions.get_latest_runs(batch))
        update_scores(TradingCalendar.of(batch))

    if current != previous:
        repriced_dates = calendar.with_next(day for day, _ in current ^ previous)
        update_scores(TradingCalendar.of(runs_table.read_days(repriced_dates.days)))
        checksums_table.replace(
            checksums.withColumn("last_date", calendar.date_of(lit(len(calendar) - 1)))
        )
    process_available(prediction_stream, warehouse, "model_scores", process_batch)
