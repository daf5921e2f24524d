"""A ledger that settles predictions when prices arrive and updates them on price restatements."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from marketloom.functions.times import date_literal
from marketloom.operators import bars, predictions, returns
from marketloom.operators.trading_days import TradingCalendar
from marketloom.partitioning import estimate_task_count
from marketloom.sources.tables import PREDICTIONS, TableSpec
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.runner import process_available
from marketloom.streaming.truth_refresh import (
    LANDED_CLOSES,
    latest_closes,
    store_closes,
)

SETTLEMENT_CLOSES = replace(LANDED_CLOSES, name="settlement_closes")

# The status is settled, pending (dated after the latest prices), market_closed or no_return.
LEDGER = TableSpec(
    name="prediction_ledger",
    columns={
        "date": "date",
        "universe": "string",
        "symbol": "string",
        "model_name": "string",
        "version": "string",
        "run_timestamp": "timestamp",
        "pred_log_ret": "double",
        "log_ret": "double",
        "status": "string",
    },
    key=("universe", "symbol", "date", "model_name", "version"),
)

_PRICE_JOIN_KEY = ["symbol", "date"]


def settle_predictions(
    prediction_stream: DataFrame, bar_stream: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert streamed predictions into the ledger and settle them against a stream of price bars.

    Each batch rewrites only the dates it can affect. The final ledger is independent of arrival
    order and duplicate deliveries in either stream.
    """
    ledger = _Ledger(warehouse)
    process_available(
        prediction_stream, warehouse, "settlement_predictions", ledger.add_predictions
    )
    process_available(bar_stream, warehouse, "settlement_bars", ledger.add_bars)


class _Ledger:
    def __init__(self, warehouse: Warehouse) -> None:
        self.entries, self.closes = map(warehouse.table, (LEDGER, SETTLEMENT_CLOSES))
        self.calendar = TradingCalendar.of(self.closes.read())

    def add_predictions(self, batch: DataFrame, _: int) -> None:
        dates = TradingCalendar.of(batch)
        if not dates:
            return
        existing_runs = self.entries.read_days(dates.days).select(*PREDICTIONS.columns)
        runs = existing_runs.unionByName(batch)
        n_rows = runs.count()
        # Reuse one shuffle for both selecting the latest runs and joining them to their returns.
        runs, realised = self._beside_returns(runs, dates, n_rows)
        self._settle(predictions.get_latest_runs(runs), realised, dates, n_rows)

    def add_bars(self, batch: DataFrame, batch_id: int) -> None:
        batch_dates = bars.build_trading_calendar(batch)
        if not batch_dates:
            return
        store_closes(self.closes, batch, batch_id, batch_dates)
        self.calendar = TradingCalendar(
            tuple(sorted({*self.calendar.days, *batch_dates.days}))
        )

        entries_to_date = self.entries.read(None, self.calendar.days[-1])
        repriced = self.entries.read_days(
            self.calendar.with_next(batch_dates.days).days
        )
        dates = TradingCalendar.of(
            entries_to_date.filter("status = 'pending'").union(repriced)
        )
        if not dates:
            return
        existing_runs = self.entries.read_days(dates.days).select(*PREDICTIONS.columns)
        n_rows = existing_runs.count()
        self._settle(*self._beside_returns(existing_runs, dates, n_rows), dates, n_rows)

    def _beside_returns(
        self, runs: DataFrame, dates: TradingCalendar, n_rows: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return predictions and their realised returns, co-partitioned into bounded-size tasks."""
        closes = self.closes.read_days(self.calendar.with_previous(dates.days).days)
        realised = returns.compute_strict_returns(latest_closes(closes), self.calendar)
        n_tasks = estimate_task_count(runs.sparkSession, max(n_rows, closes.count()))
        return runs.repartition(n_tasks, *_PRICE_JOIN_KEY), realised.repartition(
            n_tasks, *_PRICE_JOIN_KEY
        )

    def _settle(
        self,
        latest_runs: DataFrame,
        realised: DataFrame,
        dates: TradingCalendar,
        n_rows: int,
    ) -> None:
        """Overwrite the ledger for ``dates`` with the predictions, their returns and their status.

        ``n_rows`` is an upper bound on the number of predictions.
        """
        is_pending = (
            col("date") > date_literal(self.calendar.days[-1])
            if self.calendar
            else True
        )
        status = (
            when(col("log_ret").isNotNull(), "settled")
            .when(lit(is_pending), "pending")
            .when(~self.calendar.covers(), "market_closed")
            .otherwise("no_return")
        )
        # A hash join mostly preserves the table's sort order, which keeps the write cheap.
        joined = latest_runs.join(
            realised.hint("shuffle_hash"), _PRICE_JOIN_KEY, "left"
        )
        in_place = self.entries.suits_in_place(n_rows, dates.days)
        self.entries.replace_days(
            joined.withColumn("status", status), dates.days, in_place
        )
