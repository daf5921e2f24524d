"""Consolidate overlapping downloads into a single history table of daily bars."""

from pyspark.sql import DataFrame

from marketloom.operators import downloads
from marketloom.operators.trading_days import TradingCalendar
from marketloom.scratch import checkpoint
from marketloom.sources.tables import TableSpec
from marketloom.sources.warehouse import Warehouse

_BAR_COLUMNS = {
    "date": "date",
    "symbol": "string",
    **downloads.FIELDS,
    "download_id": "bigint",
}

# Append-only. Duplicates do not affect which bar is selected, so reloading a download is safe.
CANDIDATE_BARS = TableSpec(
    "candidate_bars", _BAR_COLUMNS, key=("symbol", "date", "download_id")
)

BAR_HISTORY = TableSpec(
    "bar_history", {**_BAR_COLUMNS, "n_downloads": "bigint"}, key=("symbol", "date")
)


def consolidate_downloads(new_downloads: DataFrame, warehouse: Warehouse) -> None:
    """Append new downloads and recompute the latest bars for their dates across all downloads."""
    candidates_table = warehouse.table(CANDIDATE_BARS)
    new_bars = checkpoint(downloads.observed_bars(new_downloads))
    affected_days = TradingCalendar.of(new_bars).days
    candidates_table.append(new_bars)
    latest_bars = downloads.latest_bars(candidates_table.read_days(affected_days))
    warehouse.table(BAR_HISTORY).replace_days(latest_bars, affected_days)
