"""Shared constants and helpers for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.panel import ReturnPanel
from marketloom.operators.universes import get_listed_members
from marketloom.plans.maintenance import load_history
from marketloom.plans.portfolios import build_rolling_panel
from marketloom.scratch import new_scratch_path
from marketloom.sources.inputs import Inputs, read_input
from marketloom.sources.tables import TableSpec
from marketloom.sources.warehouse import Warehouse

RUN_TIME = datetime(2025, 11, 14, 23, tzinfo=UTC)
RUN_DATE = RUN_TIME.date()


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw price feed."""
    return read_input(spark, data_dir, "price_bars")


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the currently listed members of all universes."""
    return get_listed_members(read_input(spark, data_dir, "constituents"))


def load_return_panel(spark: SparkSession, data_dir: str) -> ReturnPanel:
    """Build the return panel for current members using the default window rules."""
    return build_rolling_panel(Inputs(spark, data_dir), RUN_DATE)


def create_empty_warehouse(spark: SparkSession, period: str = "month") -> Warehouse:
    """Create an empty scratch warehouse. Monthly partitions suit its single full scan."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), period=period)


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec, period: str = "month"
) -> Warehouse:
    """Create a warehouse seeded with a writable copy of the given tables' historical data."""
    warehouse = create_empty_warehouse(spark, period)
    load_history(Inputs(spark, data_dir), warehouse, *specs)
    return warehouse
