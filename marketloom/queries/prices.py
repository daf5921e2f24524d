"""Queries on the price feed: bars, downloads, returns and gaps."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.times import ONE_DAY
from marketloom.operators import bars, downloads, gaps, return_audits, returns
from marketloom.partitioning import skew_join_members, filter_to_member_symbols
from marketloom.plans.downloads import BAR_HISTORY, consolidate_downloads
from marketloom.queries.common import (
    RUN_DATE,
    RUN_TIME,
    read_fetches,
    read_members,
    create_empty_warehouse,
)
from marketloom.settings import STUDY_START
from marketloom.sources.inputs import read_input

LAST_PUBLICATION = datetime(2025, 7, 1, tzinfo=UTC)


def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched bar for each symbol and date."""
    return bars.get_current_bars(
        bars.repartition_by_symbol(read_fetches(spark, data_dir))
    )


def study_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each universe's adjusted bars from ``STUDY_START`` to the day before the run date."""
    fetches = bars.filter_valid_fetches(
        read_fetches(spark, data_dir), STUDY_START, RUN_DATE - ONE_DAY
    )
    members = read_members(spark, data_dir)
    adjusted_bars = bars.get_adjusted_bars(filter_to_member_symbols(fetches, members))
    return skew_join_members(adjusted_bars, members).select(
        "universe", *adjusted_bars.columns
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, refetched, late and invalid raw rows per symbol."""
    return bars.feed_quality(read_fetches(spark, data_dir))


def price_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify constituents whose prices are over a day old, with the date to fetch from."""
    constituents = read_input(spark, data_dir, "constituents")
    return bars.build_refresh_plan(
        current_bars(spark, data_dir), constituents, RUN_TIME
    )


def panel_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert multi-ticker downloads to long format, with one bar per row."""
    return downloads.to_long_bars(read_input(spark, data_dir, "price_panels"))


def close_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all downloads to one close per row, including missing values."""
    return downloads.all_closes(read_input(spark, data_dir, "price_panels"))


def close_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed closes of the requested tickers across all downloads."""
    return downloads.observed_closes(read_input(spark, data_dir, "price_panels"))


def download_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all downloads into the daily bar history table and return it."""
    warehouse = create_empty_warehouse(spark)
    consolidate_downloads(read_input(spark, data_dir, "price_panels"), warehouse)
    return warehouse.table(BAR_HISTORY).read()


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns on adjusted closes between consecutive trading days."""
    return returns.daily_returns(read_fetches(spark, data_dir))


def gap_spanning_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns between consecutive adjusted closes, including moves across gaps."""
    return returns.compute_gap_spanning_returns(
        bars.get_current_closes(read_fetches(spark, data_dir))
    )


def return_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the output of the three missing-close policies for each symbol."""
    fetches = read_fetches(spark, data_dir)
    return return_audits.compare_policies(
        bars.get_current_closes(fetches), bars.build_trading_calendar(fetches)
    )


def price_basis_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates where returns on raw and adjusted closes differ."""
    return return_audits.find_basis_differences(current_bars(spark, data_dir))


def truth_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns added, removed or changed by fetches since the last publication."""
    return return_audits.find_revisions(read_fetches(spark, data_dir), LAST_PUBLICATION)


def min_history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closes from the date it reaches one year of history."""
    return gaps.with_min_history(bars.get_current_closes(read_fetches(spark, data_dir)))


def bounded_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes for every trading day, forward-filling gaps of up to five days."""
    fetches = read_fetches(spark, data_dir)
    return gaps.forward_fill(
        bars.get_current_closes(fetches), bars.build_trading_calendar(fetches)
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days where a listed symbol has no valid close."""
    fetches = read_fetches(spark, data_dir)
    return gaps.find_price_gaps(
        bars.get_current_closes(fetches), bars.build_trading_calendar(fetches)
    )
