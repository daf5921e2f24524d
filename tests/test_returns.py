import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from marketloom.operators import bars, downloads, gaps, returns
from marketloom.operators.trading_days import TradingCalendar
from marketloom.operators.windows import WindowSchedule, build_symbol_histories
from marketloom.settings import WindowRules
from marketloom.plans.downloads import BAR_HISTORY, consolidate_downloads
from marketloom.sources.inputs import SCHEMAS, read_input
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    create_dataframe,
    collect_sorted_rows,
    utc,
)

DAYS = [
    day(d)
    for d in ("2024-12-27", "2024-12-30", "2024-12-31", "2025-01-02", "2025-01-03")
]
CALENDAR = TradingCalendar(tuple(DAYS))
UP = (0.1, math.log(1.1))
DOWN = (-0.1, math.log(0.9))


def make_closes_df(spark, closes, dates=DAYS):
    rows = [(date, "AAA", close) for date, close in zip(dates, closes)]
    return create_dataframe(spark, rows, "date date, symbol string, close double")


@pytest.fixture(params=["null close", "no bar"])
def with_gap(request, spark):
    closes_df = make_closes_df(spark, [100.0, 110.0, None, 121.0, 108.9])
    return closes_df if request.param == "null close" else closes_df.dropna()


def assert_returns(result_df, expected):
    rows = [(DAYS[day_index], *values) for day_index, values in expected.items()]
    assert_same_rows(result_df.select("date", "arith_ret", "log_ret"), rows)


def test_padded_returns_fill_only_arithmetic_returns(with_gap):
    expected = {0: (None, None), 1: UP, 2: (0.0, None), 3: (0.1, None), 4: DOWN}
    assert_returns(returns.compute_padded_returns(with_gap, CALENDAR), expected)


def test_strict_returns_exclude_gap_day_and_next_day(with_gap):
    assert_returns(returns.compute_strict_returns(with_gap, CALENDAR), {1: UP, 4: DOWN})


def test_gap_spanning_returns_use_last_observed_close(with_gap):
    assert_returns(
        returns.compute_gap_spanning_returns(with_gap), {1: UP, 3: UP, 4: DOWN}
    )


def test_zero_close_produces_nulls_instead_of_infinities(spark):
    closes_df = make_closes_df(spark, [10.0, 0.0, None, 5.0, -5.0])
    null_returns = (None, None)
    expected = {
        0: null_returns,
        1: (-1.0, None),
        2: null_returns,
        3: null_returns,
        4: (-2.0, None),
    }
    assert_returns(returns.compute_padded_returns(closes_df, CALENDAR), expected)
    assert_returns(returns.compute_strict_returns(closes_df, CALENDAR), {})


def test_current_bars_keep_latest_fetch_even_with_missing_values(spark):
    empty_bar = (
        DAYS[0],
        "AAA",
        None,
        None,
        None,
        math.nan,
        None,
        None,
        utc("2025-02-01T00:00"),
    )
    bars_df = create_dataframe(
        spark, [empty_bar, make_bar(DAYS[0], "AAA", 5.0)], SCHEMAS["price_bars"]
    )
    assert collect_sorted_rows(bars.get_current_bars(bars_df)) == [
        (DAYS[0], "AAA", *[None] * 6, empty_bar[-1])
    ]


def test_stock_split_affects_only_unadjusted_returns(spark):
    rows = [make_bar(DAYS[0], "AAA", 50.0, close=100.0), make_bar(DAYS[1], "AAA", 50.0)]
    bars_df = create_dataframe(spark, rows, SCHEMAS["price_bars"])
    for adjusted, expected in ((True, 0.0), (False, -0.5)):
        result_df = returns.compute_gap_spanning_returns(
            bars.get_current_closes(bars_df, adjusted)
        )
        assert collect_sorted_rows(result_df, "arith_ret") == [(expected,)]


@pytest.mark.parametrize("first", ["2025-03-10", "2025-03-08", "2001-01-01"])
def test_date_range_filters_daily_returns_without_changing_values(
    spark, awkward_dir, first
):
    bars_df = read_input(spark, awkward_dir, "price_bars")
    last = day("2025-04-01")
    expected_df = returns.daily_returns(bars_df).filter(
        col("date").between(day(first), last)
    )
    assert_same_rows(
        returns.daily_returns(bars_df, day(first), last), expected_df.toArrow()
    )


def test_forward_fill_stops_after_max_fill(spark):
    closes_df = make_closes_df(spark, [None, 4.0, 0.0, None, 8.0])
    filled_df = gaps.forward_fill(closes_df, CALENDAR, max_fill=1)
    assert [row[2:] for row in collect_sorted_rows(filled_df)] == [
        (4.0, 0),
        (4.0, 1),
        (None, 2),
        (8.0, 0),
    ]
    schedule = WindowSchedule.rolling(
        CALENDAR, WindowRules(lookback=2, step=1, max_fill=1)
    )
    histories_df = build_symbol_histories(closes_df, schedule)
    assert collect_sorted_rows(histories_df, "returns", "windows.long_gap") == [
        ([None, None, 0.0, None, None], [False, True, True])
    ]


def test_wide_download_is_unpivoted_to_long_bars(spark):
    wide_df = create_dataframe(
        spark,
        [
            (datetime(2025, 1, 2, 16), (1.0, 2.0, 30, 0.5), 7.0),
            (datetime(2025, 1, 3), None, math.nan),
        ],
        "Date timestamp_ntz,"
        " `BRK.B` struct<Open double, Close double, Volume long, Dividends double>, NA double",
    )
    download_df = downloads.from_wide(wide_df, download_id=9)
    assert collect_sorted_rows(downloads.to_long_bars(download_df)) == [
        (9, DAYS[3], "BRK.B", 1.0, None, None, 2.0, 30),
        (9, DAYS[3], "NA", None, None, None, 7.0, None),
        (9, DAYS[4], "BRK.B", *[None] * 5),
        (9, DAYS[4], "NA", *[None] * 5),
    ]
    assert downloads.observed_closes(download_df).count() == 2


def test_flat_download_requires_ticker_and_latest_download_takes_precedence(
    spark, warehouse
):
    def make_flat_df(close):
        schema = "Date date, Open double, Close double, Volume int"
        return create_dataframe(spark, [(DAYS[3], 1.0, close, 9)], schema)

    with pytest.raises(ValueError, match="needs the ticker"):
        downloads.from_wide(make_flat_df(2.0))
    for download_id, close in ((2, 2.0), (1, 3.0), (2, 2.0)):
        consolidate_downloads(
            downloads.from_wide(make_flat_df(close), download_id, ticker="NA"),
            warehouse,
        )
    history_df = warehouse.table(BAR_HISTORY).read()
    assert collect_sorted_rows(history_df) == [
        (DAYS[3], "NA", 1.0, None, None, 2.0, 9, 2, 2)
    ]
