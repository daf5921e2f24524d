"""Test approximate algorithms and fitted models against exact results and held-out data."""

import math
from itertools import combinations

import numpy as np
import pytest

from marketloom.operators import close_pairs
from marketloom.operators.learning import ForecastModel, fit_blend_weights
from marketloom.operators.linear_systems import solve_by_joins
from marketloom.plans import drop
from marketloom.plans import models as jobs
from marketloom.queries import models
from marketloom.queries.common import RUN_TIME
from marketloom.settings import MODELS_PER_TASK, VECTORS_PER_TASK
from marketloom.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    create_dataframe,
    collect_sorted_rows,
    run_reference_sql,
    session_settings,
)


def assert_high_pair_recall(result_df, symbols, returns):
    corr_matrix = np.corrcoef(returns)
    pairs = combinations(range(len(symbols)), 2)
    expected = {
        (symbols[a], symbols[b]): corr_matrix[a, b]
        for a, b in pairs
        if corr_matrix[a, b] >= 0.85
    }
    rows = collect_sorted_rows(result_df, "symbol_a", "symbol_b", "correlation")
    actual = {(a, b): correlation for a, b, correlation in rows}
    assert len(rows) == len(actual) >= 0.97 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_finds_correlated_pairs_near_threshold_and_among_duplicates(spark):
    rng = np.random.default_rng(5)
    correlated_returns = np.repeat(
        rng.normal(size=(300, 252)), 2, axis=0
    ) + 0.41 * rng.normal(size=(600, 252))
    returns = np.vstack(
        [correlated_returns, np.repeat(rng.normal(size=(1, 252)), 12, axis=0)]
    )
    symbols = [f"S{i:03d}" for i in range(len(returns))]
    rows = [
        (day("2025-01-02"), symbol, list(row)) for symbol, row in zip(symbols, returns)
    ]
    vectors_df = create_dataframe(
        spark, rows, "window_end date, symbol string, returns array<double>"
    )
    with session_settings(spark, {VECTORS_PER_TASK: 5}):
        result_df = close_pairs.find_correlated_pairs(vectors_df)
        assert_high_pair_recall(result_df, symbols, returns)
        assert result_df.where("symbol_a >= 'S600'").count() == math.comb(12, 2)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    predictions_df = read_input(spark, data_dir, "stored_predictions").dropna(
        subset=["date", "symbol"]
    )
    rows_by_group = {}
    for model_name, version, trade_date, symbol in collect_sorted_rows(
        predictions_df, "model_name", "version", "date", "symbol"
    ):
        for month in (trade_date.replace(day=1), None):
            rows_by_group.setdefault((model_name, version, month), []).append(
                (symbol, trade_date)
            )
    rows = collect_sorted_rows(models.prediction_reach_approx(spark, data_dir))
    estimates = {row[:3]: row[3:] for row in rows}
    assert estimates.keys() == rows_by_group.keys()
    for key, (n_rows, *approx_counts) in estimates.items():
        assert n_rows == len(rows_by_group[key])
        exact_counts = [len(dict(rows_by_group[key])), len(set(rows_by_group[key]))]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_blend_weights_match_ridge_regression(spark, data_dir):
    model_columns = ["model_name", "version"]
    pairs_pdf = (
        run_reference_sql(data_dir, "scored_pairs")
        .to_pandas()
        .dropna(subset=model_columns)
    )
    expected = []
    for universe, universe_pdf in pairs_pdf.groupby("universe"):
        features_pdf = universe_pdf.pivot(
            index=["date", "symbol", "log_ret"],
            columns=model_columns,
            values="pred_log_ret",
        )
        design_matrix = np.vstack(
            [features_pdf.fillna(0), math.sqrt(0.001) * np.eye(features_pdf.shape[1])]
        )
        targets = np.pad(
            features_pdf.index.get_level_values("log_ret"), (0, features_pdf.shape[1])
        )
        weights = np.linalg.lstsq(design_matrix, targets)[0]
        expected += [
            (universe, *model, count, weight)
            for (model, count), weight in zip(features_pdf.count().items(), weights)
        ]
    assert_same_rows(models.model_blend(spark, data_dir), expected)


def test_join_based_blend_weights_match_in_memory_solver(spark):
    rng = np.random.default_rng(3)
    universe_specs = {
        "few": (2, 0.01),
        "many": (3, 0.01),
        "more": (4, 1.0),
        "flat": (3, 0.0),
    }
    rows = [
        (
            universe,
            day("2025-01-02"),
            f"S{sample_id}",
            log_ret,
            "m",
            f"v{model_id}",
            rng.normal(0, scale),
        )
        for universe, (n_models, scale) in universe_specs.items()
        for sample_id, log_ret in enumerate(rng.normal(0, 0.01, size=20).tolist())
        for model_id in range(n_models)
        if (sample_id + model_id) % 3
    ]
    schema = (
        "universe string, date date, symbol string, log_ret double,"
        " model_name string, version string, pred_log_ret double"
    )
    pairs_df = create_dataframe(spark, rows, schema)
    expected = collect_sorted_rows(fit_blend_weights(pairs_df))
    assert len(expected) == 12
    with session_settings(spark, {MODELS_PER_TASK: 2}):
        assert_same_rows(fit_blend_weights(pairs_df), expected)


def test_linear_solver_raises_when_not_converged(spark):
    entries = [("s", 0, 0, 1.0), ("s", 1, 1, 5.0)]
    matrix_df = create_dataframe(
        spark, entries, "system string, row int, column int, entry double"
    )
    with pytest.raises(ArithmeticError, match="unsolved"):
        solve_by_joins(
            matrix_df,
            matrix_df.selectExpr("system", "row", "1d AS target"),
            max_steps=1,
        )


def test_forecast_matches_least_squares_fit_on_training_data(spark, data_dir):
    returns_pdf = run_reference_sql(data_dir, "daily_returns").to_pandas()[
        ["date", "symbol", "log_ret"]
    ]
    lagged_pdf = returns_pdf.set_axis(["prev_date", "symbol", "previous"], axis=1)
    samples_pdf = returns_pdf.merge(
        run_reference_sql(data_dir, "trading_days").to_pandas()
    ).merge(lagged_pdf)
    test_mask = samples_pdf["date"] >= models.FORECAST_TEST_START
    coefficients = np.polyfit(
        samples_pdf["previous"][~test_mask], samples_pdf["log_ret"][~test_mask], 1
    )
    samples_pdf["predicted"] = np.polyval(coefficients, samples_pdf["previous"])
    expected = samples_pdf.loc[
        test_mask, ["date", "symbol", "log_ret", "predicted"]
    ].values.tolist()
    assert_same_rows(models.return_forecast_model(spark, data_dir), expected, atol=1e-9)


def test_forecast_model_and_prediction_files_round_trip(spark, awkward_dir, tmp_path):
    bars_df = read_input(spark, awkward_dir, "price_bars")
    start_date = day("2025-11-03")
    model = jobs.train_forecast(bars_df, start_date, str(tmp_path))
    assert jobs.load_forecast(spark, str(tmp_path)) == model
    forecast_df = jobs.deliver_forecast(
        model, bars_df, start_date, str(tmp_path / "drop"), RUN_TIME
    )
    result = drop.read_predictions(spark, str(tmp_path / "drop"), RUN_TIME, strict=True)
    expected = [
        (trade_date, "MARKET", symbol, prediction, "autoregression", "v1", RUN_TIME)
        for trade_date, symbol, _, prediction in collect_sorted_rows(
            forecast_df.where("symbol != ''")
        )
    ]
    assert_same_rows(result.rows, expected, rtol=0, atol=0)


def test_next_day_forecast_uses_latest_prior_return(spark, make_inputs, tmp_path):
    thursday, friday, monday = map(day, ("2025-11-13", "2025-11-14", "2025-11-17"))
    closes = [
        (thursday, "A", 10.0),
        (friday, "A", 11.0),
        (monday, "A", 99.0),
        (thursday, "B", 5.0),
    ]
    bars_df = make_inputs(price_bars=[make_bar(*close) for close in closes])[
        "price_bars"
    ]
    jobs.deliver_next_day(
        ForecastModel(0.01, 0.5), bars_df, monday, str(tmp_path), RUN_TIME
    )
    result = drop.read_predictions(spark, str(tmp_path), RUN_TIME, strict=True)
    expected = (
        monday,
        "MARKET",
        "A",
        0.01 + 0.5 * math.log(1.1),
        "autoregression",
        "v1",
        RUN_TIME,
    )
    assert_same_rows(result.rows, [expected])
