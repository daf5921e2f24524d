"""Tests for the nightly job. All prediction files, including the invalid ones, are synthetic."""

from datetime import timedelta
from marketloom.plans import drop, nightly
from marketloom.sources.warehouse import Table
from tests.support import (
    make_bar,
    day,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    get_shuffled_columns,
    stopping_at,
    utc,
)

FRIDAY = day("2025-01-03")
MONDAY = day("2025-01-06")
TUESDAY = day("2025-01-07")
NOW = utc("2025-01-07T01:00")


def test_nightly_job_recovers_from_failure_and_is_idempotent(make_inputs, warehouse):
    inputs = make_inputs(
        price_bars=[
            make_bar(FRIDAY, "A", 1.0),
            make_bar(MONDAY, "A", 1.0),
            make_bar(FRIDAY, "OLD", 1.0),
        ],
        constituents=[("SP500", "A"), ("SP500", "OLD"), ("PRIVATE", "Z")],
        prediction_files=[
            ("U/a.csv", NOW, "date,symbol,pred\n2025-01-06,a,1"),
            ("b.csv", NOW, ""),
        ],
    )

    def run_job(**options):
        return nightly.run_nightly(
            inputs, inputs["prediction_files"], warehouse, NOW, **options
        )

    with stopping_at(Table, "merge", call=2):
        run_job()
    report = run_job()
    assert collect_sorted_rows(report.stale_prices, "symbol", "status") == [
        ("OLD", "stale"),
        ("Z", "missing"),
    ]
    assert collect_sorted_rows(report.skipped_universes, "universe") == [("PRIVATE",)]
    assert collect_sorted_rows(report.problem_files, "path") == [("b.csv",)]
    assert collect_sorted_rows(
        run_job(cache_age=timedelta(days=4)).stale_prices, "symbol"
    ) == [("Z",)]
    assert collect_sorted_rows(nightly.summarise_warehouse(warehouse)) == [
        ("SP500", FRIDAY, 2, 2, 0, 0, 2, None),
        ("SP500", MONDAY, 2, 2, 0, 0, 2, 0.0),
        ("U", MONDAY, 0, 0, 1, 0, None, None),
        ("U", TUESDAY, 0, 0, 0, 1, None, None),
    ]


def test_filtering_invalid_files_does_not_shuffle_predictions(spark, make_inputs):
    records_by_path = {
        "U/a.csv": "2025-01-06,a,1",
        "U/b.csv": "2025-01-06,b,1\nnever,b,1",
    }
    files = [
        (path, NOW, f"date,symbol,pred\n{text}")
        for path, text in records_by_path.items()
    ]
    inputs = make_inputs(prediction_files=files)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        predictions_df = drop.read_predictions(
            spark, inputs["prediction_files"], NOW
        ).rows
        assert not any(
            "symbol" in columns
            for columns in get_shuffled_columns(get_physical_plan(predictions_df))
        )
        assert collect_sorted_rows(predictions_df, "symbol") == [("A",)]
