"""End-to-end CLI tests that run every subcommand in sequence against a shared warehouse."""

import shutil

import pytest

from marketloom import cli
from tests.awkward_market import DAYS
from tests.support import make_bar, utc

# Each step pairs a command with its expected stdout substring or the table it should populate.
CLI_STEPS = [
    ("set-up {inputs} {warehouse}", "truth_nasdaq100"),
    ("full-backfill {inputs} {warehouse} --start 2025-11-10", "|SP500   |written|3"),
    ("full-backfill {inputs} {warehouse} --mode resume", "universe_membership"),
    ("full-backfill {inputs} {warehouse} --mode merge", "|replaced|36"),
    ("recent-backfill {inputs} {warehouse} --first 2025-11-13", "Rows appended: 3"),
    ("compact-truth {warehouse}", "conflicting"),
    ("point-in-time-truth {inputs} {warehouse}", "point_in_time_truth"),
    ("export-years {inputs} {output}", "|33"),
    ("sync-export {inputs} {output}", "|csv/SP500/2025.csv|kept"),
    (
        "consolidate-downloads {warehouse} {downloads}/price_bars --ticker A",
        "bar_history",
    ),
    ("forecast {inputs} {output} {drop} --first 2025-11-13", "made 6 predictions"),
    ("audit-drop {drop}", "|ok"),
    ("track-models {drop} --strict", "Total predictions: 6"),
    ("prediction-truth {inputs} {drop} {output} {warehouse}", "Rows found: 6"),
    ("repair-membership {warehouse}", "Rows appended: 6"),
    ("load-predictions {drop} {warehouse}", "predictions"),
    ("merge-predictions {drop} {warehouse}", "|replaced|6"),
    ("log-skill {inputs} {warehouse}", "metrics_history"),
    ("nightly-run {inputs} {drop} {warehouse} --cache-age 0.05", "|stale"),
    ("build-networks {inputs} {warehouse} --dry-run", "lookback: 252"),
    ("build-networks {inputs} {warehouse} --lookback 6 --step 3", "network_portfolios"),
    ("allocate {inputs} {warehouse} --lookback 6 --min-history 6", "allocations"),
    ("refresh-networks {inputs} {warehouse} --lookback 6 --step 3", "|added |2"),
    (
        "allocate-rolling {inputs} {warehouse} --lookback 6 --detone --cap 0.5",
        "detoned_rolling_allocations",
    ),
    ("meet-risk-budgets {inputs} {output}/budgets --lookback 6", "without a solution"),
    ("refresh-truth {inputs} {warehouse} {landing}/price_bars", "carried_closes"),
    ("monitor-feed {warehouse} {landing}/price_bars", "feed_hours"),
    (
        "score-predictions {inputs} {warehouse} {landing}/stored_predictions",
        "model_scores",
    ),
    (
        "settle-predictions {warehouse} {landing}/stored_predictions {bar-landing}/price_bars",
        "prediction_ledger",
    ),
    (
        "forecast-next-day {inputs} {model} {drop} --day 2025-11-17",
        "made 3 predictions",
    ),
    ("ingest-drop {drop} {warehouse}", "prediction_file_log"),
    ("query universe_symbols {inputs}", "|SP500   |A     |list"),
]


def test_all_subcommands_run_end_to_end(make_inputs, tmp_path, capsys):
    inputs = make_inputs(
        price_bars=[
            make_bar(trade_date, symbol, 10.0 + day_index * ord(symbol) % 7)
            for day_index, trade_date in enumerate(DAYS[-12:])
            for symbol in "ABC"
        ],
        constituents=[("SP500", symbol) for symbol in "ABC"],
        membership_spans=[("SP500", "A", DAYS[0], None)],
        stored_predictions=[
            (DAYS[-2], "SP500", "A", 0.1, "m", "1", utc("2025-11-01T00:00"))
        ],
    )
    for table in ("price_bars", "stored_predictions"):
        (tmp_path / "landing" / table).mkdir(parents=True)
        shutil.copy(f"{inputs.folder}/{table}.parquet", tmp_path / "landing" / table)
    folders = {
        name: tmp_path / name for name in ("warehouse", "output", "drop", "landing")
    }
    folders["inputs"], folders["model"] = inputs.folder, folders["output"]
    folders["downloads"] = folders["bar-landing"] = folders["landing"]
    options = {name: f"--{name} {path}" for name, path in folders.items()}

    for command, expected in CLI_STEPS:
        cli.main([*command.format(**options).split(), "--run-time", "2025-11-14T23:00"])
        populated_tables = {
            file.parts[-3] for file in folders["warehouse"].glob("*/*/*.parquet")
        }
        assert (
            expected in capsys.readouterr().out or expected in populated_tables
        ), command


def test_strict_mode_exits_with_rejected_file_name(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    with pytest.raises(SystemExit, match="empty.csv"):
        cli.main(["track-models", "--drop", str(tmp_path), "--strict"])
