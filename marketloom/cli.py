"""Command-line interface with one subcommand per job. Spark uses its standard config sources."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketloom import settings
from marketloom.operators.downloads import from_wide
from marketloom.operators.prediction_files import RejectedFilesError
from marketloom.operators.predictions import PRICE_LOOKBACK_DAYS
from marketloom.operators.universes import resolve_members
from marketloom.plans import (
    backfill,
    downloads,
    drop,
    export,
    maintenance,
    models,
    network_cache,
    nightly,
    portfolios,
)
from marketloom.queries.catalog import discover_queries
from marketloom.settings import WindowRules
from marketloom.sources.inputs import Inputs, stream_input
from marketloom.sources.tables import PREDICTIONS
from marketloom.sources.warehouse import PERIODS, Warehouse
from marketloom.streaming import (
    drop_ingest,
    feed_monitor,
    model_scores,
    settlement,
    truth_refresh,
)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


_OPTIONS = {
    "--inputs": dict(required=True, help="folder of the input tables"),
    "--warehouse": dict(required=True, help="root folder of the warehouse"),
    "--drop": dict(required=True, help="root folder of the prediction files"),
    "--landing": dict(required=True, help="folder in which Parquet files land"),
    "--bar-landing": dict(required=True, help="folder in which price bars land"),
    "--downloads": dict(
        required=True, help="Parquet price panels, or one wide or flat frame"
    ),
    "--download-id": dict(
        type=int, default=0, help="rank of a frame; the greatest wins"
    ),
    "--ticker": dict(help="the ticker that a flat frame was requested for"),
    "--output": dict(required=True, help="folder to write to"),
    "--first": dict(
        required=True, type=date.fromisoformat, help="first date to produce"
    ),
    "--day": dict(
        required=True, type=date.fromisoformat, help="trading day to predict"
    ),
    "--model": dict(
        required=True, help="folder in which the forecast command saved its model"
    ),
    "--start": dict(
        type=date.fromisoformat, default=settings.HISTORY_START, help="first bar date"
    ),
    "--end": dict(
        type=date.fromisoformat, help="last bar date, if not the day before the run"
    ),
    "--universe": dict(default=settings.MAIN_UNIVERSE, help="universe to run for"),
    "--mode": dict(
        choices=("append", "resume", "merge"),
        default="append",
        help="how to treat stored keys",
    ),
    "--strict": dict(
        action="store_true", help="stop before writing if a file is rejected"
    ),
    "--lookback-days": dict(
        type=int,
        default=PRICE_LOOKBACK_DAYS,
        help="days of prices before the first prediction",
    ),
    "--lookback": dict(
        type=int, default=WindowRules.lookback, help="trading days per window"
    ),
    "--step": dict(
        type=int, default=WindowRules.step, help="trading days between windows"
    ),
    "--coverage": dict(
        type=float, default=WindowRules.coverage, help="least share of closes"
    ),
    "--min-symbols": dict(
        type=int, default=WindowRules.min_symbols, help="flag smaller windows"
    ),
    "--min-history": dict(
        type=int, default=settings.MIN_HISTORY_DAYS, help="least closes so far"
    ),
    "--timeline": dict(
        action="store_true", help="use the members at each window's end"
    ),
    "--detone": dict(
        action="store_true", help="take the market move out of the networks"
    ),
    "--cap": dict(
        type=float, help="greatest weight, if not 1.5 times the equal weight"
    ),
    "--cache-age": dict(
        type=_days,
        default=settings.PRICE_CACHE_AGE,
        help="days after which prices are stale",
    ),
    "--dry-run": dict(action="store_true", help="only report the settings"),
    "--files-per-batch": dict(type=int, help="most files to take into one batch"),
    "name": dict(
        choices=sorted(discover_queries()), metavar="name", help="one of: %(choices)s"
    ),
}

_SHARED_OPTIONS = {
    "--run-time": dict(
        type=_instant, help="when the run counts as made, if not now; UTC"
    ),
    "--database": dict(help="name of the warehouse in the catalog"),
    "--period": dict(
        choices=PERIODS, default="day", help="what a table partition holds"
    ),
    "--show": dict(type=int, default=50, help="rows of a report to print"),
}


class Run(argparse.Namespace):
    """Parsed CLI options, with accessors for the Spark session, input tables and warehouse."""

    @property
    def spark(self) -> SparkSession:
        """The Spark session, created on first use."""
        return SparkSession.builder.appName("marketloom").getOrCreate()

    @property
    def tables(self) -> Inputs:
        """The input tables."""
        return Inputs(self.spark, self.inputs)

    @property
    def store(self) -> Warehouse | None:
        """The warehouse, or None if ``--warehouse`` was not given."""
        return self.warehouse and Warehouse(
            self.spark, self.warehouse, self.database, self.period
        )

    def report(self, title: str, df: DataFrame) -> None:
        """Print the title and the first ``--show`` rows of a report."""
        print(title)
        df.show(self.show, truncate=False)


Command = Callable[[Run], None]
_COMMANDS: list[tuple[Command, tuple[str, ...], dict[str, object]]] = []


def _register_command(
    *options: str, **defaults: object
) -> Callable[[Command], Command]:
    """Register a subcommand and its options. Options listed in ``defaults`` become optional."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, options, defaults))
        return handler

    return register


@_register_command("--inputs", "--warehouse")
def set_up(run: Run) -> None:
    """Create the tables and index views, and load the existing data."""
    run.report("Rows per day", maintenance.set_up_warehouse(run.tables, run.store))
    print("Views:", *maintenance.create_index_views(run.store))


@_register_command("--inputs", "--drop", "--warehouse", "--cache-age")
def nightly_run(run: Run) -> None:
    """Update the four core tables and report data quality issues."""
    report = nightly.run_nightly(
        run.tables, run.drop, run.store, run.run_time, run.cache_age
    )
    run.report("Stale prices", report.stale_prices)
    run.report("Universes skipped", report.skipped_universes)
    run.report("Files left out", report.problem_files)


@_register_command("--downloads", "--warehouse", "--download-id", "--ticker")
def consolidate_downloads(run: Run) -> None:
    """Merge downloads into the stored history of daily bars."""
    downloads_df = run.spark.read.parquet(run.downloads)
    if "download_id" not in downloads_df.columns:
        downloads_df = from_wide(downloads_df, run.download_id, ticker=run.ticker)
    downloads.consolidate_downloads(downloads_df, run.store)


@_register_command("--inputs", "--warehouse", "--start", "--mode")
def full_backfill(run: Run) -> None:
    """Backfill the truth and membership tables for all universes."""
    args = run.tables, run.store, run.start
    if run.mode == "merge":
        run.report(
            "Outcomes", backfill.merge_backfill(*args).groupBy("outcome").count()
        )
    elif run.mode == "resume":
        run.report("Rows added", backfill.resume_backfill(*args))
    else:
        run.report(
            "Universes", backfill.full_backfill(*args).orderBy("status", "universe")
        )


@_register_command("--inputs", "--warehouse", "--universe", "--first")
def recent_backfill(run: Run) -> None:
    """Append recent returns for one universe, computed from raw closes."""
    date_range = run.first, run.run_time.date()
    print(
        "Rows appended:",
        backfill.recent_backfill(run.tables, run.store, run.universe, *date_range),
    )


@_register_command("--inputs", "--warehouse")
def point_in_time_truth(run: Run) -> None:
    """Store returns using point-in-time universe membership."""
    backfill.build_point_in_time_truth(run.tables, run.store)


@_register_command("--inputs", "--output", "--start")
def export_years(run: Run) -> None:
    """Write bars and returns as one CSV per universe and year."""
    summary_df = export.export_years(
        run.tables, run.output, run.run_time.date(), run.start
    )
    run.report("Universes", summary_df.orderBy("status", "universe"))


@_register_command("--inputs", "--output", "--start")
def sync_export(run: Run) -> None:
    """Sync an existing export, replacing only the files that changed."""
    files_df = export.sync_delivery(
        run.tables, run.output, run.run_time.date(), run.start
    )
    run.report("Files", files_df.orderBy("action", "name"))


@_register_command("--warehouse")
def compact_truth(run: Run) -> None:
    """Deduplicate the truth table, rewriting it with one row per key."""
    compacted_df = maintenance.compact_truth(run.store)
    run.report("Keys", compacted_df.groupBy("n_copies", "conflicting").count())


@_register_command("--warehouse")
def repair_membership(run: Run) -> None:
    """Append missing membership rows for records in the truth table."""
    print("Rows appended:", maintenance.repair_membership(run.store).count())


@_register_command("--drop")
def audit_drop(run: Run) -> None:
    """Validate the files in the drop folder without loading them."""
    files_df = drop.audit_drop(run.spark, run.drop, run.run_time)
    run.report("Files", files_df.orderBy("status", "path"))


@_register_command("--drop", "--warehouse", "--strict")
def load_predictions(run: Run) -> None:
    """Append the files in the drop folder to the predictions table."""
    result = drop.load_predictions(run.drop, run.store, run.run_time, run.strict)
    run.report("Files left out", result.problems)


@_register_command("--drop", "--warehouse", "--strict")
def merge_predictions(run: Run) -> None:
    """Merge the files in the drop folder into the predictions table."""
    result = drop.merge_predictions(run.drop, run.store, run.run_time, run.strict)
    run.report("Files left out", result.problems)
    run.report("Outcomes", result.rows.groupBy("outcome").count())


@_register_command("--drop", "--warehouse", "--strict", warehouse=None)
def track_models(run: Run) -> None:
    """Count predictions per universe in the drop folder and log the counts."""
    result = drop.track_models(run.spark, run.drop, run.run_time, run.store, run.strict)
    run.report("Files left out", result.problems)
    run.report("Metrics", result.rows)
    print("Total predictions:", result.total)


@_register_command(
    "--inputs",
    "--drop",
    "--output",
    "--warehouse",
    "--lookback-days",
    "--strict",
    warehouse=None,
)
def prediction_truth(run: Run) -> None:
    """Backfill realised returns for the predictions in the drop folder."""
    result = drop.backfill_prediction_truth(
        run.tables["price_bars"],
        run.drop,
        run.output,
        run.store,
        run.lookback_days,
        run.strict,
    )
    run.report("Files left out", result.problems)
    print("Rows found:", result.rows.count())


@_register_command("--inputs", "--warehouse")
def log_skill(run: Run) -> None:
    """Append monthly scores for the stored predictions to the metric log."""
    predictions_df = run.store.table(PREDICTIONS).read()
    models.log_skill(predictions_df, run.tables["price_bars"], run.store, run.run_time)


@_register_command("--inputs", "--output", "--drop", "--first")
def forecast(run: Run) -> None:
    """Train and save the baseline model, and write its predictions to the drop folder."""
    bars_df = run.tables["price_bars"]
    model = models.train_forecast(bars_df, run.first, run.output)
    if model is None:
        raise SystemExit(f"There are no returns before {run.first} to learn from")
    predictions_df = models.deliver_forecast(
        model, bars_df, run.first, run.drop, run.run_time
    )
    print(f"{model} made {predictions_df.count()} predictions")


@_register_command("--inputs", "--model", "--drop", "--day")
def forecast_next_day(run: Run) -> None:
    """Write the saved baseline model's predictions for the next trading day."""
    model = models.load_forecast(run.spark, run.model)
    bars_df = run.tables["price_bars"]
    predictions_df = models.deliver_next_day(
        model, bars_df, run.day, run.drop, run.run_time
    )
    print(f"{model} made {predictions_df.count()} predictions for {run.day}")


@_register_command(
    *("--inputs", "--warehouse", "--start", "--timeline", "--detone", "--dry-run"),
    *("--lookback", "--step", "--coverage", "--min-symbols"),
)
def build_networks(run: Run) -> None:
    """Store the central and peripheral portfolios of every rolling window."""
    rules = WindowRules(
        run.lookback, run.step, run.coverage, min_symbols=run.min_symbols
    )
    flags = run.timeline, run.dry_run, run.detone
    effective_settings = portfolios.build_network_portfolios(
        run.tables, run.store, run.run_time.date(), rules, run.start, *flags
    )
    for name, value in effective_settings.items():
        print(f"{name}: {value}")


@_register_command("--inputs", "--warehouse", "--lookback", "--step", "--coverage")
def refresh_networks(run: Run) -> None:
    """Update the cached networks, building only those that are new or whose prices changed."""
    rules = WindowRules(run.lookback, run.step, run.coverage)
    networks_df = network_cache.refresh_networks(
        run.tables, run.store, run.run_time.date(), rules
    )
    run.report("Networks", networks_df.groupBy("action").count())


@_register_command(
    *(
        "--inputs",
        "--warehouse",
        "--universe",
        "--start",
        "--end",
        "--min-history",
        "--lookback",
    ),
    *("--detone", "--cap"),
    start=settings.STUDY_START,
)
def allocate(run: Run) -> None:
    """Store today's capped risk parity weights for one universe."""
    config = portfolios.AllocationConfig(
        run.universe,
        run.start,
        run.end,
        run.min_history,
        run.lookback,
        run.detone,
        run.cap,
    )
    portfolios.allocate(run.tables, run.store, run.run_time.date(), config)


@_register_command(
    "--inputs", "--warehouse", "--lookback", "--step", "--coverage", "--detone", "--cap"
)
def allocate_rolling(run: Run) -> None:
    """Store the central, peripheral and capped risk parity portfolios of every rolling window."""
    rules = WindowRules(run.lookback, run.step, run.coverage)
    run_date = run.run_time.date()
    portfolios.allocate_rolling(
        run.tables, run.store, run_date, rules, run.detone, run.cap
    )


@_register_command("--inputs", "--output", "--lookback", "--step", "--coverage")
def meet_risk_budgets(run: Run) -> None:
    """Write risk-budgeted weights of every rolling window as Parquet."""
    rules = WindowRules(run.lookback, run.step, run.coverage)
    result = portfolios.solve_risk_budgets(run.tables, run.run_time.date(), rules)
    result.weights.write.parquet(run.output)
    run.report("Windows without a solution", result.unsolved)


@_register_command("--inputs", "--landing", "--warehouse", "--files-per-batch")
def refresh_truth(run: Run) -> None:
    """Update the truth and membership tables from newly landed bars."""
    members_df = resolve_members(
        run.tables["constituents"], run.tables["constituent_pages"]
    )
    bars_stream = stream_input(
        run.spark, run.landing, "price_bars", run.files_per_batch
    )
    truth_refresh.refresh_truth(bars_stream, members_df, run.store, run.run_time.date())


@_register_command("--drop", "--warehouse", "--files-per-batch")
def ingest_drop(run: Run) -> None:
    """Append newly landed prediction files to the predictions table."""
    drop_ingest.ingest_folder(run.drop, run.store, run.run_time, run.files_per_batch)


@_register_command("--inputs", "--landing", "--warehouse", "--files-per-batch")
def score_predictions(run: Run) -> None:
    """Update the daily scores from newly landed predictions."""
    predictions_stream = stream_input(
        run.spark, run.landing, "stored_predictions", run.files_per_batch
    )
    model_scores.score_predictions(
        predictions_stream, run.tables["price_bars"], run.store
    )


@_register_command("--landing", "--bar-landing", "--warehouse", "--files-per-batch")
def settle_predictions(run: Run) -> None:
    """Update the settlement ledger from newly landed predictions and bars."""
    predictions_stream = stream_input(
        run.spark, run.landing, "stored_predictions", run.files_per_batch
    )
    bars_stream = stream_input(
        run.spark, run.bar_landing, "price_bars", run.files_per_batch
    )
    settlement.settle_predictions(predictions_stream, bars_stream, run.store)


@_register_command("--landing", "--warehouse", "--files-per-batch")
def monitor_feed(run: Run) -> None:
    """Update the hourly counts from newly landed bars."""
    bars_stream = stream_input(
        run.spark, run.landing, "price_bars", run.files_per_batch
    )
    feed_monitor.monitor_feed(bars_stream, run.store)


@_register_command("name", "--inputs", "--output", output=None)
def query(run: Run) -> None:
    """Run a predefined query, and print the result or write it as Parquet."""
    result_df = discover_queries()[run.name](run.spark, run.inputs)
    if run.output is None:
        run.report(run.name, result_df)
    else:
        result_df.write.parquet(run.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="marketloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options, defaults in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for flag, spec in (
            {flag: _OPTIONS[flag] for flag in options} | _SHARED_OPTIONS
        ).items():
            option = subparser.add_argument(flag, **spec)
            option.required &= option.dest not in defaults
        subparser.set_defaults(command=handler, **defaults)

    run = parser.parse_args(argv, Run())
    run.run_time = run.run_time or datetime.now(UTC)
    try:
        run.command(run)
    except RejectedFilesError as error:
        raise SystemExit(str(error)) from error
