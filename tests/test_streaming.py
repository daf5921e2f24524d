"""Incremental jobs must match batch results despite out-of-order data, duplicates and restarts."""

import math
import random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from marketloom.queries.common import RUN_TIME
from marketloom.sources.inputs import SCHEMAS, stream_input
from marketloom.sources.tables import MEMBERSHIP, PREDICTIONS, TRUTH
from marketloom.sources.warehouse import Table
from marketloom.streaming import drop_ingest, model_scores, settlement
from tests import awkward_market
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    make_bar,
    day,
    create_dataframe,
    collect_sorted_rows,
    utc,
)


class LandingZone:
    """A streaming source directory where tests write Parquet files for one input table."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = base_dir / table
        self.table = table
        self.folder.mkdir()

    def deliver(self, rows):
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[self.table]),
            self.folder / f"{uuid4()}.parquet",
        )

    def stream(self):
        return stream_input(self.spark, str(self.folder), self.table, files_per_batch=1)


def run_with_faults(landing_zone, job, fault_injector):
    """Run the job on shuffled, overlapping batches, injecting one failure and then restarting."""
    rows = awkward_market.tables()[landing_zone.table]
    random.Random(3).shuffle(rows)
    landing_zone.deliver(rows[: len(rows) // 2])
    job(landing_zone.stream())
    landing_zone.deliver(rows[len(rows) // 3 :])
    with fault_injector:
        job(landing_zone.stream())
    job(landing_zone.stream())


def test_drop_ingest_reads_nested_directories(spark, warehouse, tmp_path):
    (tmp_path / "drop/U").mkdir(parents=True)
    for name in "ab":
        (tmp_path / f"drop/U/{name}.csv").write_text(
            "date,symbol,pred\n2025-01-02,a,1\n"
        )
        drop_ingest.ingest_folder(str(tmp_path / "drop"), warehouse, RUN_TIME)
    counts_df = drop_ingest.get_running_counts(warehouse)
    assert collect_sorted_rows(counts_df, "universe", "n_predictions", "n_files") == [
        ("U", 2, 2)
    ]


def test_prediction_is_scored_when_bar_arrives_or_is_restated(
    spark, warehouse, tmp_path
):
    friday = day("2025-01-03")
    monday = day("2025-01-06")
    landing_zone = LandingZone(spark, tmp_path, "stored_predictions")
    bar_rows = []
    landing_zone.deliver([(monday, "U", "A", 0.0, "m", "1", None)])
    for new_bar, expected_mae in [
        (make_bar(friday, "A", 10.0), []),
        (make_bar(monday, "A", 20.0), [(math.log(2),)]),
        (make_bar(friday, "A", 5.0, utc("2025-02-01T00:00")), [(math.log(4),)]),
        (make_bar(monday, "A", None, utc("2025-02-01T00:00")), []),
    ]:
        bar_rows.append(new_bar)
        bars_df = create_dataframe(spark, bar_rows, SCHEMAS["price_bars"])
        model_scores.score_predictions(landing_zone.stream(), bars_df, warehouse)
        assert_same_rows(
            warehouse.table(model_scores.MODEL_SCORES).read().select("mae"),
            expected_mae,
        )


def test_new_bars_settle_pending_predictions(spark, warehouse, tmp_path):
    friday, saturday, monday, tuesday = (day(f"2025-01-0{n}") for n in (3, 4, 6, 7))
    prediction_zone, bar_zone = (
        LandingZone(spark, tmp_path, t) for t in ("stored_predictions", "price_bars")
    )
    dates = friday, saturday, monday, tuesday
    prediction_zone.deliver([(date, "U", "A", 0.1, None, None, None) for date in dates])
    for new_bar, expected_statuses in [
        (make_bar(friday, "A", 10.0), ["no_return", "pending", "pending", "pending"]),
        (
            make_bar(monday, "A", 20.0),
            ["no_return", "market_closed", "settled", "pending"],
        ),
    ]:
        bar_zone.deliver([new_bar])
        settlement.settle_predictions(
            prediction_zone.stream(), bar_zone.stream(), warehouse
        )
        ledger_df = warehouse.table(settlement.LEDGER).read()
        assert [
            status for _, status in collect_sorted_rows(ledger_df, "date", "status")
        ] == expected_statuses
