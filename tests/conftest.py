import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from marketloom import partitioning
from marketloom.sources.inputs import Inputs
from marketloom.sources.warehouse import Warehouse
from tests import awkward_market
from tests.support import make_bar, utc, write_inputs

SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="awkward,sf0.01",
        help="what to check the queries on: folders in TEST_DATA_DIR, or the hand-built 'awkward'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data-sets").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.config(
        conf=SparkConf().setAll(SESSION_SETTINGS.items())
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_market.tables())


@pytest.fixture(scope="session")
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture
def make_inputs(spark, tmp_path_factory):
    """Return a factory that builds input tables from lists of rows; omitted tables are empty."""
    return lambda **tables: Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), period="month")


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the partition and broadcast thresholds so small inputs get large-scale query plans."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_KEYS", 50)


@pytest.fixture(scope="session")
def busy_market(spark, tmp_path_factory):
    """Build 30 days of inputs for 40 symbols in two universes, with one hot symbol and restated bars."""
    days = [date(2024, 12, 1) + timedelta(2 * i) for i in range(30)]
    symbols = [f"S{i:02d}" for i in range(40)]
    refetched_at = utc("2025-02-01T00:00")
    bars = [
        make_bar(day, s, 10.0 + t + n)
        for t, day in enumerate(days)
        for n, s in enumerate(symbols)
    ]
    bars += [
        make_bar(days[t % 3], "S00", 1.0 + t, refetched_at + timedelta(minutes=t))
        for t in range(600)
    ]
    bars += [
        make_bar(days[5], symbol, 7.0, refetched_at) for symbol in (*symbols[:4], None)
    ] * 2
    members = [("U", symbol) for symbol in symbols] + [
        ("V", symbol) for symbol in symbols[::2]
    ]
    stored_keys = [
        (day, "U", symbol) for day in (None, *days[:2]) for symbol in (*symbols, "GONE")
    ]
    input_dir = write_inputs(
        tmp_path_factory.mktemp("busy"),
        price_bars=bars,
        constituents=members,
        stored_membership=stored_keys,
        stored_truth=[(*key, 1.0, 0.0, None) for key in stored_keys],
        stored_predictions=[
            (day, "U", s, 0.1, "m", "1", refetched_at) for day in days for s in symbols
        ],
    )
    return Inputs(spark, input_dir)
