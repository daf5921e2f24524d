"""Test helpers for building input tables and comparing results."""

import io
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, time
from itertools import count
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.queries import sql
from marketloom.queries.catalog import discover_queries
from marketloom.sources.inputs import SCHEMAS


def day(text):
    return date.fromisoformat(text)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_bar(trade_date, symbol, adj_close, fetched_at=None, close=None):
    """Build a price bar row, by default unadjusted and fetched at 21:00 UTC on the trade date."""
    close = adj_close if close is None else close
    fetched_at = fetched_at or datetime.combine(trade_date, time(21), UTC)
    return (trade_date, symbol, close, close, close, close, adj_close, 100, fetched_at)


def to_arrow_table(rows, ddl):
    return _build_arrow_table(rows, to_arrow_schema(StructType.fromDDL(ddl)))


def _build_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(spark, rows, ddl):
    return spark.createDataFrame(to_arrow_table(rows, ddl), ddl)


def write_inputs(data_dir, **tables):
    assert tables.keys() <= SCHEMAS.keys()
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_reference_sql(data_dir, query_name, fetched_before=None):
    """Run a library SQL statement in DuckDB, optionally filtering price bars by fetch time."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            view_sql = f"FROM '{data_dir}/{table}.parquet'"
            if table == "price_bars" and fetched_before:
                view_sql += f" WHERE fetched_at < TIMESTAMPTZ '{fetched_before}'"
            connection.execute(f"CREATE VIEW {table} AS {view_sql}")
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def run_selected_queries(request, spark, data_dir):
    """Run the queries named by a fixture's tests, concurrently because query planning is slow."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_query(name):
        return discover_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        query_names = sorted({item.callspec.params["name"] for item in dependent_tests})
        return {name: pool.submit(run_query, name) for name in query_names}


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = df.select(*columns or "*").toArrow()
    rows = (tuple(row.values()) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(result, expected, rtol=1e-9, atol=1e-13):
    """Assert that a result matches an Arrow table or a list of tuples, ignoring row order.

    Null and NaN are distinct. If `expected` is an Arrow table, column names and types must match.
    """
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        assert [dtype.id for dtype in actual.schema.types] == [
            dtype.id for dtype in expected.schema.types
        ]
    else:
        expected = _build_arrow_table(
            expected, pa.schema(zip(actual.column_names, actual.schema.types))
        )
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        np.testing.assert_array_equal(
            actual[name].is_null(), expected[name].is_null(), name
        )
        np.testing.assert_allclose(
            actual[name], expected[name], rtol, atol, err_msg=name
        )


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def plans_at(owner, method):
    """Capture the physical plan of each DataFrame checkpointed or written by the given method."""
    original, plans = getattr(owner, method), []

    def capture_plan(self, *args, **kwargs):
        plans.append(
            get_physical_plan(self._df if isinstance(self, DataFrameWriter) else self)
        )
        return original(self, *args, **kwargs)

    with patch.object(owner, method, capture_plan):
        yield plans


def get_shuffled_columns(*plans):
    """Return the input column names of each shuffle in the given physical plans."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def get_partition_sizes(df):
    """Return the row count of each non-empty partition."""
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


class SimulatedClusterFailure(Exception):
    """Raised to simulate losing the cluster during a job."""


@contextmanager
def stopping_at(owner, method, call=1):
    """Inject a failure on the given call to a method (1-based) and assert that the job raises."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedClusterFailure("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
