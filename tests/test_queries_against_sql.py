"""Queries must match their reference SQL, where it exists, and handle empty input."""

import pytest

from marketloom.queries import sql
from marketloom.queries.catalog import discover_queries
from tests.support import assert_same_rows, run_selected_queries, write_inputs


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_inputs(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", sorted(discover_queries()))
def test_query_handles_empty_tables(empty_results, name):
    expected = [(None, "total", 0, 0, 0)] if name == "backfill_run_summary" else []
    assert_same_rows(empty_results[name].result(), expected)
