import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from marketloom.plans import maintenance
from marketloom.sources.inputs import Inputs
from marketloom.sources.locations import Location
from marketloom.sources.tables import MEMBERSHIP, METRICS, PREDICTIONS, TRUTH
from marketloom.sources.warehouse import PERIODS, Table, Warehouse
from tests.support import (
    assert_same_rows,
    day,
    create_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    run_reference_sql,
    stopping_at,
)

JANUARY = day("2025-01-31")
FEBRUARY = day("2025-02-03")
MARCH = day("2025-03-03")


@pytest.fixture(params=PERIODS)
def truth(request, spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "the ware'house"), period=request.param
    ).table(TRUTH)


def row(date, symbol, close=1.0):
    return (date, "SP500", symbol, close, 0.5, 0.25)


def make_truth_df(spark, *rows):
    return create_dataframe(spark, rows, TRUTH.schema)


def list_data_files(table):
    return sorted(Path(table.location.bare_path).rglob("*.parquet"))


def test_append_resolves_columns_by_name_and_casts_types(spark, truth):
    ddl = "log_ret float, arith_ret double, close int, symbol string, universe string, date date"
    truth.append(create_dataframe(spark, [(0.25, 0.5, 1, "A", "SP500", JANUARY)], ddl))
    assert collect_sorted_rows(truth.read()) == [row(JANUARY, "A")]
    assert dict(truth.read().dtypes) == TRUTH.columns
    with pytest.raises(AnalysisException):
        truth.append(truth.read().drop("close"))


def test_empty_input_writes_no_data_files(spark, truth):
    for write in (
        truth.append,
        truth.append_missing,
        truth.merge,
        truth.overwrite_periods,
    ):
        write(make_truth_df(spark))
    assert list_data_files(truth) == []


@pytest.mark.parametrize("spec", [PREDICTIONS, METRICS], ids=lambda spec: spec.name)
def test_omitted_run_timestamp_defaults_to_write_time(spark, warehouse, spec):
    table = warehouse.table(spec)
    start_time = datetime.now(UTC)
    nulls_df = create_dataframe(spark, [(None,) * len(spec.columns)], spec.schema)
    table.append(nulls_df)
    table.append(nulls_df.drop("run_timestamp"))
    spark.sql(f"INSERT INTO {table.name} (universe, month) VALUES ('U', NULL)")
    (first_ts,), (second_ts,), explicit_null_row = collect_sorted_rows(
        table.read(), "run_timestamp"
    )
    assert start_time <= first_ts <= second_ts <= datetime.now(UTC)
    assert explicit_null_row == (None,)


def test_new_catalog_reads_existing_rows(spark, warehouse):
    existing_rows = [row(JANUARY, "A"), row(None, "B")]
    warehouse.table(TRUTH).append(make_truth_df(spark, *existing_rows))
    reopened = Warehouse(
        spark, str(warehouse.root), f"{warehouse.database}_again", "month"
    )
    assert collect_sorted_rows(reopened.table(TRUTH).read()) == existing_rows
    with pytest.raises(ValueError, match="not partitioned by day"):
        Warehouse(spark, str(warehouse.root), period="day").table(TRUTH)
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, f"{warehouse.root}-other", warehouse.database).table(TRUTH)


def test_files_are_sorted_by_key_and_reads_are_pruned_by_date(spark, truth):
    rows = [
        row(date, symbol) for symbol in "CAB" for date in (JANUARY, FEBRUARY, MARCH)
    ]
    truth.append(make_truth_df(spark, *rows))
    files = list_data_files(truth)
    assert [pq.read_table(file)["symbol"].to_pylist() for file in files] == [
        ["A", "B", "C"]
    ] * 3
    # Corrupt the other partitions so the read succeeds only if they are pruned.
    for file in (files[0], files[2]):
        file.write_text("not parquet")
    assert collect_sorted_rows(truth.read(FEBRUARY, FEBRUARY)) == [
        row(FEBRUARY, s) for s in "ABC"
    ]


def test_views_reflect_subsequent_appends(spark, warehouse):
    sp500_view, dow30_view, _ = maintenance.create_index_views(warehouse)
    assert sp500_view.endswith("`truth_sp500`")
    for expected_count in (0, 1, 4):
        assert (
            collect_sorted_rows(spark.table(sp500_view))
            == [row(JANUARY, "A")] * expected_count
        )
        for spec in (TRUTH, MEMBERSHIP):
            warehouse.table(spec).append(make_truth_df(spark, row(JANUARY, "A")))
    assert spark.table(dow30_view).count() == 0


def test_view_date_filter_prunes_partitions_of_both_tables_in_new_catalog(
    spark, tmp_path
):
    original_warehouse = Warehouse(spark, str(tmp_path))
    for spec in (TRUTH, MEMBERSHIP):
        original_warehouse.table(spec).append(
            make_truth_df(spark, row(JANUARY, "A"), row(MARCH, "A"))
        )
    maintenance.create_index_views(original_warehouse)

    database = Warehouse(
        spark, str(tmp_path), f"{original_warehouse.database}_again"
    ).database
    recent_df = spark.sql(
        f"SELECT * FROM {database}.truth_sp500 WHERE date > '2025-03-01'"
    )
    pruned_tables = re.findall(
        r"/(\w+)/date=.*\nPartitionFilters: .*> 2025-03-01",
        get_physical_plan(recent_df),
    )
    assert set(pruned_tables) == {TRUTH.name, MEMBERSHIP.name}
    assert collect_sorted_rows(recent_df) == [row(MARCH, "A")]


def test_sql_inserts_are_visible_to_reads_and_merges(spark, truth):
    truth.append(make_truth_df(spark, row(JANUARY, "A")))
    insert_df = make_truth_df(spark, row(JANUARY, "B"), row(MARCH, "A"), row(None, "A"))
    spark.sql(
        f"INSERT INTO {truth.name} BY NAME SELECT * FROM {{plain}}", plain=insert_df
    )
    assert collect_sorted_rows(truth.read(FEBRUARY, MARCH)) == [row(MARCH, "A")]
    truth.merge(make_truth_df(spark, row(MARCH, "A", 2.0)))
    expected = [
        row(JANUARY, "A"),
        row(JANUARY, "B"),
        row(MARCH, "A", 2.0),
        row(None, "A"),
    ]
    assert collect_sorted_rows(truth.read()) == expected


def test_replace_days_overwrites_or_clears_only_listed_dates(spark, truth):
    unchanged_rows = [row(day("2025-01-30"), "A"), row(None, "A")]
    truth.append(
        make_truth_df(spark, *unchanged_rows, row(JANUARY, "A"), row(MARCH, "A"))
    )
    truth.replace_days(
        make_truth_df(spark, row(FEBRUARY, "B")), [JANUARY, FEBRUARY, MARCH]
    )
    assert_same_rows(truth.read(), [*unchanged_rows, row(FEBRUARY, "B")])


def test_merge_rewrites_only_affected_partitions(spark, truth):
    truth.append(
        make_truth_df(spark, row(JANUARY, "A"), *[row(FEBRUARY, s) for s in "AABB"])
    )
    january_file = list_data_files(truth)[0]
    source_rows = [row(FEBRUARY, "A", None), row(MARCH, "A")]
    for _ in range(2):
        truth.merge(make_truth_df(spark, *source_rows))
        assert_same_rows(
            truth.read(), [row(JANUARY, "A"), *[row(FEBRUARY, "B")] * 2, *source_rows]
        )
    assert january_file.exists()


def test_merge_reports_outcome_for_every_table_row(spark, truth):
    truth.append(
        make_truth_df(spark, row(None, "A"), row(FEBRUARY, "A"), row(FEBRUARY, "B"))
    )
    result_df = truth.merge_with_outcome(
        make_truth_df(spark, row(FEBRUARY, "A", 2.0), row(MARCH, "A"))
    )
    assert [r[-1] for r in collect_sorted_rows(result_df)] == [
        "replaced",
        "kept",
        "inserted",
        "kept",
    ]
    assert collect_sorted_rows(result_df.drop("outcome")) == collect_sorted_rows(
        truth.read()
    )


def test_merge_failure_during_staging_leaves_table_unchanged(spark, warehouse):
    existing_rows = [row(JANUARY, "A"), row(JANUARY, "B")]
    warehouse.table(TRUTH).append(make_truth_df(spark, *existing_rows))
    with stopping_at(Location, "touch"):
        warehouse.table(TRUTH).merge(make_truth_df(spark, row(JANUARY, "A", 2.0)))
    assert collect_sorted_rows(warehouse.table(TRUTH).read()) == existing_rows


@pytest.mark.parametrize("move", range(1, 6))
def test_merge_failure_during_publish_causes_no_data_loss(spark, warehouse, move):
    unchanged_rows = [row(JANUARY, "B"), row(MARCH, "B")]
    source_rows = [row(JANUARY, "A", 2.0), row(MARCH, "A", 2.0)]
    warehouse.table(TRUTH).append(
        make_truth_df(spark, row(JANUARY, "A"), *unchanged_rows)
    )
    with stopping_at(Location, "move_to", move):
        warehouse.table(TRUTH).merge(make_truth_df(spark, *source_rows))
    warehouse.table(TRUTH).append(make_truth_df(spark, row(JANUARY, "C")))
    assert_same_rows(
        warehouse.table(TRUTH).read(),
        [*unchanged_rows, *source_rows, row(JANUARY, "C")],
    )


@pytest.mark.parametrize("method, call", [("touch", 1), ("move_to", 2)])
def test_append_once_is_idempotent_after_failure(spark, truth, method, call):
    rows = [row(JANUARY, "A"), row(JANUARY, "A"), row(FEBRUARY, "A")]
    truth.append(make_truth_df(spark, row(FEBRUARY, "Z")))
    with stopping_at(Location, method, call):
        truth.append_once(make_truth_df(spark, *rows), batch="b")
    for _ in range(2):
        truth.append_once(make_truth_df(spark, *rows), batch="b")
        assert collect_sorted_rows(truth.read()) == [*rows, row(FEBRUARY, "Z")]


def test_warehouse_setup_is_idempotent(spark, awkward_dir, warehouse):
    for _ in range(2):
        summary_df = maintenance.set_up_warehouse(Inputs(spark, awkward_dir), warehouse)
    assert_same_rows(summary_df, run_reference_sql(awkward_dir, "warehouse_setup"))


def test_membership_repair_is_idempotent(spark, awkward_dir, warehouse):
    maintenance.load_history(Inputs(spark, awkward_dir), warehouse, TRUTH, MEMBERSHIP)
    added_df = maintenance.repair_membership(warehouse)
    assert_same_rows(added_df, run_reference_sql(awkward_dir, "membership_repair"))
    files = list_data_files(warehouse.table(MEMBERSHIP))
    assert maintenance.repair_membership(warehouse).count() == 0
    assert list_data_files(warehouse.table(MEMBERSHIP)) == files


def test_compaction_recovers_from_failure_and_quarantines_null_keys(
    spark, awkward_dir, warehouse
):
    maintenance.load_history(Inputs(spark, awkward_dir), warehouse, TRUTH)
    expected = run_reference_sql(awkward_dir, "truth_compaction").select(
        list(TRUTH.columns)
    )
    with stopping_at(Table, "replace"):
        maintenance.compact_truth(warehouse)
    maintenance.compact_truth(warehouse)
    assert_same_rows(warehouse.table(TRUTH).read(), expected)

    with stopping_at(Location, "move_to", call=2):
        maintenance.compact_truth(warehouse)
    assert_same_rows(warehouse.table(TRUTH).read(), expected)
    assert warehouse.table(maintenance.TRUTH_QUARANTINE).read().count() == 3
