"""Tests for prediction drop folder jobs. All files, including the invalid ones, are synthetic."""

import math

import pytest
from pyspark.sql.functions import spark_partition_id

from marketloom.operators import prediction_files
from marketloom.plans import drop
from marketloom.sources.drop_folder import read_drop
from marketloom.sources.inputs import SCHEMAS, read_input
from marketloom.sources.tables import METRICS, PREDICTIONS, TRUTH
from marketloom.streaming import drop_ingest
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    create_dataframe,
    collect_sorted_rows,
    utc,
)

NOW = utc("2025-01-09T19:23:29.784816")
FRIDAY = day("2025-01-03")
MONDAY = day("2025-01-06")
TUESDAY = day("2025-01-07")

MIXED_CSV_FILES = {
    "SP500/a.csv": "\ufeffdate,symbol,pred_log_ret\n2025-01-06,aaa,0.01\n2025-01-06,aaa,0.01\r\n",
    "SP500/deep/b.csv": "Ticker,y_hat,Date\nbbb,0.02,2025-01-06\nccc,oops,2025-01-06\n",
    "É 1+%41/c.csv": "as_of,SYM,y_pred,pred,pred,universe\n2025-01-06T22:45-04:00,d,9,0.03,8,X\n",
    "DOW30/d.csv": "date,symbol,score\n2025-01-06,eee,1\n",
    "DOW30/e.csv": "date,symbol,pred,model_name\n2025-01-06,fff,0.04,\n",
    "DOW30/f.csv": "date,symbol,pred_log_ret\n2025-01-06,,0.1\n2025-01-06,NA,0.1\n",
    "g.csv": "date,symbol,pred\n2025-01-06,hhh,0.05\n",
    "SP500/notes.txt": "date,symbol,pred\n2025-01-06,iii,0.05\n",
}
INVALID_CSV_CASES = {
    "no_date_column": "",
    "no_symbol_column": "date,pred\n2025-01-06,1\n",
    "bad_date": "date,symbol,pred\n2025-01-06,a,1\nsoon,a,1\n",
}


@pytest.fixture
def make_drop(tmp_path_factory):
    def create_drop_folder(files):
        drop_dir = tmp_path_factory.mktemp("drop") / "the drop"
        drop_dir.mkdir()
        for path, content in files.items():
            (drop_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (drop_dir / path).write_bytes(content.encode())
        return str(drop_dir)

    return create_drop_folder


@pytest.fixture
def fetches(spark):
    rows = [
        make_bar(FRIDAY, "AAA", 100.0),
        make_bar(MONDAY, "AAA", 110.0),
        make_bar(TUESDAY, "AAA", 55.0),
    ]
    return create_dataframe(spark, rows, SCHEMAS["price_bars"])


def test_parses_each_file_with_its_own_header(spark, make_drop):
    result = drop.read_predictions(spark, make_drop(MIXED_CSV_FILES), NOW, strict=True)
    assert collect_sorted_rows(result.rows) == [
        (MONDAY, "DOW30", "FFF", 0.04, None, "v1", NOW),
        (MONDAY, "DOW30", "NA", 0.1, "baseline", "v1", NOW),
        (MONDAY, "SP500", "AAA", 0.01, "baseline", "v1", NOW),
        (MONDAY, "SP500", "AAA", 0.01, "baseline", "v1", NOW),
        (MONDAY, "SP500", "BBB", 0.02, "baseline", "v1", NOW),
        (MONDAY, "UNKNOWN", "HHH", 0.05, "baseline", "v1", NOW),
        (MONDAY, "É 1+%41", "D", 0.03, "baseline", "v1", NOW),
    ]
    assert collect_sorted_rows(result.problems, "path", "status") == [
        ("DOW30/d.csv", "no_value_column")
    ]


def test_folder_and_table_sources_produce_same_results(spark, data_root, make_drop):
    files_df = read_input(spark, str(data_root / "sf0.01"), "prediction_files")
    drop_dir = make_drop(dict(collect_sorted_rows(files_df, "path", "content")))
    folder_result, table_result = (
        drop.read_predictions(spark, source, NOW) for source in (drop_dir, files_df)
    )
    assert_same_rows(folder_result.rows, table_result.rows.toArrow())
    columns = "path", "status", "n_records"
    assert collect_sorted_rows(folder_result.problems, *columns) == collect_sorted_rows(
        table_result.problems, *columns
    )


def test_folder_table_and_stream_agree_on_hidden_and_empty_files(
    spark, warehouse, make_drop
):
    hidden_paths = ("SP500/.a.csv", "SP500/_b.csv", "_CUSTOM/c.csv")
    files = {
        **dict.fromkeys(hidden_paths, MIXED_CSV_FILES["g.csv"]),
        "SP500/empty.csv": "",
    }
    files_df = create_dataframe(
        spark,
        [(path, NOW, text) for path, text in files.items()],
        SCHEMAS["prediction_files"],
    )
    drop_ingest.ingest_folder(make_drop(files), warehouse, NOW, files_per_batch=3)

    expected = [
        *((path, "ok") for path in hidden_paths),
        ("SP500/empty.csv", "no_date_column"),
    ]
    audit_dfs = [
        drop.audit_drop(spark, source, NOW) for source in (make_drop(files), files_df)
    ]
    for audit_df in (*audit_dfs, warehouse.table(drop_ingest.FILE_LOG).read()):
        assert_same_rows(audit_df.select("path", "status"), expected)
    assert warehouse.table(PREDICTIONS).read().count() == 3


def test_large_file_is_split_across_partitions(spark, make_drop):
    records = (
        f'2025-01-06,"s{n}",1,"é{chr(10) * (n % 4)}""{"x," * n}"\r\n' for n in range(80)
    )
    text = (
        "\ufeff\n\r\ndate,symbol,pred,model_name\n"
        + "".join(records)
        + '2025-01-06,z,1,"\n'
    )
    drop_dir = make_drop({"U/large.csv": text})
    splits_df = read_drop(spark, drop_dir, part_bytes=97)
    assert splits_df.select(spark_partition_id()).distinct().count() > 1
    result_df, expected_df = (
        drop.read_predictions(spark, source, NOW).rows
        for source in (splits_df, drop_dir)
    )
    assert len(collect_sorted_rows(expected_df)) == 81
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_invalid_date_rejects_all_chunks_of_large_file(spark, make_drop):
    n_records = 2 * prediction_files.RECORDS_PER_CHUNK
    text = "date,symbol,pred\n" + "".join(
        f"2025-01-06,s{n},1\n" for n in range(n_records)
    )
    result = drop.read_predictions(
        spark, make_drop({"A/a.csv": text, "B/b.csv": text + "?"}), NOW
    )
    assert collect_sorted_rows(result.rows.distinct().groupBy("universe").count()) == [
        ("A", n_records)
    ]
    assert collect_sorted_rows(result.problems, "status", "n_records") == [
        ("bad_date", n_records + 1)
    ]


def test_track_models_appends_counts_on_every_run(spark, warehouse, make_drop):
    for _ in range(2):
        assert (
            drop.track_models(spark, make_drop(MIXED_CSV_FILES), NOW, warehouse).total
            == 7
        )
    counts = {"DOW30": 2.0, "SP500": 3.0, "UNKNOWN": 1.0, "É 1+%41": 1.0}
    expected = [
        (NOW.date(), universe, "pred_count", count, "all", NOW)
        for universe, count in counts.items()
    ]
    assert_same_rows(warehouse.table(METRICS).read(), expected * 2)


def test_track_models_reports_zero_for_empty_folder(spark, make_drop):
    result = drop.track_models(spark, make_drop({}), NOW)
    assert (result.total, result.rows.count(), result.rows.columns) == (
        0,
        0,
        list(METRICS.columns),
    )


@pytest.mark.parametrize("status", INVALID_CSV_CASES)
def test_strict_mode_raises_before_writing(
    spark, warehouse, make_drop, fetches, tmp_path, status
):
    drop_dir = make_drop(
        {
            "SP500/a.csv": MIXED_CSV_FILES["SP500/a.csv"],
            "SP500/z.csv": INVALID_CSV_CASES[status],
        }
    )
    with pytest.raises(
        prediction_files.RejectedFilesError, match=rf"SP500/z.csv \({status}\)"
    ):
        drop.track_models(spark, drop_dir, NOW, warehouse, strict=True)
    with pytest.raises(prediction_files.RejectedFilesError):
        drop.backfill_prediction_truth(
            fetches, drop_dir, str(tmp_path), warehouse, strict=True
        )
    assert not any(tmp_path.iterdir())


def test_backfill_starting_on_monday_requires_longer_lookback(
    warehouse, make_drop, fetches, tmp_path
):
    drop_dir = make_drop(
        {f"{universe}/a.csv": "date,symbol\n2025-01-06,aaa\n" for universe in "AB"}
    )
    assert (
        drop.backfill_prediction_truth(fetches, drop_dir, str(tmp_path)).rows.count()
        == 0
    )
    drop.backfill_prediction_truth(
        fetches, drop_dir, str(tmp_path), warehouse, lookback_days=3
    )
    expected = [
        (MONDAY, universe, "AAA", 110.0, 0.1, math.log(1.1)) for universe in "AB"
    ]
    assert_same_rows(warehouse.table(TRUTH).read(), expected)


def test_price_fetch_range_handles_sentinel_dates(make_drop, fetches, tmp_path):
    drop_dir = make_drop(
        {"U/a.csv": "date,symbol\n0001-01-01,aaa\n9999-12-31,aaa\n2025-01-06,aaa\n"}
    )
    assert (
        drop.backfill_prediction_truth(fetches, drop_dir, str(tmp_path)).rows.count()
        == 1
    )


def test_index_uses_own_header_aliases_and_reports_fetch_range(spark, make_drop):
    index = drop.index_predictions(spark, make_drop(MIXED_CSV_FILES))
    assert collect_sorted_rows(index.problems, "path", "status") == [
        ("É 1+%41/c.csv", "no_date_column")
    ]
    assert {(MONDAY, "EEE", "DOW30"), (MONDAY, None, "DOW30")} < set(
        collect_sorted_rows(index.rows)
    )
    assert (index.fetch_from, index.fetch_until) == (day("2025-01-04"), TUESDAY)
