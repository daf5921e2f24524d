"""Reading the prediction drop: CSV files whose headers differ from model to model.

``files`` has one row per file, with its relative ``path``, ``modified_at`` and ``content``; a large
file may have several, each with the header. It is first cut into ``records``; checkpoint those if
more than one result is wanted from them. A fault in any record's date rejects its whole file,
because it casts doubt on how the others were written.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    bool_and,
    bool_or,
    col,
    concat,
    count_if,
    explode_outer,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    substring_index,
    transform,
    upper,
    when,
)

from marketloom.functions import csv_text
from marketloom.partitioning import (
    ROW_GROUP_BYTES,
    broadcast_if_small,
    repartition_by_keys,
    repartition_if_small,
)
from marketloom.sources.tables import PREDICTIONS

# The header names accepted for each field, most preferred first, when loading predictions ...
LOAD_HEADERS = {
    "date": ("date", "Date", "as_of", "timestamp"),
    "symbol": ("symbol", "ticker", "SYM", "Symbol", "Ticker"),
    "value": (
        "pred_log_ret",
        "pred",
        "pred_ret",
        "predicted",
        "y_hat",
        "y_pred",
        "prediction",
    ),
    "model_name": ("model_name",),
    "version": ("version",),
    "run_timestamp": ("run_timestamp",),
}
# ... and when only listing what is predicted.
KEY_HEADERS = {
    "date": ("date", "Date"),
    "symbol": ("symbol", "Symbol", "ticker", "Ticker"),
}

# What a file stands for if it has no such column, or lies outside any universe's folder.
DEFAULT_MODEL = "baseline"
DEFAULT_VERSION = "v1"
UNKNOWN_UNIVERSE = "UNKNOWN"

# Statuses of faulty files. A file that merely has no value column is skipped, not rejected.
REJECTION_REASONS = ("no_date_column", "no_symbol_column", "bad_date")

# Large files are parsed by many tasks, in chunks of this many records.
RECORDS_PER_CHUNK = 2_000

_RECORD_COLUMNS = (
    "path",
    "modified_at",
    "universe",
    "date_column",
    "symbol_column",
    "has_columns",
    "is_record",
    "bad_date",
    "date",
    "symbol",
)


class RejectedFilesError(ValueError):
    """The drop holds faulty files and the job was told to be strict."""


def parse_prediction_records(files: DataFrame, run_time: datetime) -> DataFrame:
    """Every record with all fields of a prediction. ``run_time`` stamps files that have no time."""

    def or_default(field: str, value: Column, default: object) -> Column:
        return (
            when(col(f"{field}_column").isNull(), default).otherwise(value).alias(field)
        )

    return _parse_records(files, LOAD_HEADERS).select(
        *_RECORD_COLUMNS,
        "value_column",
        csv_text.parse_number(col("value")).alias("pred_log_ret"),
        or_default("model_name", col("model_name"), DEFAULT_MODEL),
        or_default("version", col("version"), DEFAULT_VERSION),
        or_default(
            "run_timestamp", csv_text.parse_timestamp(col("run_timestamp")), run_time
        ),
    )


def parse_key_records(files: DataFrame) -> DataFrame:
    """Every record with only its date and symbol. Files need no value column for this."""
    return _parse_records(files, KEY_HEADERS).select(*_RECORD_COLUMNS)


def audit_files(records: DataFrame) -> DataFrame:
    """One row per CSV file: the header names chosen, its number of records and its ``status``."""
    chosen = [name for name in records.columns if name.endswith("_column")]
    status = (
        when(col("date_column").isNull(), "no_date_column")
        .when(col("symbol_column").isNull(), "no_symbol_column")
        .when(bool_or("bad_date"), "bad_date")
        .when(~bool_and("has_columns"), "no_value_column")
        .otherwise("ok")
    )
    return records.groupBy("path", "universe", "modified_at", *chosen).agg(
        count_if("is_record").alias("n_records"), status.alias("status")
    )


def problem_files(records: DataFrame, strict: bool = False) -> DataFrame:
    """The audit of the rejected and skipped files.

    Raises:
        RejectedFilesError: If ``strict`` is set and any file is rejected.
    """
    problems = audit_files(records).filter(col("status") != "ok")
    if strict:
        examples = (
            problems.filter(col("status").isin(*REJECTION_REASONS))
            .orderBy("path")
            .take(5)
        )
        if examples:
            listed = ", ".join(f"{file.path} ({file.status})" for file in examples)
            raise RejectedFilesError(f"Rejected prediction files, among them {listed}")
    return problems


def filter_valid_records(records: DataFrame) -> DataFrame:
    """The complete predictions of accepted files, with their ``path`` and ``modified_at``."""
    complete = _filter_accepted_records(records).dropna(
        subset=["date", "symbol", "pred_log_ret"]
    )
    return complete.select(*PREDICTIONS.columns, "path", "modified_at")


def to_predictions(records: DataFrame) -> DataFrame:
    """The usable records as rows of the predictions table. Repeats stay."""
    return filter_valid_records(records).select(*PREDICTIONS.columns)


def get_prediction_keys(records: DataFrame) -> DataFrame:
    """The distinct dates, symbols and universes of the accepted files, nulls included."""
    return (
        _filter_accepted_records(records)
        .select("date", "symbol", "universe")
        .distinct()
    )


def _filter_accepted_records(records: DataFrame) -> DataFrame:
    """The records of sound files. Uncounted, the faulty ones would look as large as the drop."""
    misdated = broadcast_if_small(records.filter("bad_date").select("path").distinct())
    return records.filter("has_columns AND is_record").join(
        misdated, "path", "left_anti"
    )


def _parse_records(files: DataFrame, headers: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per record with the text of each field, and a placeholder for a file without any."""
    texts = {
        field: csv_text.cell_text(get("cells", f"{field}_position"))
        for field in headers
    }
    return (
        repartition_by_keys(_split_into_chunks(files, headers), "path", "chunk")
        .withColumn("record", explode_outer("records"))
        .withColumn("cells", csv_text.split_cells(col("record")))
        .withColumns(texts)
        .withColumn("parsed_date", csv_text.parse_date(col("date")))
        .withColumns(
            {
                "is_record": col("record").isNotNull(),
                "bad_date": col("date").isNotNull() & col("parsed_date").isNull(),
                "date": col("parsed_date"),
                "symbol": upper("symbol"),
            }
        )
    )


def _split_into_chunks(
    files: DataFrame, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Runs of raw records, each with the name and position of every field in its file's header."""
    path = col("path")
    folder = when(path.contains("/"), substring_index(path, "/", 1))
    names = {
        f"{field}_column": get(array_intersect(lit(list(accepted)), "header"), 0)
        for field, accepted in headers.items()
    }
    positions = {
        f"{field}_position": array_position("header", col(f"{field}_column")).cast(
            "int"
        )
        - 1
        for field in headers
    }
    required = [
        f"{field}_column" for field in ("date", "symbol", "value") if field in headers
    ]
    starts = sequence(lit(2), greatest(size("lines"), lit(2)), lit(RECORDS_PER_CHUNK))
    chunks = transform(starts, lambda start: F.slice("lines", start, RECORDS_PER_CHUNK))
    return (
        repartition_if_small(files, "path", "content", bytes_per_core=ROW_GROUP_BYTES)
        .filter(path.endswith(".csv"))
        .withColumn("lines", csv_text.split_records(col("content")))
        .withColumn(
            "header",
            transform(csv_text.split_cells(get("lines", 0)), csv_text.cell_text),
        )
        .withColumns(names)
        .withColumns(positions)
        .select(
            "path",
            "modified_at",
            folder.otherwise(UNKNOWN_UNIVERSE).alias("universe"),
            *names,
            *positions,
            concat(*required).isNotNull().alias("has_columns"),
            posexplode(chunks).alias("chunk", "records"),
        )
    )
