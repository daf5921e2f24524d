"""Incremental ingestion of prediction files from the drop folder."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from marketloom.functions.times import utc_date
from marketloom.operators import prediction_files
from marketloom.scratch import checkpoint
from marketloom.sources.drop_folder import stream_drop
from marketloom.sources.tables import PREDICTIONS, TableSpec
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.runner import process_available

# Audit log of every processed file, with the reason if it was rejected or skipped.
FILE_LOG = TableSpec(
    name="prediction_file_log",
    columns={
        "landed_on": "date",
        "path": "string",
        "universe": "string",
        "modified_at": "timestamp",
        "n_records": "bigint",
        "status": "string",
    },
    key=("path",),
    dated_by="landed_on",
)

# Per-batch ingestion counts. Each file belongs to only one batch, so the counts are additive.
BATCH_COUNTS = TableSpec(
    name="prediction_batch_counts",
    columns={
        "universe": "string",
        "date": "date",
        "n_predictions": "bigint",
        "n_files": "bigint",
        "last_modified_at": "timestamp",
    },
    key=("universe", "date"),
)


def ingest_drop(
    file_stream: DataFrame, warehouse: Warehouse, run_time: datetime
) -> None:
    """Append each file's valid records to the predictions table exactly once, and log the file.

    Paths that have already been processed are ignored.
    """
    target_table, counts_table, log_table = map(
        warehouse.table, (PREDICTIONS, BATCH_COUNTS, FILE_LOG)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_files = batch.join(log_table.read(), "path", "left_anti")
        records = checkpoint(
            prediction_files.parse_prediction_records(new_files, run_time)
        )
        valid = prediction_files.filter_valid_records(records)
        counts = valid.groupBy("universe", "date").agg(
            count("*").alias("n_predictions"),
            count_distinct("path").alias("n_files"),
            F.max("modified_at").alias("last_modified_at"),
        )
        audit = prediction_files.audit_files(records).withColumn(
            "landed_on", utc_date("modified_at")
        )
        # Write the log last so a retried batch sees the same new files until the other writes finish.
        for table, rows in (
            (target_table, valid),
            (counts_table, counts),
            (log_table, audit),
        ):
            table.append_once(rows, batch=f"drop-{batch_id}")

    process_available(file_stream, warehouse, "drop_ingest", process_batch)


def ingest_folder(
    drop_dir: str,
    warehouse: Warehouse,
    run_time: datetime,
    files_per_batch: int | None = None,
) -> None:
    """Run :func:`ingest_drop` on the files in ``drop_dir`` and its subdirectories."""
    listing_dir = str(warehouse.root / "_streams/drop_listing")
    ingest_drop(
        stream_drop(warehouse.spark, drop_dir, listing_dir, files_per_batch),
        warehouse,
        run_time,
    )


def get_running_counts(warehouse: Warehouse) -> DataFrame:
    """Return cumulative prediction and file counts per universe and prediction date."""
    return (
        warehouse.table(BATCH_COUNTS)
        .read()
        .groupBy("universe", "date")
        .agg(
            F.sum("n_predictions").alias("n_predictions"),
            F.sum("n_files").alias("n_files"),
            F.max("last_modified_at").alias("last_modified_at"),
        )
    )
