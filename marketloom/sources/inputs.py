"""Schemas and readers for the input tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources import tables

SCHEMAS = {
    "price_bars": (
        "date date, symbol string, open double, high double, low double, close double,"
        " adj_close double, volume bigint, fetched_at timestamp"
    ),
    "price_panels": (
        "download_id bigint, bar_time timestamp_ntz, requested array<string>,"
        " cells array<struct<ticker string, open double, high double, low double, close double,"
        " volume bigint>>"
    ),
    "constituents": "universe string, symbol string",
    "constituent_pages": "page_id bigint, universe string, fetched_at timestamp, html string",
    "membership_spans": "universe string, symbol string, valid_from date, valid_to date",
    "risk_budgets": "universe string, symbol string, budget double",
    "prediction_files": "path string, modified_at timestamp, content string",
    "stored_truth": tables.TRUTH.schema,
    "stored_membership": tables.MEMBERSHIP.schema,
    "stored_predictions": tables.PREDICTIONS.schema,
    "stored_metrics": tables.METRICS.schema,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one ``<table>.parquet`` file or dataset per input table.

    If ``fetched_before`` is set, ``price_bars`` is filtered to rows fetched before that timestamp.
    """

    spark: SparkSession
    folder: str
    fetched_before: datetime | None = None

    def __getitem__(self, table: str) -> DataFrame:
        df = read_input(self.spark, self.folder, table)
        if table == "price_bars" and self.fetched_before is not None:
            return df.filter(df["fetched_at"] < self.fetched_before)
        return df


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_input(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
