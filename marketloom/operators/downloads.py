"""Reshape multi-ticker downloads into long format.

A download has one row per day, with the ``requested`` tickers and one element of ``cells`` for
each ticker returned. A single-ticker download is flat: its cell has a null ticker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    struct,
)
from pyspark.sql.types import StructField, StructType

from marketloom.functions.numbers import finite_or_null

FIELDS = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "long",
}


def from_wide(
    wide_df: DataFrame,
    download_id: int = 0,
    time_column: str = "Date",
    ticker: str | None = None,
) -> DataFrame:
    """Convert a DataFrame with a column per ticker, or a flat one for ``ticker``, to a download.

    A bar has any of ``Open``, ``High``, ``Low``, ``Close`` and ``Volume`` (case-insensitive), and
    other fields are dropped. A flat DataFrame has these as its columns. Otherwise each ticker's
    column is either a struct of these fields or just the close price.

    Raises:
        ValueError: If the DataFrame is flat and no ticker is given.
    """
    bar_time = col(time_column).cast("timestamp_ntz").alias("bar_time")
    value_fields = [
        field for field in wide_df.schema if field.name.lower() != time_column.lower()
    ]
    if ticker is not None:
        fields_by_ticker = {
            ticker: {field.name: _quoted_column(field) for field in value_fields}
        }
    elif any(field.name in ("Close", "close") for field in value_fields):
        raise ValueError("A flat frame needs the ticker that was requested")
    else:
        fields_by_ticker = {field.name: _ticker_fields(field) for field in value_fields}
    return wide_df.select(
        lit(download_id).cast("long").alias("download_id"),
        bar_time,
        lit(list(fields_by_ticker)).alias("requested"),
        array(*map(_cell_struct, fields_by_ticker, fields_by_ticker.values())).alias(
            "cells"
        ),
    )


def to_long_bars(downloads: DataFrame) -> DataFrame:
    """Return one bar per cell with a non-null, requested ticker, even if it has no prices."""
    requested_cells = _explode_cells(downloads).filter(
        "is_requested AND ticker IS NOT NULL"
    )
    return requested_cells.select("download_id", "date", "symbol", *FIELDS)


def all_closes(downloads: DataFrame) -> DataFrame:
    """Return the close of every cell, requested or not, keeping missing values as null."""
    return _explode_cells(downloads).select("download_id", "date", "symbol", "close")


def observed_bars(downloads: DataFrame) -> DataFrame:
    """Return requested tickers' bars that have a date and a close, from wide and flat downloads."""
    valid = (
        _explode_cells(downloads)
        .filter("is_requested")
        .dropna(subset=["date", "symbol", "close"])
    )
    return valid.select("download_id", "date", "symbol", *FIELDS)


def observed_closes(downloads: DataFrame) -> DataFrame:
    """Return the non-null closes of requested tickers."""
    return observed_bars(downloads).select("download_id", "date", "symbol", "close")


def latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest download's bar per symbol and date, and the count of downloads with one.

    Ties within a download are broken by the highest close, then open, high, low and volume.
    """
    sort_key = struct("download_id", "close", "open", "high", "low", "volume")
    return (
        bars.groupBy("date", "symbol", "download_id")
        .agg(F.max(sort_key).alias("bar"))
        .groupBy("date", "symbol")
        .agg(F.max("bar").alias("bar"), count("*").alias("n_downloads"))
        .select("*", "bar.*")
        .select("date", "symbol", *FIELDS, "download_id", "n_downloads")
    )


def _explode_cells(downloads: DataFrame) -> DataFrame:
    """Explode to one row per cell, finding the few unrequested tickers once per input row."""
    cell, ticker = col("cell"), col("cell.ticker")
    daily = downloads.select(
        "download_id",
        "cells",
        col("bar_time").cast("date").alias("date"),
        get("requested", 0).alias("first_requested"),
        array_except("cells.ticker", array_append("requested", None)).alias(
            "unrequested"
        ),
    )
    return (
        daily.withColumn("cell", explode("cells"))
        .filter(cell.isNotNull())
        .select(
            "download_id",
            "date",
            ticker,
            coalesce(ticker, "first_requested").alias("symbol"),
            (ticker.isNull() | ~array_contains("unrequested", ticker)).alias(
                "is_requested"
            ),
            *(
                finite_or_null(cell[name]).alias(name)
                for name in ("open", "high", "low", "close")
            ),
            "cell.volume",
        )
    )


def _quoted_column(field: StructField) -> Column:
    return col("`" + field.name.replace("`", "``") + "`")


def _ticker_fields(ticker: StructField) -> dict[str, Column]:
    if isinstance(ticker.dataType, StructType):
        return {name: _quoted_column(ticker)[name] for name in ticker.dataType.names}
    return {"close": _quoted_column(ticker)}


def _cell_struct(ticker: str, fields: dict[str, Column]) -> Column:
    by_name = {name.lower(): column for name, column in fields.items()}
    return struct(
        lit(ticker).alias("ticker"),
        *(
            by_name.get(name, lit(None)).try_cast(dtype).alias(name)
            for name, dtype in FIELDS.items()
        ),
    )
