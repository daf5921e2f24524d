"""Hourly volume and lateness metrics for the price feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, datediff

from marketloom.functions.times import utc_date, utc_hour
from marketloom.operators import bars
from marketloom.partitioning import estimate_task_count
from marketloom.sources.tables import TableSpec
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.runner import process_available

# Append-only. Rows are deduplicated on read, so replaying a batch is safe.
ARRIVALS = TableSpec(
    name="bar_arrivals",
    columns={
        "fetched_on": "date",
        "fetched_at": "timestamp",
        "symbol": "string",
        "date": "date",
    },
    key=("fetched_at", "symbol", "date"),
    dated_by="fetched_on",
)

FEED_HOURS = TableSpec(
    name="feed_hours",
    columns={
        "fetched_on": "date",
        "hour_start": "timestamp",
        "n_bars": "bigint",
        "n_symbols": "bigint",
        "n_late": "bigint",
        "max_delay_days": "int",
    },
    key=("hour_start",),
    dated_by="fetched_on",
)


def monitor_feed(bar_stream: DataFrame, warehouse: Warehouse) -> None:
    """Recompute bar counts, symbol counts and lateness for the hours affected by each batch."""
    arrivals_table, hourly_table = map(warehouse.table, (ARRIVALS, FEED_HOURS))
    date_col = ARRIVALS.dated_by
    hour_col = utc_hour("fetched_at").alias("hour_start")

    def process_batch(batch: DataFrame, _: int) -> None:
        fetches = bars.filter_valid_fetches(batch).withColumn(
            "fetched_on", utc_date("fetched_at")
        )
        start, end, n_rows = fetches.select(
            F.min(date_col), F.max(date_col), count("*")
        ).first()
        if start is None:
            return
        n_tasks = estimate_task_count(batch.sparkSession, n_rows)
        arrivals_table.append(
            fetches.repartitionByRange(n_tasks, *ARRIVALS.key), in_place=True
        )
        arrivals = arrivals_table.read(start, end).select("*", hour_col)
        batch_hours = broadcast(fetches.select(hour_col).distinct())
        hourly_table.merge(
            _aggregate_hourly(arrivals.join(batch_hours, "hour_start", "left_semi"))
        )

    process_available(bar_stream, warehouse, "feed_monitor", process_batch)


def _aggregate_hourly(arrivals: DataFrame) -> DataFrame:
    """Compute hourly metrics, pre-aggregating by symbol in bounded-size tasks to avoid skew."""
    delay_days = datediff("fetched_on", "date")
    n_tasks = estimate_task_count(arrivals.sparkSession, arrivals.count())
    return (
        arrivals.repartition(n_tasks, "hour_start", "symbol")
        .distinct()
        .groupBy("fetched_on", "hour_start", "symbol")
        .agg(
            count("*").alias("n_bars"),
            count_if(delay_days > 0).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
        )
        .groupBy("fetched_on", "hour_start")
        .agg(
            F.sum("n_bars").alias("n_bars"),
            count("*").alias("n_symbols"),
            F.sum("n_late").alias("n_late"),
            F.max("max_delay_days").alias("max_delay_days"),
        )
    )
