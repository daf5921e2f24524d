"""Partitioning and join helpers that balance tasks for compute-heavy stages and skewed keys."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

# A broadcast table with this many short keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 500_000

# Below this many member rows per shard, salting a symbol costs more than it saves.
MIN_SHARD_ROWS = 100

# Defaults for Spark's minimum scan split size and for the maximum Parquet row group size.
# A row group cannot be split across tasks.
MIN_SPLIT_BYTES = 4 * 2**20
ROW_GROUP_BYTES = 128 * 2**20

SYMBOLS_PER_BATCH = 128

# A task sorts or aggregates this many narrow rows in a few hundred megabytes, without spilling.
ROWS_PER_TASK = 500_000


def get_task_count(spark: SparkSession) -> int:
    """Return the core count, or the explicitly configured shuffle partition count if higher."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across all tasks ahead of a compute-heavy stage.

    Adaptive execution sizes partitions by bytes and would coalesce these into a few slow tasks.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


def exceeds_one_task(n_rows: int) -> bool:
    """Return whether ``n_rows`` narrow rows exceed the per-task row limit."""
    return n_rows > ROWS_PER_TASK


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate a task count that bounds rows per task and uses all cores when worthwhile.

    Spark sizes tasks by compressed bytes, a poor proxy for the memory that daily rows need.
    """
    fractional_tasks = n_rows / ROWS_PER_TASK
    cores = min(spark.sparkContext.defaultParallelism, math.ceil(10 * fractional_tasks))
    return max(math.ceil(fractional_tasks), cores, 1)


def partition_label(spark: SparkSession, tasks: int, key: str) -> Column:
    """Map each key to one of ``tasks`` labels, each of which hashes to a distinct partition."""
    candidates = spark.range(20 * tasks, numPartitions=1)
    labels = candidates.groupBy(pmod(F.hash("id"), lit(tasks))).agg(
        F.min("id").alias("id")
    )
    label_ids = sorted(label.id for label in labels.collect())
    return lit(label_ids).cast("array<bigint>")[pmod(F.hash(key), lit(len(label_ids)))]


def profile_symbol_skew(rows: DataFrame) -> tuple[int, Column]:
    """Return the row count and a predicate for symbols with over 10% of the per-task row limit."""
    skewed_key = when(col("count") > ROWS_PER_TASK / 10, struct("symbol"))
    counts = rows.groupBy("symbol").count()
    n_rows, skewed_keys = counts.agg(
        zeroifnull(F.sum("count")), collect_list(skewed_key)
    ).first()
    non_null_keys = [symbol for (symbol,) in skewed_keys if symbol is not None]
    is_skewed = col("symbol").isin(non_null_keys)
    return n_rows, when(
        isnull("symbol"), len(non_null_keys) < len(skewed_keys)
    ).otherwise(is_skewed)


def repartition_if_small(
    rows: DataFrame, *keys: Column | str, bytes_per_core: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """Repartition the input only if it may be too small for its scan to use all cores."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if int(size_bytes) < cores * bytes_per_core
        else rows
    )


def map_symbol_batches(
    rows: DataFrame, batch_func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``batch_func`` to Arrow batches that each hold all daily rows of several symbols.

    Works like a grouped map without the overhead of one Python call per symbol. Rows are
    grouped by symbol hash because Spark sorts integers much faster than strings.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        remainder = []
        for batch in batches:
            buffer = pa.concat_batches([*remainder, batch])
            offsets = [0, *pc.run_end_encode(buffer["group"]).run_ends.to_pylist()[:-1]]
            for start, end in pairwise([*offsets[:-1:SYMBOLS_PER_BATCH], offsets[-1]]):
                yield batch_func(buffer[start:end])
            remainder = [buffer[offsets[-1] :]]
        yield from map(batch_func, remainder)

    partitioned = repartition_by_keys(rows, "symbol").withColumn(
        "group", F.hash("symbol")
    )
    return partitioned.sortWithinPartitions("group").mapInArrow(
        process_partition, schema
    )


def with_shuffle_hint(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint to avoid broadcasting a join side that grows with the data.

    Spark estimates from file size, and daily keys compress so well that millions of rows look small.
    """
    return rows.hint("merge")


def fits_broadcast(n_keys: int) -> bool:
    """Return whether ``n_keys`` short keys are within the broadcast limit."""
    return n_keys <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a table of short keys, then hint a broadcast join if it fits or a shuffle if not."""
    return broadcast(keys) if fits_broadcast(keys.count()) else with_shuffle_hint(keys)


def filter_to_member_symbols(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Keep rows whose symbol is in ``members``. A small set is broadcast to filter at the scan."""
    return rows.join(
        broadcast_if_small(members.select("symbol").distinct()), "symbol", "left_semi"
    )


def find_skewed_symbols(members: DataFrame, n_rows: int = 0) -> dict[str, int]:
    """Return the shard count for each symbol with more than one task's share of the rows.

    By definition there are fewer skewed symbols than tasks. If ``n_rows``, the expected total row
    count across all members, is given, a task's share is also capped by the per-task row limit.
    """
    tasks = max(
        get_task_count(members.sparkSession),
        estimate_task_count(members.sparkSession, n_rows),
    )
    counts = members.dropna(subset="symbol").rollup("symbol").count()
    top_counts = dict(counts.orderBy(desc("count")).limit(tasks + 1).collect())
    shard_size = max(top_counts.pop(None, 0) / tasks, MIN_SHARD_ROWS)
    return {
        symbol: math.ceil(count / shard_size)
        for symbol, count in top_counts.items()
        if count > shard_size
    }


def skew_join_members(
    facts: DataFrame, members: DataFrame, skewed_symbols: dict[str, int] | None = None
) -> DataFrame:
    """Inner-join ``facts`` to ``members`` on symbol, salting skewed keys.

    A symbol in many universes is small on both sides of the join and large only in the output,
    so adaptive skew handling does not detect it. These symbols are salted by universe; the rest
    keep the partitioning by symbol that the facts usually already have.

    Args:
        facts: Rows with a ``symbol``, at most one per symbol and day.
        members: Rows with a ``universe`` and a ``symbol``.
        skewed_symbols: Precomputed :func:`find_skewed_symbols` result, for repeated joins.
    """
    skewed_symbols = (
        find_skewed_symbols(members) if skewed_symbols is None else skewed_symbols
    )
    if not skewed_symbols:
        return facts.join(members, "symbol")

    is_skewed = col("symbol").isin(*skewed_symbols)
    n_shards = map_from_arrays(
        lit(list(skewed_symbols)), lit(list(skewed_symbols.values()))
    )[col("symbol")]
    replicated_facts = facts.filter(is_skewed).withColumn(
        "shard", explode(sequence(lit(0), n_shards - 1))
    )
    salted_members = members.filter(is_skewed).withColumn(
        "shard", pmod(F.hash("universe"), n_shards)
    )
    # Use at least twice as many partitions as shards to reduce hash collisions.
    tasks = max(get_task_count(facts.sparkSession), 2 * sum(skewed_symbols.values()))
    join_keys = ["symbol", "shard"]
    salted_join = replicated_facts.repartition(tasks, *join_keys).join(
        with_shuffle_hint(salted_members), join_keys
    )
    unsalted_join = facts.filter(~is_skewed).join(members.filter(~is_skewed), "symbol")
    return unsalted_join.unionByName(salted_join.drop("shard"))
