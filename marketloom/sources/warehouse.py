"""Parquet tables in the Spark catalog, with writes that are safe to interrupt and retry.

Tables are partitioned by their date column and sorted by key within files, so any reader gets
partition pruning by date and row group skipping by universe and symbol. If daily partitions would
produce small files, tables can be partitioned by a derived ``month`` column instead. Rows written
without that column land in the null partition. Reads include these rows, and merges move them to
the correct partition. Each table supports only one writer at a time.

Writes shuffle by the partition column by default. If task sizes are already bounded, ``in_place``
skips the shuffle: each task then writes one file to every partition it has rows for.

Spark overwrites a partition by deleting it first, so an interrupted overwrite could lose data.
Rewrites therefore use a journal entry: the new partitions are fully staged there and marked ready
before being swapped with the old ones. Opening a table completes any entry that is still marked
ready, and completed entries are archived.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    trunc,
    when,
)

from marketloom.functions.times import in_date_range, in_dates
from marketloom.partitioning import (
    broadcast_if_small,
    exceeds_one_task,
    fits_broadcast,
    with_shuffle_hint,
    get_task_count,
)
from marketloom.scratch import checkpoint
from marketloom.sources.locations import Location
from marketloom.sources.tables import CORE_TABLES, MEMBERSHIP, TRUTH, TableSpec

PERIODS = ("day", "month")

# Use enough hash buckets that two partitions rarely hash to the same write task.
_MIN_WRITE_BUCKETS = 128

# Splitting a task's output across more files than this would produce small files.
_MAX_FILES_PER_TASK = 64

_STAGING_DIR = "staged"
_READY_MARKER = "_READY"
_VIEW_MARKER_PREFIX = "universe="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """A database whose tables are stored under one root directory.

    Opening a warehouse that is not yet in the catalog registers its core tables and views.

    Args:
        spark: The session in whose catalog the tables are registered.
        root: A directory accessible to all executors.
        database: The database name in the catalog. Defaults to a name derived from ``root``.
        period: The partition granularity. Use ``month`` if daily files would be too small.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        period: str = "day",
    ) -> None:
        if period not in PERIODS:
            raise ValueError(f"period must be one of {PERIODS}")
        self.spark = spark
        self.root = Location(spark, root)
        self.period = period
        root_hash = hashlib.sha256(str(self.root).encode()).hexdigest()[:12]
        self.database = database or f"marketloom_{root_hash}"
        self._views = self.root / "_views"
        self._opened: dict[str, Table] = {}
        if self.root.exists() and not spark.catalog.databaseExists(self.database):
            self._register_contents()

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it if needed and recovering interrupted rewrites."""
        if spec.name not in self._opened:
            self._create_database()
            self._opened[spec.name] = Table(self, spec)
        self._opened[spec.name].finish_rewrites()
        return self._opened[spec.name]

    def view_name(self, universe: str) -> str:
        """Return the fully qualified name of a universe's view."""
        suffix = re.sub(r"\W", "_", universe.lower(), flags=re.ASCII)
        return f"`{self.database}`.`truth_{suffix}`"

    def create_universe_view(self, universe: str) -> str:
        """Create a view of a universe's truth rows joined to membership, and return its name."""
        view = self.view_name(universe)
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {view} AS
            SELECT /*+ MERGE(members) */ {", ".join(TRUTH.columns)}
            FROM {self.table(TRUTH).name}
            JOIN {self.table(MEMBERSHIP).name} members USING ({", ".join(MEMBERSHIP.key)})
            WHERE universe = {_quote_sql_literal(universe)}
            """)
        (self._views / f"{_VIEW_MARKER_PREFIX}{quote(universe, safe='')}").make_folder()
        return view

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_literal(self.root)}"
        )
        registered_path = unquote(
            self.spark.catalog.getDatabase(self.database).locationUri
        )
        if str(Location(self.spark, registered_path)) != str(self.root):
            raise ValueError(
                f"The database {self.database} belongs to {registered_path}"
            )

    def _register_contents(self) -> None:
        for spec in CORE_TABLES:
            if (self.root / spec.name).exists():
                self.table(spec)
        for marker in self._views.names():
            self.create_universe_view(unquote(marker.removeprefix(_VIEW_MARKER_PREFIX)))


class Table:
    """A table in a :class:`Warehouse`. Writes resolve columns by name."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.spec = spec
        self.name = f"`{warehouse.database}`.`{spec.name}`"
        self.location = warehouse.root / spec.name
        self._spark = warehouse.spark
        self._by_month = warehouse.period == "month"
        self._partition = "month" if self._by_month else spec.dated_by
        self._journal = warehouse.root / f"_journal/{spec.name}"
        self._archive = warehouse.root / f"_archive/{spec.name}"
        self._batches = warehouse.root / f"_batches/{spec.name}"
        if any(
            not name.startswith(f"{self._partition}=") for name in self.location.names()
        ):
            raise ValueError(
                f"{self.location} is not partitioned by {warehouse.period}"
            )
        self._create()

    def finish_rewrites(self) -> None:
        """Complete any rewrite that was interrupted after being marked ready."""
        for entry in self._journal.names():
            if (self._journal / f"{entry}/{_READY_MARKER}").exists():
                self._publish(self._journal / entry)
                self._register_all()

    def periods(self) -> list[date | None]:
        """Return the start date of each partition, in order. None denotes the null partition."""
        return _list_partition_periods(self.location)

    def period_start(self, day: date | None) -> date | None:
        """Return the start date of the partition that contains ``day``."""
        return day.replace(day=1) if day and self._by_month else day

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the table, optionally filtered to a date range with partition pruning."""
        partition_filter = in_date_range(self.period_start(start), end, self._partition)
        return self._read(
            partition_filter, in_date_range(start, end, self.spec.dated_by)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given dates, with partition pruning."""
        partition_filter = in_dates(set(map(self.period_start, days)), self._partition)
        return self._read(partition_filter, in_dates(days, self.spec.dated_by))

    def suits_in_place(self, n_rows: int, days: Collection[date]) -> bool:
        """Return whether ``in_place`` avoids small files even if every task spans all the dates."""
        return exceeds_one_task(n_rows) and self._in_few_partitions(days)

    def append(self, rows: DataFrame, in_place: bool = False) -> None:
        """Append the rows without checking for existing keys."""
        self._arranged(rows, in_place).write.insertInto(self.name)

    def append_missing(
        self, rows: DataFrame, existing: DataFrame | None = None, in_place: bool = False
    ) -> None:
        """Append rows with new keys. Pass ``existing`` to check against a subset of the table.

        If the existing keys are too large to broadcast, only rows on overlapping dates are
        shuffled for the anti join.
        """
        existing, date_col = (
            self.read() if existing is None else existing
        ), self.spec.dated_by
        keys = existing.select(*self.spec.key)
        if fits_broadcast(keys.count()):
            self.append(rows.join(broadcast(keys), keys.columns, "left_anti"), in_place)
            return
        days = [
            day for (day,) in existing.select(date_col).dropna().distinct().collect()
        ]
        may_match = in_dates(days, date_col).eqNullSafe(True) | lit(
            date_col not in self.spec.key
        )
        unmatched = rows.filter(may_match).join(
            with_shuffle_hint(keys), keys.columns, "left_anti"
        )
        in_place = in_place and self._in_few_partitions(days)
        self.append(rows.filter(~may_match).unionByName(unmatched), in_place)

    def append_once(self, rows: DataFrame, batch: str) -> None:
        """Append the rows exactly once per ``batch``, making retries idempotent.

        Files are staged and then moved into the table, and each file can be moved only once.
        """
        batch_dir = self._batches / batch
        ready = [
            name
            for name in batch_dir.names()
            if (batch_dir / name / _READY_MARKER).exists()
        ]
        attempt = batch_dir / ready[0] if ready else batch_dir.new_child()
        if not ready:
            self._stage(rows, attempt)
            (attempt / _READY_MARKER).touch()
        partitions = (attempt / _STAGING_DIR).names()
        for partition in partitions:
            staged_dir = attempt / _STAGING_DIR / partition
            target_dir = self.location / partition
            if not target_dir.exists():
                staged_dir.move_to(target_dir)
            for name in staged_dir.names():
                (staged_dir / name).move_to(target_dir / name)
        self._register(self.location.names() if ready else partitions)

    def overwrite_periods(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        entry = self._journal.new_child()
        self._stage(rows, entry)
        self._commit(entry)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table. ``rows`` may be derived from this table."""
        entry = self._journal.new_child()
        self._stage(rows, entry)
        for partition in self.location.names():
            (entry / _STAGING_DIR / partition).make_folder()
        self._commit(entry)

    def replace_days(
        self, rows: DataFrame, days: Collection[date], in_place: bool = False
    ) -> None:
        """Overwrite the data for the given dates. ``rows`` may be derived from this table."""
        entry = self._start_rewrite(days)
        on_other_days = ~in_dates(days, self.spec.dated_by).eqNullSafe(True)
        retained = (
            self._stored()
            .filter(self._in_partitions_of(entry / _STAGING_DIR))
            .filter(on_other_days)
        )
        columns = list(self.spec.columns)
        self._stage(
            rows.select(columns).union(retained.select(columns)), entry, in_place
        )
        self._commit(entry)

    def merge(self, rows: DataFrame, in_place: bool = False) -> None:
        """Upsert the rows, replacing all existing rows with the same key (null-safe match)."""
        entry = self._start_rewrite()
        self._stage(rows, entry, in_place)
        self._finish_merge(entry, in_place)

    def merge_with_outcome(self, rows: DataFrame, in_place: bool = False) -> DataFrame:
        """Upsert like :meth:`merge`, and return the table with an added ``outcome`` column.

        The outcome is ``inserted``, ``replaced`` or ``kept``. Keys in ``rows`` must be unique.
        Only partitions with both existing and incoming rows need a join to determine the outcome.
        """
        entry = self._start_rewrite()
        self._stage(rows, entry, in_place)
        is_affected = self._in_partitions_of(entry / _STAGING_DIR)
        existing_periods = {
            *self.periods(),
            *map(self.period_start, self._stray_days()),
        }
        may_match = is_affected & self._in_periods(existing_periods)
        existing_keys = (
            self._stored().filter(is_affected).select(*self.spec.key).distinct()
        )
        incoming = self._rivals(entry).withColumn("outcome", lit("replaced"))
        outcomes = checkpoint(
            self._with_outcome(existing_keys, incoming, otherwise=lit("kept"))
        )
        self._finish_merge(entry, in_place)

        default_outcome = when(is_affected, "inserted").otherwise("kept")
        merged = self._stored()
        joined = self._with_outcome(
            merged.filter(may_match), broadcast_if_small(outcomes), default_outcome
        )
        non_overlapping = merged.filter(~may_match).withColumn(
            "outcome", default_outcome
        )
        return joined.unionByName(non_overlapping).select(*self.spec.columns, "outcome")

    def _create(self) -> None:
        self.location.make_folder()
        dtypes = {**self.spec.columns, self._partition: "date"}
        defaults = {
            name: f" DEFAULT {value}" for name, value in self.spec.defaults.items()
        }
        columns = (
            f"`{name}` {dtype}{defaults.get(name, '')}"
            for name, dtype in dtypes.items()
        )
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({", ".join(columns)})
            USING parquet
            PARTITIONED BY ({self._partition})
            LOCATION {_quote_sql_literal(self.location)}
            """)
        self._register_all()

    def _register_all(self) -> None:
        if self.location.names():
            self._spark.catalog.recoverPartitions(self.name)

    def _register(self, partitions: list[str]) -> None:
        values = (
            f"'{period}'" if period else "NULL"
            for period in map(_parse_partition_period, partitions)
        )
        if clauses := " ".join(
            f"PARTITION ({self._partition} = {value})" for value in values
        ):
            self._spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def _read(self, partition_filter: Column, row_filter: Column) -> DataFrame:
        if self._by_month:
            row_filter &= partition_filter | isnull(self._partition)
        return self._stored().filter(row_filter).select(*self.spec.columns)

    def _start_rewrite(self, days: Collection[date] = ()) -> Location:
        """Start a journal entry covering the partitions for ``days`` and any null-month rows."""
        entry = self._journal.new_child()
        existing_periods = self.periods()
        if null_month_days := self._stray_days():
            days = [*days, *null_month_days, None]
        for period in set(map(self.period_start, days)).intersection(existing_periods):
            (
                entry / _STAGING_DIR / f"{self._partition}={period or _NULL_PARTITION}"
            ).make_folder()
        return entry

    def _stray_days(self) -> list[date]:
        """Return the distinct dates of rows in the null ``month`` partition."""
        if not self._by_month or None not in self.periods():
            return []
        null_month_rows = (
            self._stored().filter(isnull(self._partition)).select(self.spec.dated_by)
        )
        return [day for (day,) in null_month_rows.dropna().distinct().collect()]

    def _stored(self) -> DataFrame:
        self._spark.catalog.refreshTable(self.name)
        return self._spark.table(self.name)

    def _in_few_partitions(self, days: Collection[date | None]) -> bool:
        return len(set(map(self.period_start, days))) <= _MAX_FILES_PER_TASK

    def _arranged(self, rows: DataFrame, in_place: bool) -> DataFrame:
        """Apply the table's schema and sort order. Rebalancing splits skewed partitions."""
        omitted = self.spec.defaults.keys() - set(rows.columns)
        casts = {
            name: col(name).cast(dtype) for name, dtype in self.spec.columns.items()
        }
        date_col = casts[self.spec.dated_by]
        period = (trunc(date_col, "month") if self._by_month else date_col).alias(
            self._partition
        )
        rows = rows.withColumns(
            {name: expr(self.spec.defaults[name]) for name in omitted}
        )
        rows = rows.select(
            *(casts[name] for name in casts if name != self._partition), period
        )
        if not in_place:
            n_buckets = max(get_task_count(self._spark), _MIN_WRITE_BUCKETS)
            rows = rows.hint("rebalance", n_buckets, self._partition)
        return rows.sortWithinPartitions(self._partition, *self.spec.key)

    def _stage(self, rows: DataFrame, entry: Location, in_place: bool = False) -> None:
        writer = self._arranged(rows, in_place).write.partitionBy(self._partition)
        writer.parquet(str(entry / _STAGING_DIR), mode="append")

    def _rivals(self, entry: Location) -> DataFrame:
        """Return the staged keys that may match existing rows."""
        staged = self._spark.read.schema(self._stored().schema).parquet(
            str(entry / _STAGING_DIR)
        )
        if None not in _list_partition_periods(entry / _STAGING_DIR):
            staged = staged.filter(self._in_partitions_of(self.location))
        return with_shuffle_hint(staged.select(*self.spec.key))

    def _finish_merge(self, entry: Location, in_place: bool) -> None:
        """Copy unmatched existing rows into the staged partitions, then commit."""
        if overlap := set(_list_partition_periods(entry / _STAGING_DIR)) & set(
            self.periods()
        ):
            existing = self._stored().filter(
                self._in_partitions_of(entry / _STAGING_DIR)
            )
            retained = self._join_on_key(existing, self._rivals(entry), "left_anti")
            self._stage(retained, entry, in_place and self._in_few_partitions(overlap))
        self._commit(entry)

    def _commit(self, entry: Location) -> None:
        (entry / _READY_MARKER).touch()
        self._publish(entry)

    def _publish(self, entry: Location) -> None:
        partitions = (entry / _STAGING_DIR).names()
        for partition in partitions:
            staged_dir = entry / _STAGING_DIR / partition
            staged_dir.take_place_of(
                self.location / partition, archive=entry / "replaced" / partition
            )
        self._register(partitions)
        entry.move_to(self._archive.new_child())

    def _in_partitions_of(self, folder: Location) -> Column:
        return self._in_periods(_list_partition_periods(folder))

    def _in_periods(self, periods: Collection[date | None]) -> Column:
        matches_period = in_dates(filter(None, periods), self._partition)
        return when(isnull(self._partition), None in periods).otherwise(matches_period)

    def _join_on_key(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        conditions = [
            col(f"left.{name}").eqNullSafe(col(f"right.{name}"))
            for name in self.spec.key
        ]
        return left.alias("left").join(right.alias("right"), conditions, how)

    def _with_outcome(
        self, rows: DataFrame, outcomes: DataFrame, otherwise: Column
    ) -> DataFrame:
        joined = self._join_on_key(rows, outcomes, "left").select("left.*", "outcome")
        return joined.withColumn("outcome", coalesce("outcome", otherwise))


def _list_partition_periods(folder: Location) -> list[date | None]:
    return list(map(_parse_partition_period, folder.names()))


def _parse_partition_period(partition: str) -> date | None:
    value = partition.partition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _quote_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
