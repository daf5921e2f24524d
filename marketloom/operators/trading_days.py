"""The trading calendar, and alignment of sparse daily rows to it."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    explode,
    get,
    lag,
    lead,
    lit,
    sequence,
    split,
    when,
)

from marketloom.functions.times import in_dates


@dataclass(frozen=True)
class TradingCalendar:
    """Trading days in ascending order. A ``day`` column is a zero-based index into the calendar.

    The calendar has at most 366 entries a year, regardless of the number of symbols. That makes
    it safe to collect and broadcast, and it also bounds the length of each symbol's daily series.
    """

    days: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame) -> TradingCalendar:
        """Build a calendar from the distinct non-null values of the ``date`` column."""
        date_rows = df.select("date").dropna().distinct().collect()
        return cls(tuple(sorted(row.date for row in date_rows)))

    def __len__(self) -> int:
        return len(self.days)

    def before(self, end: date) -> TradingCalendar:
        """Return a calendar of the days before ``end``, preserving their indices."""
        return TradingCalendar(self.days[: bisect_left(self.days, end)])

    def previous(self, day: date) -> date:
        """Return the last trading day before ``day``, or ``day`` itself if there is none."""
        return max(self.before(day).days, default=day)

    def with_previous(self, days: Iterable[date]) -> TradingCalendar:
        """Return each given day and the previous trading day, whose close its return depends on."""
        return self._with_days_at(
            {day: bisect_left(self.days, day) - 1 for day in days}
        )

    def with_next(self, days: Iterable[date]) -> TradingCalendar:
        """Return each given day and the next trading day, whose return depends on its close."""
        return self._with_days_at({day: bisect_right(self.days, day) for day in days})

    def as_array(self) -> Column:
        """Return the trading days as a constant array column."""
        dates_csv = ",".join(day.isoformat() for day in self.days)
        return (split(lit(dates_csv), ",") if dates_csv else array()).cast(
            "array<date>"
        )

    def covers(self, date_col: str = "date") -> Column:
        """Return a predicate for whether ``date_col`` is a trading day in this calendar."""
        return in_dates(self.days, date_col)

    def count_before(self, end: Column) -> Column:
        """Count the trading days before ``end`` using binary search."""

        def advance(count: Column, step: Column) -> Column:
            return when(self.date_of(count + step - 1) < end, count + step).otherwise(
                count
            )

        steps = [2**power for power in range(len(self).bit_length(), -1, -1)]
        return aggregate(lit(steps), lit(0), advance)

    def date_of(self, day_idx: Column | str) -> Column:
        """Return the date at a calendar index, or null if the index is out of range."""
        return get(self.as_array(), day_idx)

    def table(self, spark: SparkSession) -> DataFrame:
        """Build a broadcast table of ``day``, ``date`` and the prior trading day ``prev_date``."""
        day_indices = spark.range(len(self), numPartitions=1).select(
            col("id").cast("int").alias("day")
        )
        date_cols = {
            "date": self.date_of("day"),
            "prev_date": self.date_of(col("day") - 1),
        }
        return broadcast(day_indices.withColumns(date_cols))

    def number(self, df: DataFrame) -> DataFrame:
        """Add the ``day`` index of each row's date, dropping rows whose date is not a trading day."""
        return df.join(self.table(df.sparkSession).drop("prev_date"), "date")

    def pad(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Fill gaps so that every symbol has a row on every trading day.

        Expects at most one row per symbol and ``day`` index. Each row is forward-filled until the
        symbol's next one, and the first is also back-filled. ``age`` is the signed offset in trading
        days from the source row, so it is 0 on the source row and negative on back-filled rows.
        ``partition_cols`` are columns determined by the symbol that already partition ``df``.
        """
        symbol_window = Window.partitionBy(*partition_cols, "symbol").orderBy("day")
        day_idx = col("day")
        age_bounds = {
            "min_age": when(
                lag(day_idx).over(symbol_window).isNull(), -day_idx
            ).otherwise(0),
            "max_age": lead(day_idx, default=len(self)).over(symbol_window)
            - day_idx
            - 1,
        }
        return (
            df.withColumns(age_bounds)
            .withColumn("age", explode(sequence("min_age", "max_age")))
            .withColumn("day", day_idx + col("age"))
            .withColumn("date", self.date_of("day"))
            .drop(*age_bounds)
        )

    def _with_days_at(self, adjacent_indices: dict[date, int]) -> TradingCalendar:
        adjacent_days = (
            self.days[idx] for idx in adjacent_indices.values() if 0 <= idx < len(self)
        )
        return TradingCalendar(tuple(sorted({*adjacent_indices, *adjacent_days})))


def get_date_range(
    df: DataFrame, date_col: str = "date"
) -> tuple[date | None, date | None]:
    """Return the minimum and maximum of ``date_col``; both are None if there are no dates."""
    return tuple(df.agg(F.min(date_col), F.max(date_col)).first())
