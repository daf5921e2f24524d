"""Current and point-in-time universe membership."""

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    explode,
    inline,
    lit,
    nvl2,
    struct,
)

from marketloom.operators.pages import newest_page_symbols
from marketloom.operators.trading_days import TradingCalendar
from marketloom.partitioning import (
    skew_join_members,
    repartition_by_keys,
    estimate_task_count,
)
from marketloom.scratch import checkpoint


def get_listed_members(constituents: DataFrame) -> DataFrame:
    """Return the distinct non-null ``universe`` and ``symbol`` pairs, without normalising them."""
    return constituents.select("universe", "symbol").dropna().distinct()


def get_universe_members(constituents: DataFrame, universe: str) -> DataFrame:
    """Return the listed members of one universe."""
    return get_listed_members(constituents.filter(col("universe") == universe))


def filter_alphabetic_symbols(members: DataFrame) -> DataFrame:
    """Drop symbols that contain non-letter characters, such as class shares."""
    return members.filter(col("symbol").rlike(r"\A\p{L}+\z"))


def resolve_members(constituents: DataFrame, pages: DataFrame) -> DataFrame:
    """Resolve each universe's symbols from its latest usable page, falling back to its list."""
    page_members = checkpoint(newest_page_symbols(pages))
    fallback_members = (
        get_listed_members(constituents)
        .filter(col("symbol") != "")
        .join(page_members.select("universe").distinct(), "universe", "left_anti")
    )
    return page_members.withColumn("source", lit("page")).unionByName(
        fallback_members.withColumn("source", lit("list"))
    )


def cross_join_calendar(members: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Cross join members with the trading days, adding a ``date`` column.

    Each partition holds a bounded number of rows from adjacent months, so it can be written without
    another shuffle. Only one row per member and month is shuffled and sorted, and its days are then
    exploded in order.
    """
    days_per_month = list(Counter(day.replace(day=1) for day in calendar.days).values())
    month_starts = list(accumulate(days_per_month, initial=1))[:-1]
    month_slices = arrays_zip(
        *(lit(values).cast("array<int>") for values in (month_starts, days_per_month))
    )
    num_partitions = estimate_task_count(
        members.sparkSession, members.count() * len(calendar)
    )
    return (
        members.select("*", inline(month_slices).alias("first_day", "n_days"))
        .repartitionByRange(num_partitions, "first_day", "universe", "symbol")
        .sortWithinPartitions("first_day", "universe", "symbol")
        .withColumn(
            "date", explode(F.slice(calendar.as_array(), "first_day", "n_days"))
        )
        .drop("first_day", "n_days")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge duplicate, overlapping and adjacent membership spans so no day is covered twice.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null while the span is open.
    """
    member_key = ["universe", "symbol"]
    member_window = Window.partitionBy(*member_key).orderBy("valid_from")
    span_end = struct(col("valid_to").isNull().alias("is_open"), "valid_to")
    prev_max_end = F.max("end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )["valid_to"]
    return (
        spans.dropna(subset=member_key)
        .filter(span_covers("valid_from"))
        .groupBy(*member_key, "valid_from")
        .agg(F.max(span_end).alias("end"))
        .withColumn("re_enters", col("valid_from") > prev_max_end)
        .withColumn("spell", count_if("re_enters").over(member_window))
        .groupBy(*member_key, "spell")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("end")["valid_to"].alias("valid_to"),
        )
        .drop("spell")
    )


def span_covers(date_col: str) -> Column:
    """Return a predicate for whether ``date_col`` falls within the row's span."""
    day = col(date_col)
    return (col("valid_from") <= day) & (
        col("valid_to").isNull() | (day < col("valid_to"))
    )


def expand_daily_membership(spans: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Explode membership spans into one row per universe, symbol and trading day."""
    start_idx = calendar.count_before(col("valid_from"))
    end_idx = nvl2(
        "valid_to", calendar.count_before(col("valid_to")), lit(len(calendar))
    )
    span_dates = F.slice(
        calendar.as_array(), col("first") + 1, col("end") - col("first")
    )
    indexed_spans = merge_spans(spans).withColumns({"first": start_idx, "end": end_idx})
    return repartition_by_keys(indexed_spans, "universe", "symbol").select(
        explode(span_dates).alias("date"), "universe", "symbol"
    )


def join_point_in_time_membership(facts: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each symbol's daily facts to every universe it belonged to on that date."""
    joined = skew_join_members(facts, merge_spans(spans))
    return joined.filter(span_covers("date")).drop("valid_from", "valid_to")
