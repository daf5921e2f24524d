"""Equal-weight benchmarks and other summaries of a universe's daily returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    first,
    percentile_approx,
    product,
    try_divide,
    when,
    year,
)

from marketloom.operators.universes import merge_spans, span_covers
from marketloom.partitioning import skew_join_members
from marketloom.scratch import checkpoint
from marketloom.settings import MAIN_UNIVERSE

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def equal_weight_index(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each universe's daily mean over members with a return, and compound it from 1."""
    daily = (
        skew_join_members(returns, members)
        .groupBy("universe", "date")
        .agg(count("*").alias("n_symbols"), avg("arith_ret").alias("mean_ret"))
    )
    cumulative_window = Window.partitionBy("universe").orderBy("date")
    return daily.withColumn(
        "level", product(1 + col("mean_ret")).over(cumulative_window)
    )


def compare_on_overlap(index: DataFrame, benchmark: str = MAIN_UNIVERSE) -> DataFrame:
    """Compare each universe's level with the benchmark's on common dates, both rebased to 1."""
    levels = checkpoint(index.select("universe", "date", "level"))
    is_benchmark = col("universe") == benchmark
    benchmark_levels = levels.filter(is_benchmark).select(
        "date", col("level").alias("benchmark")
    )
    universe_window = Window.partitionBy("universe").orderBy("date")
    return (
        levels.filter(~is_benchmark)
        .join(broadcast(benchmark_levels), "date")
        .select(
            "universe",
            "date",
            *(
                try_divide(level, first(level).over(universe_window)).alias(name)
                for level, name in (
                    ("level", "rebased"),
                    ("benchmark", "benchmark_rebased"),
                )
            ),
        )
        .withColumn("ratio", try_divide("rebased", "benchmark_rebased"))
    )


def survivorship_bias(
    returns: DataFrame, members: DataFrame, spans: DataFrame
) -> DataFrame:
    """Compare yearly benchmark growth under current and point-in-time membership."""
    is_current = col("valid_from").isNull()
    memberships = members.unionByName(merge_spans(spans), allowMissingColumns=True)
    daily = (
        skew_join_members(returns, memberships)
        .filter(is_current | span_covers("date"))
        .groupBy("universe", "date")
        .agg(
            avg(when(is_current, col("arith_ret"))).alias("current"),
            avg(when(~is_current, col("arith_ret"))).alias("timeline"),
        )
    )
    yearly = daily.groupBy("universe", year("date").alias("year")).agg(
        count("current").alias("current_days"),
        count("timeline").alias("timeline_days"),
        product(1 + col("current")).alias("current_growth"),
        product(1 + col("timeline")).alias("timeline_growth"),
    )
    return yearly.withColumn("ratio", try_divide("current_growth", "timeline_growth"))


def return_percentiles(
    returns: DataFrame,
    members: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of the members' pooled log returns per universe and year."""
    estimates = percentile_approx(
        "log_ret", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        skew_join_members(returns, members)
        .groupBy("universe", year("date").alias("year"))
        .agg(count("*").alias("n_returns"), estimates.alias("estimates"))
        .withColumns(
            {f"p{p:02d}": col("estimates")[i] for i, p in enumerate(percentiles)}
        )
        .drop("estimates")
    )
