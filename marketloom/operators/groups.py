"""Ranks and aggregates within groups of unbounded size."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    rank,
    spark_partition_id,
    struct,
    zeroifnull,
)

from marketloom.partitioning import get_task_count
from marketloom.scratch import checkpoint
from marketloom.settings import get_rows_per_sort


@dataclass(frozen=True)
class Groups:
    """A grouping by ``keys``, and whether its groups must be ``split`` across tasks due to size.

    Small groups use window functions, which process each group in a single task.
    """

    keys: Sequence[str]
    split: bool

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Set ``split`` from the largest group's size. Callers should checkpoint ``df`` first."""
        too_large = col("count") > get_rows_per_sort(df.sparkSession)
        return cls(
            keys, split=not df.groupBy(*keys).count().filter(too_large).isEmpty()
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        if not self.split:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        # Use a struct as a null-safe join key: unlike plain columns, its null fields match.
        keyed = df.withColumn("group", struct(*self.keys))
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return keyed.join(keyed.groupBy("group").agg(*agg_exprs), "group").drop("group")

    def ranked(
        self, df: DataFrame, *order: Column | str, amount: str | None = None
    ) -> DataFrame:
        """Add the 1-based ``first_rank`` and ``last_rank`` of each set of tied rows.

        If ``amount`` is given, also add its cumulative sum, including ties, as ``running_amount``.
        """
        value = lit(0) if amount is None else col(amount)
        if self.split:
            df = self._in_slices(df, order, value)
            partition_cols = ["slice"]
            rows_before = col("rows_before")
            amount_before = col("amount_before")
        else:
            partition_cols = self.keys
            rows_before = 0
            amount_before = 0

        window = Window.partitionBy(*partition_cols).orderBy(*order)
        new_cols = {
            "first_rank": rows_before + rank().over(window).cast("long"),
            "last_rank": rows_before + count("*").over(window),
        }
        if amount is not None:
            new_cols["running_amount"] = amount_before + F.sum(value).over(window)
        return df.withColumns(new_cols).drop("slice", "rows_before", "amount_before")

    def _in_slices(self, df: DataFrame, order: Sequence, value: Column) -> DataFrame:
        """Range-partition groups into slices, adding the row count and sum of preceding slices."""
        partitioned = df.repartitionByRange(
            get_task_count(df.sparkSession), *self.keys, *order
        )
        slice_key = struct(*self.keys, spark_partition_id().alias("number"))
        sliced = checkpoint(partitioned.withColumn("slice", slice_key))
        preceding_window = (
            Window.partitionBy(*(f"slice.{key}" for key in self.keys))
            .orderBy("slice.number")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = sliced.groupBy("slice").agg(
            zeroifnull(F.sum(count("*")).over(preceding_window)).alias("rows_before"),
            zeroifnull(F.sum(F.sum(value)).over(preceding_window)).alias(
                "amount_before"
            ),
        )
        return sliced.join(offsets, "slice")
