"""Partitioning of matrix computations into tasks.

A window with few enough symbols is processed in a single task. A wider one is hash-partitioned into
*blocks* of symbols. Per-symbol work then runs per block, pairwise work runs per *tile* of two
blocks, and window-level statistics are summed across blocks. No task holds more than about
``settings.vectors_per_task`` return vectors, and results do not depend on the partitioning.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.functions import matrices
from marketloom.operators.panel import WINDOW_KEY, ReturnPanel
from marketloom.partitioning import repartition_by_keys
from marketloom.settings import vectors_per_task

# Result columns in schema order. NaN is converted to null.
Columns = Sequence[Sequence]


class Block:
    """Symbols of one window in the given order, with their centred returns as a matrix."""

    def __init__(self, rows: pa.Table, order: str = "symbol") -> None:
        self.rows = rows.sort_by(order)
        self.symbols = self.rows["symbol"]
        self.returns = matrices.centre_returns(matrices.to_matrix(self.rows["returns"]))

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()


class Tile(Block):
    """A block paired with another block or itself, with row indices in ``left`` and ``right``."""

    def __init__(self, rows: pa.Table) -> None:
        super().__init__(rows)
        self.left = self.right = np.arange(len(rows))
        if "block" in rows.column_names and self["block"][0] != self["partner"][0]:
            is_left = self["block"] < self["partner"]
            self.left = np.flatnonzero(is_left)
            self.right = np.flatnonzero(~is_left)

    def pair_products(
        self, vectors: np.ndarray, with_itself: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices ``a <= b`` and dot products of the pairs assigned to this tile."""
        products = vectors[self.left] @ vectors[self.right].T
        if self.left is self.right:
            a, b = np.triu_indices(len(self.left), 0 if with_itself else 1)
            return a, b, products[a, b]
        a = np.minimum.outer(self.left, self.right)
        b = np.maximum.outer(self.left, self.right)
        return a.ravel(), b.ravel(), products.ravel()


@dataclass(frozen=True)
class WindowFit:
    """A window statistic that depends on the symbols only through their day-by-day Gram matrix.

    The matrix has a fixed size and is a sum over symbols, so it can be aggregated across blocks.

    Attributes:
        prepare: Transforms centred returns into the rows used to compute the Gram matrix.
        solve: Maps any rows with that Gram matrix, and the number of symbols, to the statistic.
    """

    prepare: Callable[[np.ndarray], np.ndarray]
    solve: Callable[[np.ndarray, int], np.ndarray]

    def of_block(self, block: Block) -> np.ndarray:
        """Compute the statistic for a block that contains an entire window."""
        return self.solve(self.prepare(block.returns), len(block.returns))

    def of_panel(self, panel: ReturnPanel) -> DataFrame:
        """Compute the statistic for every window, as the array column ``fit``."""
        schema = "fit array<double>"

        def compute_gram(block: Block) -> np.ndarray:
            rows = self.prepare(block.returns)
            return (rows.T @ rows).ravel()

        def solve_gram(window: pa.Table) -> Columns:
            totals = first_row_array(window, "totals")
            rows = matrices.gram_matrix_sqrt(totals.reshape(isqrt(len(totals)), -1))
            return [[self.solve(rows, window["n_symbols"][0].as_py())]]

        return panel.by_size(
            vectors_per_task(panel.rows.sparkSession),
            lambda narrow: map_windows(
                narrow, lambda block: [[self.of_block(block)]], schema
            ),
            lambda wide: map_groups(
                sum_blocks(wide.vectors(), compute_gram), WINDOW_KEY, solve_gram, schema
            ),
        )


def first_row_array(rows: pa.Table, column: str) -> np.ndarray:
    """Return the first value of an array column as a NumPy array."""
    return rows[column][0].values.to_numpy(zero_copy_only=False)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[..., Columns],
    schema: str,
    side_df: DataFrame | None = None,
) -> DataFrame:
    """Run the kernel on each group as an Arrow table, and prepend the group key to its result.

    If ``side_df`` is given, it is cogrouped by key and passed to the kernel as a second table.
    """
    out_schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(out_schema)

    def run_kernel(key: tuple[pa.Scalar, ...], *tables: pa.Table) -> pa.Table:
        if not all(table.num_rows for table in tables):
            return arrow_schema.empty_table()
        values = [
            (
                column
                if isinstance(column, pa.ChunkedArray)
                else pa.array(column, from_pandas=True)
            )
            for column in kernel(*tables)
        ]
        key_arrays = [pa.repeat(key_value, len(values[0])) for key_value in key]
        return pa.table(key_arrays + values, schema=arrow_schema)

    grouped = repartition_by_keys(rows, *keys).groupBy(*keys)
    if side_df is None:
        return grouped.applyInArrow(
            lambda key, table: run_kernel(key, table), out_schema
        )
    # toDF assigns new column IDs to avoid ambiguity, as both frames usually derive from one panel.
    cogrouped = grouped.cogroup(
        repartition_by_keys(side_df.toDF(*side_df.columns), *keys).groupBy(*keys)
    )
    return cogrouped.applyInArrow(
        lambda key, table, side: run_kernel(key, table, side), out_schema
    )


def map_windows(
    panel: ReturnPanel, kernel: Callable[[Tile], Columns], schema: str
) -> DataFrame:
    """Run the kernel on each entire window. The caller must ensure that each fits in one task."""
    return map_groups(
        panel.vectors(), WINDOW_KEY, lambda rows: kernel(Tile(rows)), schema
    )


def map_blocks(
    vectors: DataFrame,
    kernel: Callable[..., Columns],
    schema: str,
    side_df: DataFrame | None = None,
    keys: Sequence[str] = WINDOW_KEY,
) -> DataFrame:
    """Run the kernel on each block. ``side_df`` has one row per key, replicated to every block."""
    n_blocks = ceil(col("n_symbols") / vectors_per_task(vectors.sparkSession))
    return map_groups(
        vectors.withColumn("block", _symbol_block_id(n_blocks)),
        [*keys, "block"],
        lambda rows, *side_tables: kernel(Block(rows), *side_tables),
        schema,
        (
            None
            if side_df is None
            else side_df.withColumn("block", _explode_block_ids(n_blocks))
        ),
    ).drop("block")


def sum_blocks(
    vectors: DataFrame,
    kernel: Callable[..., np.ndarray],
    side_df: DataFrame | None = None,
    keys: Sequence[str] = WINDOW_KEY,
) -> DataFrame:
    """Sum the equal-length arrays from each key's blocks element-wise into ``totals``."""

    def enumerate_cells(*args: Block | pa.Table) -> Columns:
        values = kernel(*args)
        return np.arange(len(values)), values

    return (
        map_blocks(vectors, enumerate_cells, "cell int, value double", side_df, keys)
        .groupBy(*keys, "cell")
        .agg(F.sum("value").alias("value"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("cell", "value")))["value"].alias("totals"))
    )


def map_tiles(
    panel: ReturnPanel,
    tile_size: int,
    kernel: Callable[..., Columns],
    schema: str,
    fit: WindowFit | None = None,
) -> DataFrame:
    """Run the kernel on tiles of about ``tile_size`` symbols that cover each pair exactly once.

    If ``fit`` is given, the kernel receives the entire window's statistic as a second argument.
    """

    def process_window(tile: Tile) -> Columns:
        return kernel(tile) if fit is None else kernel(tile, fit.of_block(tile))

    def process_tile(rows: pa.Table, *fits: pa.Table) -> Columns:
        return kernel(Tile(rows), *(first_row_array(window, "fit") for window in fits))

    def map_wide_windows(wide: ReturnPanel) -> DataFrame:
        n_blocks = ceil(2 * col("n_symbols") / tile_size)
        side_df = None
        if fit is not None:
            block_fits = fit.of_panel(wide).withColumn(
                "block", _explode_block_ids(n_blocks)
            )
            side_df = _with_partner_blocks(block_fits, n_blocks).where(
                "block <= partner"
            )
        tiles = replicate_to_tiles(wide.vectors(), n_blocks)
        return map_groups(
            tiles, [*WINDOW_KEY, "tile"], process_tile, schema, side_df
        ).drop("tile")

    return panel.by_size(
        tile_size,
        lambda narrow: map_windows(narrow, process_window, schema),
        map_wide_windows,
    )


def replicate_to_tiles(rows: DataFrame, n_blocks: Column) -> DataFrame:
    """Hash each symbol to a ``block`` and replicate its row to one ``tile`` per ``partner``."""
    return _with_partner_blocks(
        rows.withColumn("block", _symbol_block_id(n_blocks)), n_blocks
    )


def _with_partner_blocks(rows: DataFrame, n_blocks: Column) -> DataFrame:
    tile_id = least("block", "partner") * n_blocks + greatest("block", "partner")
    return rows.withColumn("partner", _explode_block_ids(n_blocks)).withColumn(
        "tile", tile_id
    )


def _symbol_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("symbol"), n_blocks)


def _explode_block_ids(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1))
