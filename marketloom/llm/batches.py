"""Helpers for processing texts and row groups in Python as size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.partitioning import repartition_by_keys
from marketloom.scratch import saved

SLICE_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise([*find_run_starts(ends // SLICE_BYTES), len(batch)]):
            yield batch[start:end]


def map_texts(
    docs: DataFrame,
    prepare: Callable[[], Callable[..., tuple]],
    schema: str,
    carry: Sequence[str] = ("doc_id",),
    using: Sequence[str] = (),
) -> DataFrame:
    """Derive columns from each row's text without a shuffle.

    Args:
        docs: DataFrame with a ``text`` column.
        prepare: Factory called once per task. It returns a function that maps a text's bytes and
            the values of ``using`` to a tuple matching ``schema``.
        schema: DDL schema of the derived columns. They replace ``carry`` columns of the same name.
        carry: The columns to pass through.
        using: Columns passed to the function as additional arguments.
    """
    result_schema = StructType.fromDDL(schema)
    result_type = pa.struct(to_arrow_schema(result_schema))
    passthrough = [name for name in carry if name.lower() not in result_schema.names]

    def process_partition(batches: Batches) -> Batches:
        row_fn = prepare()
        for batch in slice_text_batches(batches):
            arguments = [
                to_utf8_bytes(batch["text"]),
                *(batch[name].to_pylist() for name in using),
            ]
            results = pa.array(list(map(row_fn, *arguments)), result_type)
            columns = [*batch.select(passthrough).columns, *results.flatten()]
            yield pa.record_batch(columns, names=[*passthrough, *result_schema.names])

    inputs = docs.select(*dict.fromkeys([*passthrough, "text", *using]))
    return inputs.mapInArrow(
        process_partition,
        StructType([*inputs.select(passthrough).schema, *result_schema]),
    )


def map_groups(
    rows: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    rows_per_call: int,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, sorted by an integer key.

    This is a grouped map for a large number of small groups. The caller must bound the group size.
    """

    def process_partition(batches: Batches) -> Batches:
        remainder = []
        for batch in filter(len, batches):
            pending = pa.concat_batches([*remainder, batch])
            group_starts = find_run_starts(pending[key].to_numpy())
            boundaries = group_starts[find_run_starts(group_starts // rows_per_call)]
            for start, end in pairwise(boundaries):
                yield kernel(pending[start:end])
            remainder = [pending[boundaries[-1] :]]
        yield from map(kernel, remainder)

    return (
        repartition_by_keys(rows, key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def find_skewed_keys(rows: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return the keys that have more than ``threshold`` rows, with their ``count``."""
    return saved(rows.groupBy(key).count().where(col("count") > threshold))
