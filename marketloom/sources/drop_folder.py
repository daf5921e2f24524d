"""Readers for the prediction drop folder, laid out as ``<universe>/.../<name>.csv``.

Spark's file sources skip empty files and names that start with a dot or an underscore, and cannot
split a file whose quoted fields may contain line breaks. Tasks therefore list and read the files
directly through PyArrow's filesystem API. A large file is returned as multiple rows, one per split,
each containing the file's header followed by complete records.
"""

import re
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.partitioning import repartition_by_keys
from marketloom.scratch import checkpoint
from marketloom.sources.locations import Location

PART_BYTES = 16 * 2**20

# `size` is null for directories. `cuts` holds split byte offsets, including 0 and the file size.
_ENTRY_SCHEMA = "path string, modified_at timestamp, size bigint"
_LISTING_SCHEMA = "path string, modified_at timestamp, cuts array<bigint>"

_RECORD_PATTERN = rb'(?:[^"\n]+|"[^"]*")*+\n'
_HEADER_PATTERN = rb"(?:\xef\xbb\xbf)?+(?:\r?\n)*+" + _RECORD_PATTERN


def read_drop(
    spark: SparkSession, source: DataFrame | str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read the CSV files as rows of relative ``path``, ``modified_at`` and ``content``.

    ``source`` is either the root directory or a DataFrame that already contains these rows.
    """
    if isinstance(source, DataFrame):
        return source
    root = Location(spark, source).uri
    return _read_contents(
        _with_split_offsets(_list_files(spark, root), root, part_bytes), root
    )


def stream_drop(
    spark: SparkSession,
    drop_dir: str,
    listing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that have arrived so far, with the same schema as :func:`read_drop`.

    Metadata for new files is appended to ``listing_dir``, which serves as the streaming source.
    """
    root = Location(spark, drop_dir).uri
    Location(spark, listing_dir).make_folder()
    known_files = spark.read.schema(_LISTING_SCHEMA).parquet(listing_dir)
    new_files = _with_split_offsets(
        _list_files(spark, root).join(known_files, "path", "left_anti"),
        root,
        PART_BYTES,
    )
    new_files.write.option("maxRecordsPerFile", files_per_batch or 0).parquet(
        listing_dir, mode="append"
    )

    reader = spark.readStream.schema(_LISTING_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", 1)
    return _read_contents(reader.parquet(listing_dir), root)


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the CSV files, scanning the root in one task and its subdirectories in parallel."""

    def list_entries(
        filesystem: fs.FileSystem,
        path: str,
        modified_at: datetime | None,
        size: int | None,
    ) -> Iterator[tuple]:
        if size is not None:
            yield path, modified_at, size
            return
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, recursive=path != "")
        ):
            yield entry.path, entry.mtime, entry.size if entry.is_file else None

    root_entry = spark.sql(
        "SELECT '' AS path, timestamp(NULL) AS modified_at, bigint(NULL) AS size"
    )
    top_level_entries = _flat_map_with_filesystem(
        root_entry, root, list_entries, _ENTRY_SCHEMA
    )
    all_entries = _flat_map_with_filesystem(
        repartition_by_keys(top_level_entries, "path"),
        root,
        list_entries,
        _ENTRY_SCHEMA,
    )
    return all_entries.where(col("size").isNotNull() & col("path").endswith(".csv"))


def _with_split_offsets(files: DataFrame, root: str, part_bytes: int) -> DataFrame:
    """Compute split offsets for large files at the first record boundary in each byte range.

    A range read in isolation may or may not start inside a quoted field, so a boundary is computed
    for both cases. The parity of the preceding quote count determines which one to use.
    """

    def scan_range(filesystem: fs.FileSystem, path: str, start: int) -> Iterator[tuple]:
        with filesystem.open_input_file(path) as file:
            data = file.read_at(part_bytes, start)
        unquoted_match = re.match(_RECORD_PATTERN, data)
        quoted_match = re.match(b'[^"]*+"' + _RECORD_PATTERN, data)
        end_offsets = (
            record and start + record.end() for record in (unquoted_match, quoted_match)
        )
        yield path, start, data.count(b'"'), *end_offsets

    files, size = checkpoint(files), col("size")
    start_offsets = explode(sequence(lit(0), size - 1, lit(part_bytes))).alias("start")
    byte_ranges = repartition_by_keys(
        files.where(size > part_bytes).select("path", start_offsets), "path", "start"
    )
    schema = "path string, start bigint, n_quotes bigint, if_outside bigint, if_inside bigint"
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_quotes = F.sum("n_quotes").over(preceding_window) % 2 == 1
    interior_offsets = (
        _flat_map_with_filesystem(byte_ranges, root, scan_range, schema)
        .withColumn(
            "cut", when(in_quotes, col("if_inside")).otherwise(col("if_outside"))
        )
        .groupBy("path")
        .agg(sort_array(collect_list("cut")).alias("cuts"))
    )
    split_offsets = concat(array(lit(0)), coalesce("cuts", array()), array(size))
    return files.join(interior_offsets, "path", "left").select(
        "path", "modified_at", split_offsets.alias("cuts")
    )


def _read_contents(listing: DataFrame, root: str) -> DataFrame:
    def read_split(
        filesystem: fs.FileSystem,
        path: str,
        modified_at: datetime,
        start: int,
        end: int,
    ) -> Iterator[tuple]:
        with filesystem.open_input_file(path) as file:
            header = _read_header(file)
            start = max(start, len(header))
            yield path, modified_at, header + file.read_at(max(end - start, 0), start)

    end_offsets = F.slice("cuts", 2, F.size("cuts")).alias("end")
    bounds = inline(arrays_zip(col("cuts").alias("start"), end_offsets))
    splits = listing.select("path", "modified_at", bounds).dropna(subset="end")
    splits = repartition_by_keys(splits, "path", "start")
    schema = "path string, modified_at timestamp, content binary"
    text = make_valid_utf8(col("content").cast("string"))
    return _flat_map_with_filesystem(
        splits, root, read_split, schema, batch_rows=1
    ).withColumn("content", text)


def _read_header(file: pa.NativeFile) -> bytes:
    """Return the bytes through the end of the first record, or the whole file if unterminated."""
    data = b""
    while chunk := file.read(max(len(data), 4096)):
        data += chunk
        if header_match := re.match(_HEADER_PATTERN, data):
            return header_match[0]
    return data


def _flat_map_with_filesystem(
    df: DataFrame,
    root: str,
    function: Callable[..., Iterator[tuple]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Flat-map ``function`` over rows, passing a filesystem at ``root`` and each row's values."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_fs, base_path = fs.FileSystem.from_uri(root)
        filesystem = fs.SubTreeFileSystem(base_path, base_fs)
        input_rows = (row.values() for batch in batches for row in batch.to_pylist())
        results = (
            result for values in input_rows for result in function(filesystem, *values)
        )
        while output_rows := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_batches, schema)
