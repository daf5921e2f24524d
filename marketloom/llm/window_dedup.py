"""Deduplicate passages against earlier documents using Rabin-Karp hashes of word windows."""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, zeroifnull
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh3_64_intdigest

from marketloom.llm import anchors
from marketloom.llm.batches import (
    Batches,
    to_utf8_bytes,
    find_skewed_keys,
    map_groups,
    map_texts,
    concat_ranges,
    find_run_starts,
    slice_text_batches,
)
from marketloom.llm.corpus import ROW_KEY, with_row_key
from marketloom.partitioning import broadcast_if_small, estimate_task_count
from marketloom.scratch import saved

# Long enough that few texts share an n-gram by chance, but short enough to produce long runs.
ANCHOR_WORDS = 6
RUNS_PER_CALL = 4096

_MAX_DOC_ID = 2**63 - 1


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, runs_per_anchor: int = 2048
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Every window is hashed,
    and the hashes are shuffled in runs, keyed by anchor, to find the first document containing each
    window. Two windows match if both their anchors and their 64-bit hashes are equal.

    A null or empty text has no words, and a text shorter than a window keeps all of its words. Rows
    with the same id are not deduplicated against each other, so duplicate rows get identical
    results. Null ids sort last.

    Args:
        docs: Rows with ``doc_id`` and ``text``; other columns are ignored.
        window: Words per window.
        runs_per_anchor: Skew threshold. Instead of going to one task, an anchor with more runs has
            its identical runs aggregated and the remaining windows sharded by hash. The result is
            the same.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal
        removed word ranges, end exclusive) and ``kept`` (the remaining words, joined by spaces).
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    docs = with_row_key(docs)
    skewed_anchors = find_skewed_keys(
        _extract_anchor_runs(docs, window, with_hashes=False), "anchor", runs_per_anchor
    )
    runs = _extract_anchor_runs(docs, window, with_hashes=True)
    if skewed_anchors.isEmpty():
        spans = _find_duplicates_by_anchor(runs, window)
    else:
        skewed_anchors = broadcast_if_small(skewed_anchors)
        regular_runs, skewed_runs = (
            runs.join(skewed_anchors, "anchor", how)
            for how in ("left_anti", "left_semi")
        )
        spans = _find_duplicates_by_anchor(regular_runs, window).union(
            saved(_find_duplicates_by_run(saved(skewed_runs), window))
        )
    schema = (
        f"n_words bigint, n_removed bigint, spans {anchors.SPANS_TYPE}, kept string"
    )
    return map_texts(
        anchors.with_spans(docs, spans), lambda: _remove_spans, schema, using=["found"]
    )


def _extract_anchor_runs(docs: DataFrame, window: int, with_hashes: bool) -> DataFrame:
    def extract_runs(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            hashes_by_doc = [
                np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
                for text in to_utf8_bytes(batch["text"])
            ]
            word_hashes = np.concatenate(hashes_by_doc)
            lengths = np.fromiter(map(len, hashes_by_doc), np.int64)
            runs = anchors.find_anchor_runs(
                word_hashes, lengths, window, min(window, ANCHOR_WORDS)
            )
            if with_hashes:
                window_starts = concat_ranges(
                    np.cumsum(lengths) - lengths, np.maximum(lengths - window + 1, 0)
                )
                hashes = anchors.rolling_hashes(word_hashes, window)[
                    window_starts
                ].view(np.int64)
                offsets = np.append(0, np.cumsum(runs.n_windows))
                yield runs.beside(
                    batch, hashes=pa.ListArray.from_arrays(offsets, hashes)
                )
            else:
                yield pa.record_batch({"anchor": runs.anchor})

    schema = (
        f"{anchors.RUN_SCHEMA}, hashes array<bigint>"
        if with_hashes
        else "anchor bigint"
    )
    return docs.mapInArrow(extract_runs, schema)


def _find_duplicates_by_anchor(runs: DataFrame, window: int) -> DataFrame:
    kernel = partial(_find_duplicate_spans, window=window)
    return map_groups(runs, "anchor", kernel, anchors.SPAN_SCHEMA, RUNS_PER_CALL)


def _find_duplicate_spans(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    n_windows, _, is_duplicate = _compare_windows(runs)
    return anchors.build_marked_spans(runs, n_windows, is_duplicate, window)


def _compare_windows(runs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return run sizes, window hashes and a mask of windows that occur in an earlier document."""
    n_windows = runs["hashes"].value_lengths().to_numpy()
    hashes = runs["hashes"].flatten().to_numpy() + 2 * runs["anchor"].to_numpy().repeat(
        n_windows
    )
    doc_ids = runs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy().repeat(n_windows)
    return n_windows, hashes, _is_later_occurrence(hashes, doc_ids)


def _is_later_occurrence(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(codes), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids[codes] < doc_ids


def _find_duplicates_by_run(runs: DataFrame, window: int) -> DataFrame:
    """Mark entire runs that occur in an earlier document, then check the rest window by window."""
    start = col("start")
    first_runs, join_condition = _find_first_occurrences(runs)
    duplicate_runs, remaining_runs = (
        runs.join(first_runs, join_condition, how) for how in ("left_semi", "left_anti")
    )
    run_spans = duplicate_runs.select(
        *ROW_KEY, start, (start + size("hashes") - 1 + window).alias("end")
    )
    return run_spans.union(_find_duplicates_by_hash(saved(remaining_runs), window))


def _find_duplicates_by_hash(runs: DataFrame, window: int) -> DataFrame:
    """Find duplicate windows within each batch, then compare the rest in shards of bounded size.

    Each batch emits a window's hash only for its first document, so hot keys do not skew a shard.
    """
    n_windows = runs.agg(zeroifnull(F.sum(size("hashes")))).first()[0]
    n_shards = estimate_task_count(runs.sparkSession, n_windows)

    def shard_batches(batches: Batches) -> Batches:
        return (
            _shard_windows(batch, window, n_shards) for batch in filter(len, batches)
        )

    spans_type = ArrayType(StructType.fromDDL(f"{anchors.SPAN_SCHEMA}, hash bigint"))
    sharded = runs.mapInArrow(
        shard_batches, StructType().add("shard", "long").add("spans", spans_type)
    )
    return map_groups(
        sharded,
        "shard",
        _find_duplicates_in_shard,
        anchors.SPAN_SCHEMA,
        rows_per_call=1,
    )


def _shard_windows(runs: pa.RecordBatch, window: int, n_shards: int) -> pa.RecordBatch:
    """Group candidate windows (with hashes) and known duplicate spans (null hashes) by shard."""
    n_windows, hashes, is_duplicate = _compare_windows(runs)
    duplicates = anchors.build_marked_spans(runs, n_windows, is_duplicate, window)
    duplicates = duplicates.append_column("hash", pa.nulls(len(duplicates), pa.int64()))
    rows = np.arange(len(runs)).repeat(n_windows)[~is_duplicate]
    hashes = hashes[~is_duplicate]
    starts = concat_ranges(runs["start"].to_numpy(), n_windows)[~is_duplicate].astype(
        np.int32
    )
    keys = {name: runs[name].take(rows) for name in ROW_KEY}
    candidates = pa.record_batch(
        {**keys, "start": starts, "end": starts + window, "hash": hashes}
    )

    # Shard on the upper 32 bits of the rolling hash, which are better mixed.
    shards = np.append(hashes >> 32, np.arange(len(duplicates))) % n_shards
    order = np.argsort(shards, kind="stable")
    shard_starts = find_run_starts(shards[order])
    spans = pa.concat_batches([candidates, duplicates]).take(order).to_struct_array()
    spans_by_shard = pa.ListArray.from_arrays(
        np.append(shard_starts, len(spans)), spans
    )
    return pa.record_batch(
        {"shard": shards[order[shard_starts]], "spans": spans_by_shard}
    )


def _find_duplicates_in_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    spans = pa.RecordBatch.from_struct_array(shard["spans"].flatten())
    known_duplicates = spans.filter(spans["hash"].is_null())
    candidates = spans.filter(spans["hash"].is_valid())
    doc_ids = candidates["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    new_duplicates = candidates.filter(
        _is_later_occurrence(candidates["hash"].to_numpy(), doc_ids)
    )
    return pa.concat_batches([known_duplicates, new_duplicates]).drop_columns("hash")


def _find_first_occurrences(runs: DataFrame) -> tuple[DataFrame, Column]:
    """Return the first document of each multi-document run and a join condition for later ones."""
    doc_id = coalesce("doc_id", lit(_MAX_DOC_ID))
    first_runs = (
        runs.groupBy(
            col("anchor").alias("first_anchor"), col("hashes").alias("content")
        )
        .agg(F.min(doc_id).alias("first_id"), F.max(doc_id).alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    is_same_run = (col("anchor") == col("first_anchor")) & (
        col("hashes") == col("content")
    )
    return saved(first_runs), is_same_run & (doc_id > col("first_id"))


def _remove_spans(text: bytes, found: list | None) -> tuple:
    words = text.split()
    spans = anchors.merge_spans(found)
    retained_words = list(
        chain.from_iterable(words[gap] for gap in anchors.uncovered_slices(spans))
    )
    return (
        len(words),
        len(words) - len(retained_words),
        spans,
        b" ".join(retained_words).decode(errors="replace"),
    )
