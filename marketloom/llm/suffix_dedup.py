"""Exact substring deduplication using a bucketed suffix array.

Suffixes are bucketed by the anchor of their first ``min_length`` bytes, so suffixes that share that
prefix share a bucket. Buckets are counted before any text is shuffled. A bucket whose anchor occurs
only once has no duplicates; for the rest, each run of suffixes is shuffled as one text *segment*.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
)

from marketloom.llm import anchors
from marketloom.llm.batches import (
    Batches,
    to_utf8_bytes,
    map_groups,
    map_texts,
    concat_ranges,
    slice_text_batches,
)
from marketloom.llm.corpus import ROW_KEY, join_on_row_key, with_row_key
from marketloom.llm.suffix_sort import rank_suffixes
from marketloom.scratch import saved

# Long enough that few texts share an n-gram by chance, but short enough to produce long runs.
ANCHOR_BYTES = 32
SEGMENTS_PER_CALL = 768


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, runs_per_bucket: int = 2048
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    never cross a document boundary. All occurrences are removed, including the first.

    A null text is treated as empty, and a text shorter than ``min_length`` is unchanged. Ids do not
    affect matching and may be null or duplicated: each row is a separate document, so duplicate
    rows count as repeats of each other.

    Args:
        docs: Rows with ``doc_id`` and ``text``; other columns are ignored.
        min_length: Minimum length of a repeat to remove, in bytes.
        runs_per_bucket: Skew threshold. Instead of being sorted in one task, a larger bucket has
            its segments deduplicated and their suffixes grouped across all tasks. The result is
            the same.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal
        removed byte ranges, end exclusive) and ``kept``, which is binary because a span boundary
        may split a character.
    """
    if min_length < 1:
        raise ValueError("A repeat needs at least one byte")
    docs = with_row_key(docs)
    runs = _extract_anchor_runs(docs, min_length)
    bucket_stats = runs.groupBy("anchor").agg(
        F.sum("sightings").alias("seen"),
        (count("*") > runs_per_bucket).alias("crowded"),
    )
    buckets = saved(bucket_stats.filter("seen > 1").drop("seen"))
    candidate_runs = saved(runs.drop("sightings").join(buckets, "anchor"))

    # Nothing is materialised past this point, so all joins with the texts reuse one text shuffle.
    kernel = partial(_find_repeated_suffixes, min_length=min_length)
    segments = _extract_segments(docs, candidate_runs.filter("NOT crowded"), min_length)
    spans = map_groups(
        segments, "anchor", kernel, anchors.SPAN_SCHEMA, SEGMENTS_PER_CALL
    )
    if not buckets.filter("crowded").isEmpty():
        skewed_segments = _extract_segments(
            docs, candidate_runs.filter("crowded"), min_length
        )
        spans = spans.union(_find_skewed_bucket_spans(skewed_segments, min_length))
    schema = (
        f"n_bytes bigint, n_removed bigint, spans {anchors.SPANS_TYPE}, kept binary"
    )
    return map_texts(
        anchors.with_spans(docs, spans), lambda: _remove_spans, schema, using=["found"]
    )


def _extract_anchor_runs(docs: DataFrame, min_length: int) -> DataFrame:
    def extract_runs(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            texts = to_utf8_bytes(batch["text"])
            data = np.frombuffer(b"".join(texts), np.uint8)
            lengths = np.fromiter(map(len, texts), np.int64)
            runs = anchors.find_anchor_runs(
                data, lengths, min_length, min(min_length, ANCHOR_BYTES)
            )
            yield runs.beside(
                batch, n_suffixes=runs.n_windows, sightings=runs.sightings
            )

    return docs.mapInArrow(
        extract_runs, f"{anchors.RUN_SCHEMA}, n_suffixes int, sightings int"
    )


def _extract_segments(docs: DataFrame, runs: DataFrame, min_length: int) -> DataFrame:
    """Extract each run's segment, which covers the first ``min_length`` bytes of its suffixes."""
    run = struct("anchor", "start", "n_suffixes")
    runs_by_doc = runs.groupBy(*ROW_KEY).agg(collect_set(run).alias("runs"))
    segment = substring("data", col("start") + 1, col("n_suffixes") + min_length - 1)
    return (
        join_on_row_key(docs, runs_by_doc, "inner")
        .withColumn("data", col("text").cast("binary"))
        .select(*ROW_KEY, "data", inline("runs"))
        .select(*ROW_KEY, "anchor", "start", segment.alias("segment"))
    )


def _find_repeated_suffixes(runs: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Sort the suffixes of complete buckets and return the spans of those with tied ranks.

    Identical segments are sorted once, with their suffixes weighted by the number of copies.
    """
    encoded = runs["segment"].dictionary_encode()
    segments = to_utf8_bytes(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    _, first_runs, segment_counts = np.unique(
        codes, return_index=True, return_counts=True
    )
    lengths = np.fromiter(map(len, segments), np.int64)
    n_suffixes = lengths - min_length + 1

    starts = concat_ranges(np.cumsum(lengths) - lengths, n_suffixes)
    buckets = runs["anchor"].to_numpy()[first_runs].repeat(n_suffixes)
    ranks = rank_suffixes(b"".join(segments), starts, buckets, min_length)
    is_repeated = np.bincount(ranks, segment_counts.repeat(n_suffixes))[ranks] > 1

    suffix_indices = concat_ranges(
        (np.cumsum(n_suffixes) - n_suffixes)[codes], n_suffixes[codes]
    )
    return anchors.build_marked_spans(
        runs, n_suffixes[codes], is_repeated[suffix_indices], min_length
    )


def _find_skewed_bucket_spans(segments: DataFrame, min_length: int) -> DataFrame:
    """Find repeats in buckets too large for one task, shuffling strings as 128-bit digests."""

    def compute_digest(data: Column | str) -> Column:
        return unhex(substring(sha2(data, 256), 1, 32))

    digest = compute_digest("segment").alias("digest")
    offsets = explode(sequence(lit(0), length("segment") - min_length)).alias("step")
    prefix_digest = compute_digest(
        substring("segment", col("step") + 1, lit(min_length))
    )
    suffixes = (
        segments.groupBy("anchor", "segment")
        .agg(digest, count("*").alias("copies"))
        .select("*", offsets)
        .withColumn("prefix", prefix_digest)
    )
    prefix_counts = suffixes.groupBy("anchor", "prefix").agg(
        F.sum("copies").alias("seen")
    )
    # Repeats starting less than min_length apart overlap, so the first and last offsets suffice.
    repeated_ranges = (
        suffixes.join(prefix_counts.filter("seen > 1"), "prefix", "left_semi")
        .groupBy("digest", floor(col("step") / min_length).alias("stretch"))
        .agg(F.min("step").alias("first"), F.max("step").alias("last"))
    )
    start = col("start") + col("first")
    end = col("start") + col("last") + min_length
    return (
        segments.select(*ROW_KEY, "start", digest)
        .join(repeated_ranges, "digest")
        .select(*ROW_KEY, start.alias("start"), end.alias("end"))
    )


def _remove_spans(text: bytes, found: list | None) -> tuple:
    spans = anchors.merge_spans(found)
    retained_bytes = b"".join(text[gap] for gap in anchors.uncovered_slices(spans))
    return len(text), len(text) - len(retained_bytes), spans, retained_bytes
