"""Minimizer-based grouping of sliding windows that co-locates equal and adjacent windows.

A window's *anchor* is the hash of its minimizer, the n-gram with the smallest hash inside the
window (Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's content, so equal
windows have equal anchors. Consecutive windows usually share an anchor, so a single row can
represent a whole *run* of windows.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set

from marketloom.llm.batches import concat_ranges, find_run_starts
from marketloom.llm.corpus import ROW_KEY, ROW_KEY_SCHEMA, join_on_row_key

RUN_SCHEMA = f"{ROW_KEY_SCHEMA}, anchor bigint, start int"
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int"
SPANS_TYPE = "array<struct<start: int, end: int>>"

# The odd integer closest to 2 ** 64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

# Sized so that the hashes for one step fit in a core's cache.
WINDOWS_PER_STEP = 2**15

# Periodic text has the same anchor throughout, so runs are split at about this many windows.
LONG_RUN = 256

_LOW_HALF = np.uint64(2**32 - 1)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor, in input order."""

    row: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    sightings: np.ndarray
    """Number of minimizer positions in the run. If it is 1, the run's windows are all distinct."""

    def beside(
        self, docs: pa.RecordBatch, **extra_columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build a record batch with the ``RUN_SCHEMA`` columns followed by ``extra_columns``."""
        keys = {name: docs[name].take(self.row) for name in ROW_KEY}
        return pa.record_batch(
            {**keys, "anchor": self.anchor, "start": self.start, **extra_columns}
        )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp polynomial hash (mod 2 ** 64) of each window of ``width`` values."""
    terms = values * np.uint64(HASH_BASE)
    hashes, covered = terms, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(HASH_BASE, covered, 2**64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + terms[covered:]
            covered += 1
    return hashes


def find_anchor_runs(
    tokens: np.ndarray, lengths: np.ndarray, window: int, ngram_size: int
) -> Runs:
    """Group the windows of a batch of texts into runs. Windows never cross text boundaries.

    Args:
        tokens: The concatenated bytes or word hashes of the texts.
        lengths: The number of tokens in each text.
        window: Tokens per window.
        ngram_size: Tokens per n-gram, at most ``window``.
    """
    changes, anchors = _find_anchor_changes(tokens, window, ngram_size)
    text_ends = np.cumsum(lengths)
    text_starts = text_ends - lengths
    start_limits = text_ends - window + 1
    boundaries = np.unique(
        np.concatenate([changes, text_starts, np.maximum(text_starts, start_limits)])
    )
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    rows = np.searchsorted(text_ends, starts, side="right")
    in_bounds = starts < start_limits[rows]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    rows = rows[in_bounds]

    anchors = anchors[np.searchsorted(changes, starts, side="right") - 1]
    starts = starts - text_starts[rows]
    run_starts = find_run_starts(rows, anchors, starts // LONG_RUN)
    return Runs(
        rows[run_starts],
        anchors[run_starts].view(np.int64),
        starts[run_starts].astype(np.int32),
        np.add.reduceat(sizes, run_starts).astype(np.int32),
        np.diff(run_starts, append=len(rows)).astype(np.int32),
    )


def _find_anchor_changes(
    tokens: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows where the minimizer position changes."""
    chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for offset in range(0, len(tokens) - window + 1, WINDOWS_PER_STEP):
        hashes = rolling_hashes(
            tokens[offset : offset + WINDOWS_PER_STEP + window - 1], ngram_size
        )
        # Pack the position into the low 32 bits so that the minimum also gives the argmin.
        packed = hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(packed, window - ngram_size + 1)
        changes = find_run_starts(minima)
        positions = (minima[changes] & _LOW_HALF).astype(np.int64)
        chunks.append((offset + changes, offset + positions, hashes[positions]))
    changes, positions, anchors = map(np.concatenate, zip(*chunks))
    run_starts = find_run_starts(positions)
    return changes[run_starts], anchors[run_starts]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def build_marked_spans(
    runs: pa.RecordBatch, n_windows: np.ndarray, mask: np.ndarray, window: int
) -> pa.RecordBatch:
    """Build ``SPAN_SCHEMA`` rows covering the windows selected by a per-window boolean mask."""
    rows = np.repeat(np.arange(len(runs)), n_windows)[mask]
    starts = concat_ranges(runs["start"].to_numpy(), n_windows)[mask].astype(np.int32)
    first_indices = find_run_starts(rows, starts - np.arange(len(starts)))
    keys = {name: runs[name].take(rows[first_indices]) for name in ROW_KEY}
    ends = np.maximum.reduceat(starts, first_indices) + window
    return pa.record_batch({**keys, "start": starts[first_indices], "end": ends})


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``found`` column of (start, end) pairs joined on ``ROW_KEY``; null if there are none."""
    spans_by_doc = spans.groupBy(*ROW_KEY).agg(
        collect_set(array("start", "end")).alias("found")
    )
    return join_on_row_key(docs, spans_by_doc, "left")


def merge_spans(spans: Iterable[Iterable[int]] | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint intervals."""
    merged = []
    for start, end in sorted(map(tuple, spans or ())):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def uncovered_slices(spans: list[tuple[int, int]]) -> list[slice]:
    """Return the slices before, between and after the given merged spans."""
    boundaries = [0, *(boundary for span in spans for boundary in span), None]
    return list(map(slice, boundaries[::2], boundaries[1::2]))
