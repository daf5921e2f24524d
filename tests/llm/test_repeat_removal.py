"""Tests for byte-level and word-window deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from marketloom import partitioning
from marketloom.llm import anchors, window_dedup
from marketloom.llm.suffix_dedup import remove_repeated_bytes
from marketloom.llm.suffix_sort import rank_suffixes
from marketloom.llm.window_dedup import remove_repeated_windows
from marketloom.scratch import saved
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import plans_at

# Use few distinct fragments so generated texts have many repeats and long common prefixes.
BYTE_FRAGMENTS = [b"a", b"b", b"\xff", b"\0", b"ab" * 9, b"c" * 30]
REPETITIVE_BYTES = st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join)


@given(REPETITIVE_BYTES, st.integers(1, 60), st.integers(1, 200))
@settings(max_examples=300, deadline=None)
def test_suffix_ranks_match_naive_sort(data, depth, bucket_size):
    data += bytes(depth)
    starts = np.arange(len(data) - depth + 1)
    keys = [(start // bucket_size, data[start : start + depth]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = rank_suffixes(data, starts, starts // bucket_size, depth)
    assert ranks.tolist() == [sorted_keys.index(key) for key in keys]


@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(0, 30),
)
@settings(max_examples=300, deadline=None)
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, ngram_size, extra_width
):
    window_size = ngram_size + extra_width
    units = np.frombuffer(b"".join(texts), np.uint8)
    runs = anchors.find_anchor_runs(
        units, np.array(list(map(len, texts))), window_size, ngram_size
    )
    positions, anchor_by_window = [], {}
    for row, anchor, start, n_windows, n_occurrences in zip(*runs):
        windows = [
            texts[row][offset : offset + window_size]
            for offset in range(start, start + n_windows)
        ]
        positions += [(row, offset) for offset in range(start, start + n_windows)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert n_occurrences > 1 or len(set(windows)) == len(windows)
    window_counts = [len(text) - window_size + 1 for text in texts]
    assert positions == [
        (row, offset)
        for row, count in enumerate(window_counts)
        for offset in range(count)
    ]


@pytest.mark.parametrize("width", [1, 2, 7, 50])
def test_rolling_hashes_match_polynomial_definition(width):
    values = np.random.default_rng(1).integers(0, 2**64, 80, dtype=np.uint64)
    expected = [
        sum(value * anchors.HASH_BASE ** (width - i) for i, value in enumerate(window))
        % 2**64
        for window in brute_force.sliding_windows(values.tolist(), width)
    ]
    assert anchors.rolling_hashes(values, width).tolist() == expected
    for length in range(width):
        assert len(anchors.rolling_hashes(values[:length], width)) == 0


@pytest.mark.parametrize(("length", "limit"), [(200, 2048), (200, 2), (12, 5)])
def test_byte_dedup_matches_brute_force_on_edge_cases(spark, length, limit):
    result_df = remove_repeated_bytes(
        make_documents_df(spark, make_edge_case_rows()), length, runs_per_bucket=limit
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force.repeated_bytes(make_edge_case_rows(), length)
    )


@pytest.mark.parametrize(("window", "limit"), [(50, 2048), (50, 2), (3, 5)])
def test_window_dedup_matches_brute_force_on_edge_cases(spark, window, limit):
    result_df = remove_repeated_windows(
        make_documents_df(spark, make_edge_case_rows()), window, runs_per_anchor=limit
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force.repeated_windows(make_edge_case_rows(), window)
    )


def test_large_duplicate_group_is_not_split_into_single_windows(spark, monkeypatch):
    words = [f"w{i}" for i in range(250)]
    row_counts = []
    rows = [(doc_id, " ".join(words)) for doc_id in range(1, 40)] + [
        (0, " ".join(words[7:90]))
    ]

    def save_and_record_count(df):
        df = saved(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(window_dedup, "saved", save_and_record_count)
    result_df = remove_repeated_windows(
        make_documents_df(spark, rows), 50, runs_per_anchor=5
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force.repeated_windows(rows, 50)
    )
    assert max(row_counts) < 39 * 201 / 5


def test_near_duplicates_are_compared_without_exploding_windows(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 300)
    words = [f"w{i}" for i in range(250)]
    texts = [
        " ".join([*words[:i], f"other{i}", *words[i + 1 :]]) for i in range(0, 250, 6)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, " ".join(words[5:]))]
    with plans_at(DataFrameWriter, "parquet") as plans:
        result_df = remove_repeated_windows(
            make_documents_df(spark, rows), 50, runs_per_anchor=5
        )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force.repeated_windows(rows, 50)
    )
    assert not any("explode" in plan for plan in plans)


def test_repeat_must_reach_min_length_within_one_document(spark):
    shared_text, near_miss_text, split_text = (
        random.Random(seed).randbytes(100).hex() for seed in range(3)
    )
    texts = [
        f"<{shared_text}>",
        f"({shared_text})",
        f"<{near_miss_text[1:]}>",
        f"({near_miss_text[1:]})",
    ]
    rows = list(enumerate([*texts, split_text[:120], split_text[120:], split_text]))
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows, partitions=1)
    ).collect()
    assert {row.doc_id: row.kept for row in actual if row.n_removed} == {
        0: b"<>",
        1: b"()",
    }


def test_byte_dedup_can_split_multibyte_character(spark):
    shared_text = generate_text(1, 60)
    result_df = remove_repeated_bytes(
        make_documents_df(spark, [(1, f"{shared_text}é"), (2, f"{shared_text}è")])
    )
    assert sorted(row.kept for row in result_df.collect()) == [b"\xa8", b"\xa9"]


def test_removes_every_occurrence_of_frequent_passage(spark):
    passage = generate_text("hot", 70)
    rows = [
        (
            i,
            f"{generate_text(i, 40)} {passage * (i % 3 == 0)} {generate_text(i + 90, 40)}",
        )
        for i in range(90)
    ]
    docs_df = make_documents_df(spark, rows)
    byte_dedup_df = remove_repeated_bytes(docs_df, runs_per_bucket=8)
    window_dedup_df = remove_repeated_windows(docs_df, runs_per_anchor=8)
    assert to_multiset(byte_dedup_df.collect()) == to_multiset(
        brute_force.repeated_bytes(rows)
    )
    assert to_multiset(window_dedup_df.collect()) == to_multiset(
        brute_force.repeated_windows(rows)
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_handles_empty_or_null_input_and_rejects_zero_length(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
    (row,) = remove(make_documents_df(spark, [(None, None)])).collect()
    assert (row.n_removed, row.spans, len(row.kept)) == (0, [], 0)
    with pytest.raises(ValueError, match="at least one"):
        remove(make_documents_df(spark, []), 0)
