"""Tests for best-fit packing into sequences of multiple lengths."""

from base64 import b64encode
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketloom.llm import tokens
from marketloom.llm.packing import pack_best_fit, pack_documents, build_token_sequences
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

# Length 16 has the lowest cost per token, followed by 32, then 8.
COSTS = {8: 10, 16: 17, 32: 36}


@pytest.fixture(scope="module")
def bytewise(spark, tmp_path_factory):
    """Return a tokenizer with one token per byte and 256 as the end-of-document token."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (b64encode(bytes([n])), n) for n in range(256))
    )
    return tokens.Tokenizer(spark, str(path))


def test_opens_cheapest_bin_and_fills_tightest_fit():
    assert pack_best_fit([20, 13, 3, 2], COSTS) == [
        (0, 0, 32),
        (1, 0, 16),
        (1, 13, 16),
        (0, 20, 32),
    ]


def test_bins_are_downsized_to_their_contents():
    assert pack_best_fit([16, 5, 3], COSTS) == [(0, 0, 16), (1, 0, 8), (1, 5, 8)]


@given(st.lists(st.integers(1, 32)))
def test_bins_have_no_gaps_and_minimal_capacity(sizes):
    bins = defaultdict(list)
    for size, (bin_id, position, capacity) in zip(
        sizes, pack_best_fit(sizes, COSTS), strict=True
    ):
        assert position == sum(bins[bin_id, capacity])
        bins[bin_id, capacity].append(size)
    for (_, capacity), contents in bins.items():
        assert capacity == min(length for length in COSTS if length >= sum(contents))


def test_edge_cases_round_trip_through_packed_sequences(spark, bytewise):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    placements_df = pack_documents(
        docs_df, bytewise, {64: 80, 256: 270, 1024: 1100}, pieces_per_shard=30
    )
    sequence_rows = build_token_sequences(docs_df, placements_df, bytewise).collect()
    sequences = {row.sequence_id: row for row in sequence_rows}

    reconstructed = defaultdict(list)
    chunk_sizes = defaultdict(dict)
    for chunk in placements_df.orderBy("token_start").collect():
        ids = sequences[chunk.sequence_id].token_ids[chunk.position :][: chunk.n_tokens]
        reconstructed[chunk.doc_id, chunk.text_hash, chunk.copy] += ids
        chunk_sizes[chunk.sequence_id][chunk.position] = chunk.n_tokens
        assert chunk.n_tokens == 1024 or ids[-1] == bytewise.end_id
    expected = [
        (doc_id, [*(text or "").encode(), 256])
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        (key[0], ids) for key, ids in reconstructed.items()
    ) == to_multiset(expected)
    for sequence_id, sequence in sequences.items():
        end_offsets = list(
            accumulate(size for _, size in sorted(chunk_sizes[sequence_id].items()))
        )
        assert [0, *end_offsets] == [*sequence.positions, len(sequence.token_ids)]
        assert end_offsets[-1] <= sequence.capacity


def test_duplicate_rows_are_spread_across_shards_regardless_of_partitioning(
    spark, bytewise
):
    rows = [(7, "the same row")] * 200 + [(n, generate_text(n, 3)) for n in range(100)]
    single_partition_df, multi_partition_df = (
        pack_documents(make_documents_df(spark, rows, n), bytewise, COSTS, 50)
        for n in (1, 5)
    )
    shard_counts = to_multiset(
        (row.sequence_id >> 32,) for row in single_partition_df.collect()
    )
    assert max(shard_counts.values()) < 100
    assert to_multiset(single_partition_df.collect()) == to_multiset(
        multi_partition_df.collect()
    )


def test_chunked_encoding_matches_whole_text_encoding(spark, monkeypatch):
    encode = tokens.Tokenizer(spark).encoder()
    lines = (
        f"{generate_text(n, 9, 'south')}  it's {n}!\n\n<|endoftext|>" for n in range(40)
    )
    text = " \n ".join(lines).encode()
    expected = encode(text)
    monkeypatch.setattr(tokens, "STRETCH_CHARS", 40)
    assert encode(text) == expected
    assert len(encode(b"x" * 1000)) > 25


def test_empty_input_returns_no_placements(spark, bytewise):
    assert pack_documents(make_documents_df(spark, []), bytewise).collect() == []
