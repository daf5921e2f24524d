"""Tests for context-tree weighting and its unigram baseline."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from marketloom.llm import batches, context_tree
from marketloom.llm.lm_scoring import score_texts
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

HELD_OUT = (5, 9, 13)


def sort_rows(rows):
    return sorted(rows, key=lambda row: (str(row[:5]), round(row[5], 6)))


@pytest.mark.parametrize("depth", [1, 4])
def test_scores_match_reference(spark, monkeypatch, depth):
    # Use tiny slices and blocks so that a small input spans several of each.
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    rows = make_edge_case_rows()
    training_texts = [text for doc_id, text in rows if doc_id not in HELD_OUT]
    unigram_scorer = brute_force.fit_unigram_scorer(training_texts)
    tree_scorer = brute_force.fit_context_tree_scorer(training_texts, depth)
    expected = [
        (doc_id, doc_id in HELD_OUT, *unigram_scorer(text), tree_scorer(text))
        for doc_id, text in rows
    ]

    scores_df = score_texts(
        make_documents_df(spark, rows), col("doc_id").isin(*HELD_OUT), depth, 2
    )
    for actual_row, expected_row in zip(
        sort_rows(scores_df.collect()), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:7] == pytest.approx(expected_row[5:], rel=1e-8)


def test_next_byte_probabilities_sum_to_one_for_any_context(spark):
    ngrams, counts = np.unique(
        context_tree.extract_ngrams(generate_text(0, 300).encode(), 2),
        return_counts=True,
    )
    contexts = [int.from_bytes(context, "little") for context in (b"ka", b"!a", b"!!")]
    ngram_counts = {
        context << 8 | byte: 0 for context in contexts for byte in range(256)
    }
    ngram_counts.update(zip(ngrams.tolist(), counts.tolist()))
    counts_df = spark.createDataFrame(
        list(ngram_counts.items()), "gram bigint, count bigint"
    )
    log10_p = dict(context_tree.compute_ngram_probabilities(counts_df, 2).collect())
    for context in contexts:
        assert sum(
            10 ** log10_p[context << 8 | byte] for byte in range(256)
        ) == pytest.approx(1)


def test_held_out_text_has_fewer_bits_per_byte_in_training_language(spark):
    rows = [
        (0, generate_text(0, 5000)),
        (1, generate_text(1, 200)),
        (2, generate_text(2, 200, "south")),
    ]
    scores_df = score_texts(make_documents_df(spark, rows), col("doc_id") > 0, depth=1)
    bits_per_byte = dict(scores_df.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[1] < 2.5 and bits_per_byte[2] > 6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_texts(
        make_documents_df(spark, [(1, "Some words"), (2, None)]), lit(True), depth=1
    )
    for row in scores_df.collect():
        assert (row.n_known, row.train_tokens, row.bits_per_byte) == (
            0,
            0,
            pytest.approx(8),
        )


def test_empty_input_returns_no_scores(spark):
    assert score_texts(make_documents_df(spark, []), lit(False)).collect() == []
