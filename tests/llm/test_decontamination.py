"""Tests for benchmark contamination detection."""

import pytest

from marketloom.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (10, generate_text("passage", 25).replace(" ", ", ").title()),
    (9, generate_text("passage", 10)),
    (9, "çode stays"),
    (8, "ÇODE stays 😀 a_z"),
    (7, "ab cd ab"),
    (None, "one"),
    (6, None),
    (5, "?!"),
    (4, generate_text(9, 9) + " but no more"),
    (3, "a" * 1499),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("automaton_bytes", [2**20, 1200])
def test_edge_cases_match_reference_in_single_and_multiple_passes(
    spark, automaton_bytes
):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    actual = find_contamination(
        docs_df, benchmark_df, automaton_bytes=automaton_bytes
    ).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force.contamination(make_edge_case_rows(), BENCHMARK_ITEMS)
    )
    assert {item_id for row in actual for item_id in row.item_ids} == {
        "7",
        "8",
        "9",
        "10",
    }


def test_question_and_answer_spans_index_into_original_text(spark):
    # Synthetic item, not taken from a real benchmark.
    item = "q1", "What melts first?", "The ice"
    benchmark_df = spark.createDataFrame([item], "item_id string, q string, a string")
    text = "😀 So -- WHAT   melts, first? Première: the ICE. Not the icecap."
    (row,) = find_contamination(
        make_documents_df(spark, [(1, text)]), benchmark_df, fields=["q", "a"]
    ).collect()
    assert [text[start:end] for start, end in row.spans] == [
        "WHAT   melts, first",
        "the ICE",
    ]
    assert (row.n_hit, row.item_ids) == (5, ["q1"])


def test_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, make_edge_case_rows()), make_benchmark_df(spark, [])
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force.contamination(make_edge_case_rows(), [])
    )


def test_merges_hits_across_passes_without_writing_text(spark):
    item_text = " ".join(f"w{n}" for n in range(40))
    benchmark_df = spark.createDataFrame(
        [("a", item_text)], "item_id string, text string"
    )
    rows = [
        (1, f"so {item_text}", "own"),
        (1, f"so {item_text}", "own"),
        (2, "so", None),
        (3, None, "own"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, digest string")
    result_df = find_contamination(
        docs_df, benchmark_df, carry=["doc_id", "digest"], automaton_bytes=700
    )

    assert "text" not in spark.read.parquet(*result_df.inputFiles()).columns
    hit = (1, "own", ["a"], [[1, 41]], [(3, 3 + len(item_text))])
    selected_df = result_df.select(
        "doc_id", "digest", "item_ids", "word_spans", "spans"
    )
    assert sorted(selected_df.collect()) == [
        hit,
        hit,
        (2, None, [], [], []),
        (3, "own", [], [], []),
    ]


def test_automaton_symbol_collisions_cause_no_false_matches(spark):
    benchmark_df = spark.range(100).selectExpr(
        "id AS item_id", "concat('a', id, ' b', id) AS text"
    )
    rows = [(n, " ".join(f"a{n} b{m}" for m in range(100))) for n in range(100)]
    result_df = find_contamination(
        spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark_df
    )
    expected = [(n, [str(n)], [[2 * n, 2 * n + 2]]) for n in range(100)]
    assert (
        sorted(result_df.select("doc_id", "item_ids", "word_spans").collect())
        == expected
    )
