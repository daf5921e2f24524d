"""Tests for the quality metrics ledger, filtering policies and rule ablations."""

import random

import pytest

from marketloom.llm import quality
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# (text, rules it should fail), covering clean texts and deliberately degraded ones.
QUALITY_CASES = [
    (generate_text(0, 200), []),
    (generate_text(1, 10), []),
    (generate_text(2, 9), ["too_short"]),
    (None, ["too_short"]),
    (f"{generate_text(3, 5)} {generate_text(4, 40)} {generate_text(3, 5)}", []),
    (
        f"{generate_text(3, 5)} {generate_text(4, 39)} {generate_text(3, 5)}",
        ["repeated_phrases"],
    ),
    ("".join(f"{generate_text(n, 20)}\nmenu\n" for n in range(9)), ["repeated_lines"]),
    (generate_text(5, 50).replace(" ", " | "), ["many_symbols"]),
    (generate_text(6, 50).upper(), ["shouting"]),
    (generate_text(6, 50).upper().replace(" ", "# "), ["many_symbols", "shouting"]),
    (" ".join(map(str, range(100, 150))), ["few_letters"]),
    (
        " ".join(generate_text(n, 9).replace(" ", "") for n in range(20)),
        ["odd_word_length"],
    ),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs_df = make_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(QUALITY_CASES)]
    )
    return quality.write_ledger(
        docs_df, str(tmp_path_factory.mktemp("quality") / "ledger")
    )


def test_edge_case_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é😀 ", "<#> ", "\n", "\r\n", " \n", "a\x0b"]
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
    ]
    rows.append((200, f"{generate_text(0, 150_000)} {generate_text(0, 7)}"))
    actual = (
        quality.measure(make_documents_df(spark, rows))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_flags_expected_documents(ledger):
    results = sorted(quality.apply_policy(ledger).collect())
    assert [(row.kept, row.reasons) for row in results] == [
        (not reasons, reasons) for _, reasons in QUALITY_CASES
    ]
    assert [row.failed_bits for row in results] == [
        quality.rule_bitmask(reasons) for _, reasons in QUALITY_CASES
    ]


def test_ablations_match_policies_with_each_rule_removed(ledger):
    policies = {
        policy.version: policy for policy in (quality.BASE_POLICY, quality.PROSE_POLICY)
    }
    ablations = quality.compute_rule_ablations(
        ledger, list(policies.values())
    ).collect()
    assert len(ablations) == sum(len(policy.rules) for policy in policies.values())
    for version, rule, *metrics in ablations:
        failures = [
            (text, set(reasons) & set(policies[version].rules))
            for text, reasons in QUALITY_CASES
        ]
        recovered_texts = [text for text, reasons in failures if reasons == {rule}]
        assert metrics == [
            sum(not reasons for _, reasons in failures),
            sum(rule in reasons for _, reasons in failures),
            len(recovered_texts),
            sum(len(brute_force.split_words(text)) for text in recovered_texts),
            quality.rule_bitmask(
                set().union(*(reasons for _, reasons in failures if rule in reasons))
                - {rule}
            ),
        ]


def test_policy_without_rules_keeps_all_rows(ledger):
    assert (
        quality.apply_policy(ledger, quality.Policy("none", ()))
        .filter("NOT kept")
        .isEmpty()
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, data_root, capsys):
    quality.measure(
        spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    ).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_empty_input_produces_empty_ledger(spark, tmp_path):
    empty_ledger_df = quality.write_ledger(
        make_documents_df(spark, []), str(tmp_path / "ledger")
    )
    assert quality.apply_policy(empty_ledger_df).collect() == []
    assert (
        quality.compute_rule_ablations(
            empty_ledger_df, [quality.PROSE_POLICY]
        ).collect()
        == []
    )
