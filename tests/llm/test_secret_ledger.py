"""Tests for incremental secret scanning. All credentials in this file are fake."""

import random
from dataclasses import replace

import pytest

from marketloom.llm.secret_ledger import BASE_RULES, DEFAULT_RULES, Rule, SecretLedger
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, make_documents_df, make_edge_case_rows

FRAGMENTS = (
    *("token", "API_KEY", "Passwd", "ſecret", "=", " : ", '"', "'", " ", "\n", "é😀"),
    *("AKIA", "X0X0X0X", "deadbeef", "0123abc", "not/a+real.key"),
)
HEX = "0123456789abcdef"


def make_history_df(spark, rows):
    return spark.createDataFrame(rows, "commit int, path string, text string")


def test_findings_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        *make_edge_case_rows(),
        *((doc_id, "".join(rng.choices(FRAGMENTS, k=150))) for doc_id in range(200)),
        (300, "token=secret: abcdefghijklmnop"),
        (
            301,
            f"{HEX} {HEX[1:]} AKIA{'X' * 14} AKIA{'X' * 13} apikey={'k' * 12} apikey={'k' * 11}",
        ),
        (302, f"é{HEX}" * 20_000),
    ]
    actual = (
        SecretLedger(spark, str(tmp_path), BASE_RULES)
        .scan(make_documents_df(spark, rows))
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, brute_force.find_secrets(text)) for doc_id, text in rows
    )
    assert {finding.kind for row in actual for finding in row.findings} == {
        "assign",
        "access",
        "hex",
    }


def test_default_rules_report_spans_for_additional_secret_kinds(spark, tmp_path):
    fake_secrets = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "url_password": "://someone:made-up@",
    }
    text = " ; ".join(fake_secrets.values())
    (row,) = (
        SecretLedger(spark, str(tmp_path))
        .scan(make_documents_df(spark, [(1, text)]))
        .collect()
    )
    assert {kind: text[start:end] for kind, start, end in row.findings} == fake_secrets


def test_scans_only_unseen_blobs_and_rule_versions(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES)
    initial_rows = [(1, "a.cfg", HEX), (1, "copy.cfg", HEX), (1, "b.txt", "clean")]
    updated_rows = [*initial_rows, (2, "a.cfg", HEX[:12]), (3, None, HEX)]
    for rows, n_entries in (
        (initial_rows, 2 * 3),
        (initial_rows, 2 * 3),
        (updated_rows, 3 * 3),
    ):
        ledger.update(make_history_df(spark, rows))
        assert ledger.entries().count() == n_entries

    stricter_ledger = replace(
        ledger, rules=(*BASE_RULES[:2], Rule("hex", 2, "[0-9a-f]{12,}"))
    )
    result_df = stricter_ledger.scan(
        make_history_df(spark, updated_rows), carry=["commit", "path"]
    )
    assert ledger.entries().count() == 3 * 3 + 3
    assert to_multiset(result_df.collect()) == to_multiset(
        (commit, path, [("hex", 0, len(text))] * (text != "clean"))
        for commit, path, text in updated_rows
    )


@pytest.mark.parametrize("most_keys", [0, 1000])
def test_unseen_uses_semi_join_only_within_broadcast_limit(
    spark, tmp_path, monkeypatch, most_keys
):
    monkeypatch.setattr("marketloom.llm.secret_ledger.MAX_BROADCAST_KEYS", most_keys)
    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES)
    scanned_rows = [(1, "a.cfg", HEX), (1, "b.txt", None)]
    ledger.update(make_history_df(spark, scanned_rows))

    unseen_df = ledger.unseen(
        make_history_df(
            spark, [*scanned_rows, (2, "a.cfg", "new"), (2, "c.cfg", "new")]
        )
    )
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert ("LeftSemi" in plan) == (most_keys > 0)
    assert unseen_df.drop("blob").collect() == [("new", ["assign", "access", "hex"])]


def test_reuses_stored_findings_for_same_blob_and_rule_version(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, HEX)])
    SecretLedger(spark, str(tmp_path), [Rule("hex", 1, HEX)]).update(docs_df)
    same_version_ledger = SecretLedger(
        spark, str(tmp_path), [Rule("hex", 1, "nothing")]
    )
    assert same_version_ledger.scan(docs_df, carry=["blob"]).first() == (
        "clash",
        [("hex", 0, 16)],
    )


def test_empty_table_has_no_findings(spark, tmp_path):
    assert (
        SecretLedger(spark, str(tmp_path / "new"))
        .scan(make_documents_df(spark, []))
        .collect()
        == []
    )


def test_rejects_duplicate_rule_kinds(spark, tmp_path):
    with pytest.raises(ValueError, match="own kind"):
        SecretLedger(spark, str(tmp_path), DEFAULT_RULES * 2)
