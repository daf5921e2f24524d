"""Test the built-in reports on sample data against brute force, SQL and held-out labels."""

import zlib
from hashlib import sha256
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest

from marketloom.llm import queries, statements
from marketloom.llm.tokens import Tokenizer
from tests.llm import brute_force
from tests.llm.corpora import to_multiset


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def rows(folder):
    return read(folder, "documents", "doc_id", "text")


def read(folder, table, *columns):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_secret_findings(spark, folder, rows):
    def build_expected_report(text):
        findings = brute_force.find_secrets(text)
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        kinds = [kind for kind, _, _ in findings]
        return (
            *map(kinds.count, ("assign", "access", "hex")),
            sha256_hex(serialized),
            serialized,
        )

    actual = queries.secret_findings(spark, folder).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, *build_expected_report(text)) for doc_id, text in rows
    )
    assert any(row.n_assign for row in actual)


def test_packed_sequences(spark, folder, rows):
    encode = Tokenizer(spark).encoder()
    segments_df = queries.packed_sequences(spark, folder)
    token_counts = dict(segments_df.groupBy("doc_id").sum("n_tokens").collect())
    assert token_counts == {doc_id: len(encode(text.encode())) for doc_id, text in rows}
    capacities = dict(segments_df.select("sequence_id", "capacity").collect())
    assert 0.99 < sum(token_counts.values()) / sum(capacities.values()) <= 1


def test_context_tree_scores(spark, folder, rows):
    unigram_scorer = brute_force.fit_unigram_scorer(
        [text for doc_id, text in rows if assign_fold(doc_id, 5) != 1]
    )
    actual = sorted(queries.context_tree_scores(spark, folder).collect())
    for row, (doc_id, text) in zip(actual, sorted(rows), strict=True):
        expected = doc_id, assign_fold(doc_id, 5) == 1, *unigram_scorer(text)
        assert row[:6] == pytest.approx(expected, rel=1e-9)
    assert mean(row.bits_per_byte for row in actual if row.held_out) < 3


def test_predicted_languages(spark, folder):
    labels = dict(read(folder, "documents", "doc_id", "lang"))
    actual = queries.predicted_languages(spark, folder).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in labels
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in actual if row.held_out)
        > 0.98
    )
    assert mean(row.rejected for row in actual) < 0.02


def test_repeated_bytes(spark, folder, rows):
    expected = (
        (doc_id, n_bytes, n_removed, len(spans), sha256(deduped_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, deduped_bytes in brute_force.repeated_bytes(
            rows
        )
    )
    assert to_multiset(queries.repeated_bytes(spark, folder).collect()) == to_multiset(
        expected
    )


def test_simhash_groups(spark, folder, rows):
    expected = (
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force.find_simhash_groups(rows)
    )
    assert to_multiset(queries.simhash_groups(spark, folder).collect()) == to_multiset(
        expected
    )


def test_benchmark_hits(spark, folder, rows):
    hits = brute_force.contamination(rows, read(folder, "benchmark", "item_id", "text"))
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256_hex(",".join(item_ids)),
            contaminated,
            spans,
        )
        for doc_id, n_words, n_hit, contaminated, item_ids, spans, _ in hits
    ]
    actual = queries.benchmark_hits(spark, folder).collect()
    assert to_multiset(actual) == to_multiset(expected)
    assert any(row.contaminated for row in actual)


def test_repeated_windows(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(statements.REPEATED_WINDOWS_SQL).fetchall()
    assert to_multiset(
        queries.repeated_windows(spark, folder).collect()
    ) == to_multiset(expected)


def test_quality_verdicts(spark, folder, rows):
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, folder).collect()
    }
    assert len(results_by_id) == len(rows)
    for doc_id, text in rows:
        n_words, *_, n_repeated = metrics = brute_force.compute_quality_metrics(text)
        assert results_by_id[doc_id][1:7] == (
            *metrics,
            n_words < 10 or 5 * n_repeated > n_words,
        )
        assert not (results_by_id[doc_id].base_failed and results_by_id[doc_id].kept)
    labels = read(folder, "labels", "doc_id", "quality")
    labeled_predictions = [
        (label, results_by_id[doc_id].kept)
        for doc_id, label in labels
        if not results_by_id[doc_id].base_failed
    ]
    assert mean(prediction for label, prediction in labeled_predictions if label) > 0.97
    assert (
        mean(prediction for label, prediction in labeled_predictions if not label) < 0.1
    )
