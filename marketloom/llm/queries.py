"""Predefined reports, each running one operator with its defaults on a directory of documents.

Texts and spans are reported as SHA-256 digests, so runs can be compared without moving the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lower, lpad, sha2, size, transform

from marketloom.llm import quality
from marketloom.llm.corpus import in_fold, read_benchmark, read_documents
from marketloom.llm.decontamination import find_contamination
from marketloom.llm.language_id import fit_dictionaries, identify_languages
from marketloom.llm.lm_scoring import score_texts
from marketloom.llm.packing import pack_documents
from marketloom.llm.secret_ledger import BASE_RULES, SecretLedger
from marketloom.llm.simhash import find_near_duplicate_groups
from marketloom.llm.suffix_dedup import remove_repeated_bytes
from marketloom.llm.tokens import Tokenizer
from marketloom.llm.window_dedup import remove_repeated_windows
from marketloom.scratch import new_scratch_path


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the base rules, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        parts = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return concat_ws(",", parts)

    kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, new_scratch_path(spark, "secret-ledger"))
    return ledger.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the placement of each document chunk in sequences of 512 to 8,192 tokens."""
    return pack_documents(read_documents(spark, data_dir), Tokenizer(spark))


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 80% of the corpus."""
    return score_texts(read_documents(spark, data_dir), held_out=in_fold(1, folds=5))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries trained on 75% of the corpus."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, folds=4))
    dictionaries = fit_dictionaries(docs.filter("NOT held_out"))
    return identify_languages(docs, dictionaries, carry=["doc_id", "held_out"])


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing every repeated 200-byte substring."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: matched word count, items and spans."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "contaminated",
        "spans",
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-word windows seen in earlier documents."""
    return remove_repeated_windows(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and results under the base and prose policies."""
    ledger = quality.write_ledger(
        read_documents(spark, data_dir), new_scratch_path(spark, "quality")
    )
    return quality.apply_policy(ledger, quality.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "policy",
        "failed_bits",
        concat_ws(",", "reasons").alias("reasons"),
    )
