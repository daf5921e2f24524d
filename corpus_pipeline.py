"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the output of the previous one. All stages except the last only filter rows:
they return the ``documents`` columns unchanged and drop any extra columns. Every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm.corpus import DOCUMENT_COLUMNS, read_benchmark, read_documents
from marketloom.llm.decontamination import find_contamination
from marketloom.llm.language_id import fit_dictionaries, identify_languages
from marketloom.llm.packing import pack_documents
from marketloom.llm.secret_ledger import SecretLedger
from marketloom.llm.simhash import drop_near_duplicates
from marketloom.llm.tokens import Tokenizer
from marketloom.scratch import new_scratch_path, saved


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language.

    Language dictionaries are fitted on documents with a ``lang`` label and applied to all
    documents, labelled or not. If no document is labelled, the result is empty.
    """
    classified_df = identify_languages(
        docs, fit_dictionaries(docs), carry=DOCUMENT_COLUMNS
    )
    return classified_df.filter("NOT rejected").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, DOCUMENT_COLUMNS, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    flagged_df = find_contamination(
        docs, read_benchmark(spark, sf_dir), carry=DOCUMENT_COLUMNS
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def drop_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents matching any secret detection rule. Keep null texts and clean duplicates."""
    ledger = SecretLedger(spark, new_scratch_path(spark, "secret-ledger"))
    return ledger.without_secrets(docs, DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", drop_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result to storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
