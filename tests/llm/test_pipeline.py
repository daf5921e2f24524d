"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from marketloom.llm.corpus import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from tests.llm.corpora import CLASHING_COLUMNS, SYLLABLES, to_multiset, generate_text

BENCHMARK_ITEM = generate_text("item", 30)


def make_document(doc_id, text, lang="north"):
    return doc_id, text, lang, None, None if text is None else len(text)


CLEAN_DOCUMENTS = [
    *(
        make_document(n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ),
    make_document(None, generate_text("no id", 80)),
    make_document(3, generate_text("same id", 80), lang=None),
    make_document(40, generate_text("long", 30_000)),
]

# Documents that each stage should filter out. The password is a dummy value.
BAD_DOCUMENTS_BY_STAGE = {
    "language_id": [
        make_document(50, None),
        make_document(51, ""),
        make_document(52, "言語 123", lang=None),
    ],
    "near_dedup": [
        CLEAN_DOCUMENTS[0],
        make_document(60, CLEAN_DOCUMENTS[3][1]),
        make_document(61, f"{CLEAN_DOCUMENTS[-1][1]} kato"),
    ],
    "decontamination": [
        make_document(
            70,
            f"{generate_text(70, 90)} {BENCHMARK_ITEM.upper()[:120]} {generate_text(71, 20)}",
        )
    ],
    "secret_scan": [
        make_document(80, f"{generate_text(80, 90)} password = made-up-for-tests")
    ],
}


def write_tables(spark, folder, rows):
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        sum(BAD_DOCUMENTS_BY_STAGE.values(), CLEAN_DOCUMENTS),
    )


@pytest.mark.parametrize("name", BAD_DOCUMENTS_BY_STAGE)
def test_stage_drops_bad_documents_and_preserves_clean_ones(spark, folder, name):
    docs_df = spark.createDataFrame(
        CLEAN_DOCUMENTS + BAD_DOCUMENTS_BY_STAGE[name], DOCUMENT_SCHEMA
    )
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "rejected", "contaminated"], lit("clash")
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df.withColumns(extra_columns), folder
    )
    assert tuple(filtered_df.columns) == DOCUMENT_COLUMNS
    assert to_multiset(filtered_df.collect()) == to_multiset(CLEAN_DOCUMENTS)


def test_stages_handle_all_null_rows(spark, folder):
    docs_df = spark.createDataFrame([(None,) * 5] * 2, DOCUMENT_SCHEMA)
    row_counts = [
        stage(spark, docs_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 1, 2, 2, 2]


def test_packs_only_clean_documents(spark, folder):
    first_chunks_df = (
        corpus_pipeline.run(spark, folder).filter("token_start = 0").select("doc_id")
    )
    assert to_multiset(first_chunks_df.collect()) == to_multiset(
        row[:1] for row in CLEAN_DOCUMENTS
    )


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
