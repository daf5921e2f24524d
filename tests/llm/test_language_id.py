"""Tests for compression-based language identification."""

import pytest

from marketloom.llm.language_id import fit_dictionaries, identify_languages
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

LABELLED_ROWS = [
    (lang, generate_text(n, 150, lang)) for lang in SYLLABLES for n in range(20)
]


def fit_from_rows(spark, rows, **limits):
    return fit_dictionaries(
        spark.createDataFrame(rows, "lang string, text string"), **limits
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_from_rows(spark, LABELLED_ROWS)


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, dictionaries):
    cases = [
        (lang, generate_text(f"new {n}", n, lang))
        for lang in SYLLABLES
        for n in (12, 200, 200_000)
    ]
    cases += [
        (lang, generate_text("loud", 30, lang).upper().replace(" ", "!! 7 "))
        for lang in SYLLABLES
    ]
    docs_df = make_documents_df(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    predictions = sorted(identify_languages(docs_df, dictionaries).collect())
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(0.9 < row.score <= 1 and not row.rejected for row in predictions)


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    docs_df = make_documents_df(
        spark, [(1, None), (1, None), (None, ""), (3, "12 + 7 = 19 😀 €")]
    )
    expected = [(doc_id, "und", 0.0, 0.0, True) for doc_id in (1, 1, None, 3)]
    assert to_multiset(
        identify_languages(docs_df, dictionaries).collect()
    ) == to_multiset(expected)


def test_unknown_language_has_tied_scores_and_is_rejected(spark, dictionaries):
    (row,) = identify_languages(
        make_documents_df(spark, [(1, "言語")]), dictionaries
    ).collect()
    assert row == (1, "east", pytest.approx(1 / 3), 0.0, True)


def test_scores_all_edge_cases_and_keeps_passthrough_columns(spark, dictionaries):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    result_df = identify_languages(
        docs_df, dictionaries, carry=["doc_id", "text", "score"]
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang_pred",
        "score",
        "margin",
        "rejected",
    ]
    assert to_multiset(
        row[:2] for row in result_df.filter("score BETWEEN 0 AND 1").collect()
    ) == to_multiset(make_edge_case_rows())


def test_training_sample_is_bounded_and_ignores_order_duplicates_and_invalid_rows(
    spark,
):
    limits = {"rows_per_language": 5, "chars_per_row": 100}
    noisy_rows = [
        *LABELLED_ROWS[::-1],
        *LABELLED_ROWS[:1] * 50,
        (None, "text"),
        ("west", None),
        ("west", "42"),
    ]
    fitted = fit_from_rows(spark, noisy_rows, **limits)
    assert fitted == fit_from_rows(spark, LABELLED_ROWS, **limits)
    assert all(
        300 < len(content.decode().strip(" \0")) <= 505 for content in fitted.values()
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_from_rows(spark, LABELLED_ROWS, max_languages=2)


def test_empty_inputs_and_single_language(spark, dictionaries):
    docs_df = make_documents_df(spark, [(1, "kato")])
    assert (
        identify_languages(make_documents_df(spark, []), dictionaries).collect() == []
    )
    assert (
        identify_languages(docs_df, fit_from_rows(spark, [])).first().lang_pred == "und"
    )
    assert identify_languages(docs_df, fit_from_rows(spark, [("x", "a")])).first() == (
        1,
        "x",
        1.0,
        1.0,
        False,
    )


def test_repeated_words_do_not_change_prediction(spark):
    labelled_rows = [
        ("the weather today brings another thunderstorm", "en"),
        ("das wetter bringt heute wieder gewitter", "de"),
    ]
    dictionaries = fit_dictionaries(
        spark.createDataFrame(labelled_rows, "text string, lang string")
    )
    rows = [(n, "another " * n + "thunderstorm " * n + "today " * n) for n in (1, 50)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    baseline, repeated = (
        identify_languages(docs_df, dictionaries).drop("doc_id").collect()
    )
    assert baseline == repeated
    assert (repeated.lang_pred, repeated.rejected) == ("en", False)
