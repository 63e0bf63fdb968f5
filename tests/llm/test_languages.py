"""Test mixed-language identification on held-out texts in three synthetic languages."""

import pytest
from pyspark.sql.functions import avg, expr

from gasday.llm import queries
from gasday.llm.languages import fit_languages, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import values

SYLLABLES = {
    "aa": "ta ne ri so lu ka",
    "bb": "sch ung keit ver ge ta",
    "cc": "ño ción é ue ll ne",
}


def generate_language_text(language, n_words, seed=1_000):
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES] * 5 + ["aa"] * 40
    rows = [
        (n, generate_language_text(lang, 200, n), lang)
        for n, lang in enumerate(languages)
    ]
    return fit_languages(
        make_documents_df(
            spark, [*rows, (90, None, "dd"), (91, "12", "ee"), (92, "ta")]
        )
    )


def test_identifies_languages_and_their_proportions(spark, model):
    mixtures = [
        {"bb": 300},
        {"cc": 50_000},
        {"aa": 210, "cc": 90},
        {"cc": 280, "bb": 20},
        {"bb": 150, "cc": 100, "aa": 50},
    ]
    texts = [
        " ".join(generate_language_text(*part) for part in mixture.items())
        for mixture in mixtures
    ]
    actual = collect_by_id(identify_languages(make_documents_df(spark, texts), model))
    assert model.languages == ["aa", "bb", "cc"]
    for doc_id, mixture in enumerate(mixtures):
        shares = {
            entry["lang"]: entry["share"] for entry in actual[doc_id]["languages"]
        }
        expected = {
            lang: n_words / sum(mixture.values()) for lang, n_words in mixture.items()
        }
        assert list(shares) == list(mixture) and shares == pytest.approx(
            expected, abs=0.04
        )
        assert actual[doc_id]["lang_pred"] == next(iter(mixture))
        assert actual[doc_id]["score"] == pytest.approx(max(shares.values()))


def test_penalty_prevents_single_foreign_word_from_adding_language(spark, model):
    docs_df = make_documents_df(
        spark, [generate_language_text("aa", 300) + " schungkeit"]
    )
    language_counts = [
        len(identify_languages(docs_df, model, penalty).first()["languages"])
        for penalty in (3, 0.1)
    ]
    assert language_counts == [1, 2]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "12 € 🙂"]), (0, None)]
    predictions_df = identify_languages(make_documents_df(spark, rows), model)
    actual = values(predictions_df, "doc_id", "lang_pred", "score")
    assert [row for row in actual if row[1] == "und"] == [
        (n, "und", 0) for n in (0, 0, 1, 2, 3, 8)
    ]
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, _, score in actual)


def test_empty_inputs(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
    predictions_df = identify_languages(
        make_documents_df(spark, ["ta ne"]), fit_languages(make_documents_df(spark, []))
    )
    assert values(predictions_df, "lang_pred", "score", "languages") == [("und", 0, [])]


def test_ties_are_broken_alphabetically(spark):
    duplicates_df = make_documents_df(spark, [(0, "ta ne", "yy"), (1, "ta ne", "xx")])
    predictions_df = identify_languages(duplicates_df, fit_languages(duplicates_df))
    assert values(predictions_df, "lang_pred", "score") == [("xx", 0.5)] * 2


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    predictions_df = predictions_df.join(
        queries.read_documents(spark, sample_dir), "doc_id"
    )
    assert predictions_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.99
