"""Test the toxicity classifier on held-out texts. The insults are synthetic."""

import random

import pytest
from pyspark.sql.functions import avg

from gasday.llm import queries
from gasday.llm.frames import read_corpus_table
from gasday.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import values

INSULTS = ["blorfwig", "grunchpuddle", "zibberjaw"]


def generate_toxic_text(seed, insults, num_words=60):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for i in range(0, num_words, 30):
        words[i] = rng.choice(insults)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n, INSULTS) if n < 30 else generate_text(n, 60)
        for n in range(200)
    ] + EDGE_CASE_TEXTS
    valid_labels = [(n, int(n < 30)) for n in range(len(texts))]
    edge_case_labels = [(0, 1), (None, 1), (50, None), (51, 7), (999, 1)]
    return fit_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, valid_labels + edge_case_labels),
    )


def score_texts(spark, model, texts):
    scored_rows = values(
        score_toxicity(make_documents_df(spark, texts), model), "doc_id", "score"
    )
    return [score for _, score in scored_rows]


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    misspellings = ["BLORFWIGG", "grunchpudle", "ziberjaw", "unblorfwiggy"]
    assert (
        min(
            score_texts(
                spark,
                model,
                [generate_toxic_text(300, [word]) for word in misspellings],
            )
        )
        > 0.5
    )
    assert (
        max(
            score_texts(
                spark, model, [generate_text(seed, 60) for seed in range(300, 350)]
            )
        )
        < 0.5
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = generate_text(1, 200_000)
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, clean_text + " zibberjaw" * 8_000]
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_and_duplicate_rows_get_low_scores(spark, model):
    scores = score_texts(spark, model, [*enumerate(EDGE_CASE_TEXTS), (0, None)])
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= score < 0.5 for score in scores
    )
    assert len(set(scores[:5])) == 1
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [(0, 1)]], ids=["no labels", "one label"])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, rows):
    texts = [generate_toxic_text(0, INSULTS, 3_000)]
    assert (
        score_texts(
            spark,
            fit_toxicity(make_documents_df(spark, texts), make_labels_df(spark, rows)),
            texts,
        )[0]
        < 0.5
    )


def test_toxicity_scores_query_is_accurate_on_held_out_labels(spark, large_dir):
    held_out_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    held_out_df = held_out_df.join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
