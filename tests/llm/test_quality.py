"""Test Kneser-Ney against a recursive reference, and the quality classifier on synthetic text."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from gasday.llm import kneser_ney, queries
from gasday.llm.frames import read_corpus_table
from gasday.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    fit_kneser_ney,
    compute_perplexities,
)
from gasday.llm.ngram_blocks import stable_argsort
from gasday.llm.quality import classify_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import values

EXTENDED_SYLLABLES = "ta ne ri so lu ka mi do fe gu pa vo ze hi"


def tokens(text):
    return ("<s>", *(text or "").encode().split(), "</s>")


class ReferenceNgramModel:
    def __init__(self, texts, order):
        raw_counts = Counter()
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        for words in map(tokens, texts):
            for n in range(1, order + 1):
                raw_counts.update(
                    words[i : i + n] for i in range(n == 1, len(words) - n + 1)
                )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        adjusted_counts = {
            ngram: continuation_counts[ngram] or count
            for ngram, count in raw_counts.items()
        }
        for ngram, count in adjusted_counts.items():
            self.after[ngram[:-1]][ngram[-1]] = count
        for n in range(1, order + 1):
            count_freqs = Counter(
                count for ngram, count in adjusted_counts.items() if len(ngram) == n
            )
            discounts = [0]
            if count_freqs[1] and count_freqs[2] and count_freqs[3] and count_freqs[4]:
                ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                discounts = [
                    k - (k + 1) * ratio * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[n] = (
                0,
                *(discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS),
            )

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.after[()]) + 1)
        )
        if not (counts := self.after.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context) + 1]
        word_count = counts.get(word, 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            word_count - discounts[min(word_count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def log_probability(self, text):
        words = tokens(text)
        contexts = (words[max(i - self.order + 1, 0) : i] for i in range(1, len(words)))
        return sum(map(math.log, map(self.probability, contexts, words[1:])))


@pytest.mark.parametrize(("order", "size"), [(3, 40), (4, 2), (1, 40), (2, 0)])
def test_interpolated_probabilities_match_reference(spark, order, size):
    trusted_texts = [
        generate_text(seed % 37, 150, EXTENDED_SYLLABLES) for seed in range(size)
    ] + [""] * bool(size)
    reference = ReferenceNgramModel(trusted_texts, order)
    for context in [(), ("<s>",), (b"ta",), (b"ta", b"ne"), (b"never", b"ta")]:
        words = [*reference.after[()], "unknown"]
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)

    model = fit_kneser_ney(
        make_documents_df(spark, [*trusted_texts, None]).dropna(subset="doc_id"), order
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 150, EXTENDED_SYLLABLES),
        generate_text(99, 3_000, EXTENDED_SYLLABLES),
        "ta Ta ta, unseen ta ne",
    ]
    actual = values(
        compute_perplexities(make_documents_df(spark, texts), model),
        "doc_id",
        "log_probability",
    )
    assert dict(actual) == pytest.approx(
        dict(enumerate(map(reference.log_probability, texts)))
    )


@pytest.mark.parametrize("order", [1, 3])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "SHARD_TOKENS", 700)
    monkeypatch.setattr(kneser_ney, "LOOKUP_TOKENS", 1_400)
    monkeypatch.setattr(kneser_ney, "PASS_BYTES", 30_000)
    trusted_texts = [
        generate_text(seed, 150, EXTENDED_SYLLABLES) for seed in range(12)
    ] + ["", "lone", "ta ta ta ta ne"]
    texts = [
        *trusted_texts,
        trusted_texts[0],
        generate_text(99, 6_000, EXTENDED_SYLLABLES),
        "unseen ta ne",
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        reference = ReferenceNgramModel(
            [other for other in trusted_texts if other != text], order
        )
        reference.discounts = ReferenceNgramModel(trusted_texts, order).discounts
        words = text.split()
        masked_words = [
            "?" if words[max(n - 2, 0) : n] == [w, w] else w
            for n, w in enumerate(words)
        ]
        expected[doc_id] = reference.log_probability(" ".join(masked_words))

    model = fit_kneser_ney(
        make_documents_df(spark, trusted_texts).dropna(subset="doc_id"), order
    )
    result_df = compute_perplexities(
        make_documents_df(spark, texts), model, max_run=2, leave_out=True
    )
    assert dict(values(result_df, "doc_id", "log_probability")) == pytest.approx(
        expected
    )


def test_all_trusted_texts_contribute_to_model_and_threshold(spark):
    # Each synthetic word appears in exactly one trusted text.
    trusted_texts = [f"a{n} b{n} c{n} d{n}" for n in range(30)]
    probe_texts = [f"a{n} b{n} c{n}" for n in range(31)]
    trusted_ids_df = spark.range(30).toDF("doc_id")
    actual = collect_by_id(
        classify_quality(
            make_documents_df(spark, trusted_texts + probe_texts), trusted_ids_df
        )
    )
    *in_vocab_ppls, oov_ppl = (actual[30 + n]["perplexity"] for n in range(31))
    assert (
        in_vocab_ppls == pytest.approx([in_vocab_ppls[0]] * 30)
        and 100 * in_vocab_ppls[0] < oov_ppl
    )
    for n in range(30):
        assert actual[n]["threshold"] == pytest.approx(
            3 * actual[n]["perplexity"], rel=0.01
        )


def test_stable_argsort_orders_keys_differing_only_in_low_bits():
    keys = np.array([3, -(2**63), 2, 2**63 - 1, 3, -1, -2, 0])
    assert stable_argsort(keys).tolist() == [1, 6, 5, 7, 2, 0, 4, 3]


def test_out_of_vocabulary_perplexity_equals_vocabulary_size(spark):
    model = fit_kneser_ney(make_documents_df(spark, []), 1, vocabulary=500)
    actual = values(
        compute_perplexities(make_documents_df(spark, ["never seen"]), model),
        "perplexity",
    )
    assert actual == [pytest.approx(500)]


def test_rejects_low_quality_documents_with_per_language_thresholds(spark):
    small_vocab_docs = [
        (n, generate_text(n, 100, "ta ne ri"), "aa") for n in range(100)
    ]
    large_vocab_docs = [(n, generate_text(n, 100), "bb") for n in range(100, 200)]
    unlabelled_docs = [
        (200, generate_text(200, 20_000), "bb"),
        (201, generate_text(201, 100), None),
    ] * 2
    low_quality_docs = [
        (300, generate_text(1, 100).upper().replace(" ", "!! "), "bb"),
        (301, "ta " * 100, "aa"),
        (302, generate_text(202, 100), "aa"),
        (303, None, "aa"),
        (304, " ", "cc"),
    ]
    trusted_ids_df = spark.createDataFrame(
        [(n,) for n in [*range(180), 0, None, 303]], "doc_id long"
    )
    actual = collect_by_id(
        classify_quality(
            make_documents_df(
                spark,
                small_vocab_docs
                + large_vocab_docs
                + unlabelled_docs
                + low_quality_docs,
            ),
            trusted_ids_df,
        )
    )
    assert sorted(n for n, row in actual.items() if not row["keep"]) == [
        row[0] for row in low_quality_docs
    ]
    assert len(actual) == 207 and actual[303]["perplexity"] is None
    assert actual[0]["threshold"] < actual[201]["threshold"] <= actual[100]["threshold"]
    assert actual[201]["threshold"] == actual[304]["threshold"]
    tier_counts = Counter(row["tier"] for row in actual.values() if row["lang"] == "bb")
    assert tier_counts == pytest.approx({"head": 34, "middle": 34, "tail": 34}, abs=2)
    assert (actual[300]["tier"], actual[303]["tier"]) == ("tail", None)


def test_rejects_only_empty_documents_without_trusted_texts(spark):
    empty_df = make_documents_df(spark, [])
    assert classify_quality(empty_df, empty_df).isEmpty()
    result_df = classify_quality(make_documents_df(spark, ["$$$", ""]), empty_df)
    assert values(result_df, "doc_id", "threshold", "keep") == [
        (0, None, True),
        (1, None, False),
    ]


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_dir):
    predictions_df = queries.quality_classifications(spark, sample_dir)
    predictions_df = predictions_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        predictions_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05
