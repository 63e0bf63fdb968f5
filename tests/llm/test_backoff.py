"""Test Stupid Backoff scoring against a recursive reference implementation."""

import math
import re
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from gasday.llm import backoff, queries
from gasday.llm.backoff import score_by_backoff
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_records, values

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 80) for seed in range(20)),
    "So so, so SO.",
    generate_text(50, 20_000),
]
ROWS = [*enumerate(TEXTS), (10, TEXTS[10])]


def tokens(text):
    return (
        "<s>",
        *re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()),
        "</s>",
    )


def count(texts, order):
    counts = Counter()
    for words in map(tokens, texts):
        counts[()] += len(words) - 1
        for n in range(1, order + 1):
            counts.update(words[i : i + n] for i in range(len(words) - n + 1))
    return counts


def expected_row(doc_id, text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1), 0
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]], len(ngram)
        lower_order_score, matched_order = score(ngram[1:])
        return 0.4 * lower_order_score, matched_order

    words = tokens(text)
    scores = [
        score(words[max(end - order, 0) : end]) for end in range(2, len(words) + 1)
    ]
    log10_score = sum(math.log10(value) for value, _ in scores)
    return {
        "doc_id": doc_id,
        "n_tokens": len(scores),
        "log10_score": log10_score,
        "matches": [
            sum(matched_order == n for _, matched_order in scores)
            for n in range(order + 1)
        ],
        "perplexity": 10 ** (-log10_score / len(scores)),
    }


@pytest.mark.parametrize(("order", "shard_tokens"), [(3, 300), (1, 1_000_000)])
def test_leave_one_out_scores_match_reference(spark, order, shard_tokens):
    counts = count([text for _, text in ROWS], order)
    expected = [
        expected_row(n, text, counts - count([text], order), order) for n, text in ROWS
    ]
    result_df = score_by_backoff(
        make_documents_df(spark, ROWS), order=order, shard_tokens=shard_tokens
    )
    assert_same_rows(collect_records(result_df), expected)


@pytest.mark.parametrize("training", [[generate_text(99, 3_000), None, TEXTS[9]], []])
def test_scores_documents_against_training_corpus(spark, training):
    expected = [expected_row(n, text, count(training, 4), 4) for n, text in ROWS]
    training_df = make_documents_df(spark, training).dropna(subset="doc_id")
    assert_same_rows(
        collect_records(
            score_by_backoff(make_documents_df(spark, ROWS), training_df, 4)
        ),
        expected,
    )


def test_large_partition_is_scored_in_bounded_row_groups(spark, monkeypatch):
    sum_scores, row_groups = backoff._sum_scores, []

    def sum_scores_spy(blocks_df, *args):
        for metadata in (
            pq.read_metadata(urlparse(path).path) for path in blocks_df.inputFiles()
        ):
            row_groups.extend(map(metadata.row_group, range(metadata.num_row_groups)))
        return sum_scores(blocks_df, *args)

    monkeypatch.setattr(backoff, "_sum_scores", sum_scores_spy)
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 1 << 20)
    text_expr = "concat_ws(' ', cast(sequence(id * 1000, id * 1000 + 999) AS array<string>)) AS text"
    result_df = score_by_backoff(
        spark.range(0, 1_500, 1, 1).selectExpr("id AS doc_id", text_expr)
    )
    assert values(result_df, "matches") == [[1_000, 1, 0, 0]] * 1_500
    assert max(group.total_byte_size for group in row_groups) < 6 << 20
    assert (
        result_df.rdd.getNumPartitions()
        == sum(group.num_rows for group in row_groups)
        > 9
    )


def test_empty_input(spark):
    assert score_by_backoff(make_documents_df(spark, [])).isEmpty()


def test_query_match_counts_sum_to_token_count(spark, small_dir):
    rows = values(queries.read_documents(spark, small_dir), "doc_id", "text")
    result_df = queries.backoff_scores(spark, small_dir)
    result_df = result_df.selectExpr(
        "doc_id", "n_unseen + n_unigram + n_bigram + n_trigram AS matched"
    )
    assert values(result_df, "doc_id", "matched") == [
        (n, len(tokens(text)) - 1) for n, text in rows
    ]
