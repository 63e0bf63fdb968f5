"""Test benchmark contamination detection against a brute-force search."""

import re

import pytest

from gasday.llm import queries
from gasday.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, values

BENCHMARK_TEXT = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT.upper().replace(" ", ", ")),
    (3, "Tata"),
    (4, "né, 42"),
    (5, "so so so so so"),
    (6, None),
    (7, "?!"),
    (None, "nobody owns these words"),
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_contamination(doc_id, text, window_size):
    words = split(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split(item)
        for window in (
            item[i : i + window_size]
            for i in range(max(len(item) - window_size + 1, 1))
        ):
            for i in range(len(words)):
                if window and words[i : i + len(window)] == window:
                    hit_positions.update(range(i, i + len(window)))
                    matched_item_ids.add(item_id)
    return doc_id, len(words), sorted(hit_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize(("window", "shingle"), [(10, 3), (4, 4)])
def test_finds_all_matching_windows(spark, window, shingle):
    words = BENCHMARK_TEXT.split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 3_000)} {BENCHMARK_TEXT} {generate_text(3, 20)}",
        " ".join(words[3:13]),
        " ".join(words[:9]),
        " ".join(words[9:18]),
        " ".join(words[:12] + ["other"] + words[13:]),
        " ".join(reversed(words)),
        "NÉ 42, né-42 " + "so " * 7,
        "Nobody owns these words.",
    ]
    rows = [*enumerate(texts), (9, texts[9]), (9, "another text with the same id")]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        window,
        shingle,
    )
    actual = []
    for row in collect_records(result_df):
        hit_positions = [
            i for span in row["spans"] for i in range(span["start"], span["end"])
        ]
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
        actual.append((row["doc_id"], row["n_words"], hit_positions, row["item_ids"]))
    assert sorted(actual) == sorted(
        expected_contamination(*row, window) for row in rows
    )


def test_empty_inputs(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    result_df = find_contamination(
        make_documents_df(spark, [BENCHMARK_TEXT]), make_benchmark_df(spark, [])
    )
    assert values(result_df, "n_words", "n_hit", "item_ids") == [(30, 0, [])]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries.BENCHMARK_OVERLAP_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_records(queries.benchmark_overlap(spark, sample_dir)), expected
    )
