"""Test suffix sorting against `sorted`, and passage deduplication against brute-force counts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gasday.llm import queries
from gasday.llm.repeats import remove_duplicate_spans, deduplicate_passages
from gasday.llm.suffix_sort import SuffixSorter, difference_cover
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import collect_records, values


def expected_repeat_removal(rows, window_size):
    """Yield (doc ID, total bytes, removed bytes, removed span count, remaining text) per row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for _, text in rows
        for i in range(len(text) - window_size + 1)
    )
    for doc_id, text in rows:
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            duplicate_mask[i : i + window_size] |= (
                window_counts[text[i : i + window_size]] > 1
            )
        remaining = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), duplicate_mask.sum(), sum(
            flag for flag, _ in groupby(duplicate_mask.tolist())
        ), remaining


@pytest.mark.parametrize("period", [1, 2, 3, 7, 16, 80, 127, 128])
def test_difference_cover_is_complete_and_sparse(period):
    cover = np.flatnonzero(difference_cover(period))
    assert set(((cover - cover[:, None]) % period).ravel()) == set(range(period))
    assert len(cover) <= (2 * period) ** 0.5 + 2


@given(
    st.lists(
        st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 20, b"a" * 45]), min_size=1
    ),
    st.integers(1, 70),
)
@settings(deadline=None, max_examples=300)
def test_sorted_buckets_form_depth_limited_suffix_array(parts, depth):
    data = b"".join(parts).ljust(depth, b"b")
    suffixes = np.arange(len(data) - depth + 1)
    buckets = SuffixSorter(data, depth).sorted_buckets(suffixes, bucket_size=10)
    suffix_array, differs_from_previous = map(np.concatenate, zip(*buckets))
    windows = [data[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(suffixes) and windows == sorted(windows)
    assert differs_from_previous.tolist() == [
        a != b for a, b in zip([None, *windows], windows)
    ]


@pytest.mark.parametrize(("size", "crowded"), [(400, 2_000), (400, 2), (37, 1), (3, 5)])
def test_duplicate_span_removal_matches_brute_force(spark, size, crowded):
    rng = random.Random(size)
    passage = generate_text(1, 130)
    at_threshold = rng.randbytes(200).hex()
    below_threshold = rng.randbytes(200).hex()[1:]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 90)} {passage} {generate_text(-seed - 99, 90)}"
            for seed in range(2, 12)
        ),
        *(
            f"<{at_threshold}>",
            f"({at_threshold})",
            f"<{below_threshold}>",
            f"({below_threshold})",
        ),
        *(at_threshold[:250], at_threshold[250:]),
        f"{generate_text(20, 100)}#{generate_text(20, 100)}",
        "é" * 201,
        f"{generate_text(23, 90)}{'ab ' * 12_000}{generate_text(24, 90)}",
        f"<{'ab ' * 134}>",
        generate_text(21, 20_000) + generate_text(22, 200),
        generate_text(22, 200),
    ]
    rows = [
        *enumerate(texts),
        (99, generate_text(30, 100)),
        (99, generate_text(30, 100)),
        (99, generate_text(31, 100)),
    ]
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            row["n_removed"],
            len(row["spans"]),
            row["kept"],
        )
        for row in collect_records(
            remove_duplicate_spans(make_documents_df(spark, rows), size, crowded)
        )
    ]
    assert sorted(actual) == sorted(expected_repeat_removal(rows, size))


def test_long_periodic_text_yields_single_span(spark):
    (actual,) = collect_records(
        remove_duplicate_spans(make_documents_df(spark, [f"<{'a' * 2_000_000}>"]))
    )
    assert (actual["spans"], actual["kept"]) == (
        [{"start": 1, "end": 2_000_001}],
        b"<>",
    )


def test_deduplication_preserves_schema_and_character_boundaries(spark):
    passage = generate_text(1, 100)
    texts = [f"aé{passage}ñb", f"cǩ{passage}öd", f"\t{passage}\n", None, "", "ok"]
    documents_df = make_documents_df(spark, texts)
    deduplicated_df = deduplicate_passages(documents_df)
    expected = [(0, "ab"), (1, "cd"), (3, None), (4, ""), (5, "ok")]
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert values(deduplicated_df, "doc_id", "text", "spans") == [
        (*row, "x") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).isEmpty()


def test_repeated_passages_query_matches_reference(spark, small_dir):
    rows = values(queries.read_documents(spark, small_dir), "doc_id", "text")
    expected = [
        (*row[:-1], sha256(row[-1]).hexdigest())
        for row in expected_repeat_removal(rows, 400)
    ]
    result_df = queries.repeated_passages(spark, small_dir)
    assert values(result_df, *result_df.columns) == expected and any(
        row[2] for row in expected
    )


def test_drops_partial_multibyte_characters_without_arrow_udfs(spark):
    # These synthetic texts contain characters that share leading or trailing UTF-8 bytes.
    rng = random.Random(3)
    texts = ["".join(rng.choices("abéèĩ日旧楥🙂🙃😂𠙂", k=12)) for _ in range(40)]
    documents_df = make_documents_df(spark, texts)
    expected = []
    for doc_id, row in sorted(
        collect_by_id(remove_duplicate_spans(documents_df, 9)).items()
    ):
        data = texts[doc_id].encode()
        boundaries = [
            0,
            *(span[field] for span in row["spans"] for field in ("start", "end")),
            len(data),
        ]
        parts = [
            data[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        ]
        assert row["kept"] == b"".join(parts)
        expected.append(
            (doc_id, "".join(part.decode(errors="ignore") for part in parts))
        )
    deduplicated_df = deduplicate_passages(documents_df, 9)
    assert values(deduplicated_df, "doc_id", "text") == [
        row for row in expected if row[1]
    ]
    assert any(0 < len(text) < 12 for _, text in expected)
    assert (
        "Arrow" not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
