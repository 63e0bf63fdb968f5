"""Test tokenization, the key filter, sampling and temporary work tables."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gasday.llm.arrays import mix64, slice_text_batches
from gasday.llm.frames import merge_spans, work_tables
from gasday.llm.key_filter import build_filter, may_contain
from gasday.llm.sampling import sample_by_label
from gasday.llm.words import LOWER_ALPHANUMERIC, SubwordBags, TokenizedTexts
from gasday.sources.paths import SharedPath
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import collect_records, values

TEXTS = st.lists(st.text("aAbé日1 ,\n\x00", max_size=30), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_tokens_match_regex_and_hash_by_content(texts):
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    tokenized = TokenizedTexts.of(pa.array(texts), LOWER_ALPHANUMERIC)
    tokens = tokenized.spellings(np.arange(len(tokenized.starts))).to_pylist()
    assert tokens == sum(expected, []) and tokenized.sizes.tolist() == list(
        map(len, expected)
    )
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_spelling_variants_share_common_character_ngrams():
    bags = SubwordBags.of(pa.array(["Éclair éclair", "", "eclair"]), (3,), 1 << 20)
    upper, lower, unaccented = map(
        set, np.split(bags.grams, np.cumsum(bags.gram_sizes)[:-1])
    )
    assert bags.sizes.tolist() == [2, 0, 1]
    assert upper == lower and len(lower) == 6 and len(lower & unaccented) == 4


def test_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["ab", "", "c" * 50, "d", "e" * 9, "f"]})
    slices = [
        part["text"].to_pylist()
        for part in slice_text_batches([batch, batch.slice(0, 0)], 10)
    ]
    assert sum(slices, []) == batch["text"].to_pylist()
    assert all(len("".join(part[:-1])) <= 10 for part in slices)


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = mix64(np.arange(200_000))
    key_filter = build_filter(spark.createDataFrame(pa.table({"key": keys[:60_000]})))
    assert may_contain(key_filter, keys[:60_000]).all()
    assert may_contain(key_filter, keys[60_000:]).mean() < 0.01


def test_sample_respects_size_limit_and_keeps_all_rare_label_texts(spark):
    texts = [generate_text(seed, 20) for seed in range(300)] + [
        "huge " * 2_000,
        None,
        generate_text(1, 20),
    ]
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "int(id % 100 = 1) AS label"
    )
    docs_df = make_documents_df(spark, texts)
    sample = values(sample_by_label(docs_df, labels_df, 5_000), "label", "text")
    sizes = Counter()
    for label, text in sample:
        sizes[label] += len(text)
    assert 4_500 < sizes[0] <= 5_000
    assert {text for label, text in sample if label} == {
        texts[1],
        texts[101],
        texts[201],
    }
    assert (
        values(
            sample_by_label(docs_df.repartition(7), labels_df, 5_000), "label", "text"
        )
        == sample
    )


def test_merges_adjacent_and_nested_spans(spark):
    spans = [(1, 0, 9), (1, 2, 3), (1, 5, 6), (1, 9, 12), (1, 13, 14), (1, 13, 14)]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "id int, start long, end long"), ["id"]
    )
    expected_spans = [{"start": 0, "end": 12}, {"start": 13, "end": 14}]
    assert collect_records(merged_df) == [
        {"id": 1, "spans": expected_spans, "covered": 13}
    ]


def test_work_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), work_tables(spark) as materialize:
        (path,) = materialize(
            spark.range(1, numPartitions=1).select(lit(1).alias("n"))
        ).inputFiles()
        assert SharedPath(spark, path).exists()
        raise ZeroDivisionError
    assert not SharedPath(spark, path).exists()
