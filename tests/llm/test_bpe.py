"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
import os
from functools import cache
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gasday.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import values

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aeinst .,'!1\n\t\x1c\x85\xa0 ̸́İΣßक़🙂=",
    *["'ll", "'S", "the", "aaaa", "....", "  "],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@cache
def tokenizers(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    vocabulary = bpe.Vocabulary.load(path)
    return vocabulary, bpe.TextEncoder(vocabulary), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=0x24F, categories=["L", "Zs"]))
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
)
@settings(deadline=None, max_examples=1_500)
def test_token_ids_match_reference_tokenizer(name, text):
    _, encoder, reference = tokenizers(name)
    ids = np.frombuffer(encoder.packed(text), np.int32).tolist()
    assert ids == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_document_round_trip_matches_reference_tokenizer(spark, name):
    vocabulary, _, reference = tokenizers(name)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2, 20_000).replace(" ", ""),
        "".join(EDGE_CASE_FRAGMENTS),
    ]
    rows = [*enumerate(texts), (5, texts[5])]
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, reference.decode(ids, skip_special_tokens=False)))
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert values(decoded_df, "doc_id", "ids", "text") == sorted(expected)
    if reference.decoder:
        assert [row[2] for row in expected] == [text or "" for _, text in rows]


def test_null_and_unknown_ids_are_skipped(spark):
    rows = [(1, None), (2, []), (3, [0, None, -7, 99_999, 1]), (None, [0])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_df = bpe.decode(encoded_df, tokenizers(TOKENIZER_FILES[0])[0])
    assert values(decoded_df, "doc_id", "text") == [(1, ""), (2, ""), (3, '! "')]


def test_decodes_long_rows_across_batch_boundaries(spark):
    sizes = [bpe.DECODE_BATCH_TOKENS + 1, 0, 3, bpe.DECODE_BATCH_TOKENS - 1, 2]
    sizes_df = spark.createDataFrame(
        [*enumerate(sizes)], "doc_id int, size int"
    ).coalesce(1)
    encoded_df = sizes_df.selectExpr("doc_id", "array_repeat(0, size) AS ids")
    decoded_df = bpe.decode(encoded_df, tokenizers(TOKENIZER_FILES[1])[0])
    assert values(decoded_df, "doc_id", "text") == [
        (n, "!" * size) for n, size in enumerate(sizes)
    ]


def test_empty_input(spark):
    vocabulary = tokenizers(TOKENIZER_FILES[0])[0]
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer(tmp_path):
    config = json.loads(tokenizers(TOKENIZER_FILES[0])[0].pipeline) | {
        "pre_tokenizer": None
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(str(tmp_path / "other.json"))


def test_query_digests_match_reference_tokenizer(spark, small_dir):
    reference = tokenizers(TOKENIZER_FILES[0])[2]
    expected = []
    for doc_id, text in values(
        queries.read_documents(spark, small_dir), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    result_df = queries.token_digests(spark, small_dir)
    assert values(result_df, *result_df.columns) == expected
