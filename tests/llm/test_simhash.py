"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from gasday.llm import golay, queries
from gasday.llm.simhash import compute_fingerprints, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    make_documents_df,
    generate_text,
)
from tests.support import values


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_groups(rows, max_distance):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    components = reference_components(fingerprints, edges)
    return sorted(
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id, _ in rows
    )


def test_decoding_returns_codewords_of_all_single_bit_flips():
    words = np.random.default_rng(0).integers(1 << 23, size=300)
    flip_masks = np.array([0, *(1 << bit for bit in range(23))])
    for word, indices in zip(words, golay.find_nearby_codewords(words)):
        assert set(indices) == set(golay.find_nearby_codewords(word ^ flip_masks)[:, 0])
        assert len(set(indices)) in (1, 6)


def test_fingerprints_within_hamming_distance_two_share_a_key():
    bits = [1 << bit for bit in range(64)]
    flip_masks = np.array([0, *bits, *map(sum, combinations(bits, 2))], np.uint64).view(
        np.int64
    )
    for original in [
        0,
        -1,
        *np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 40),
    ]:
        row_indices, keys = golay.generate_fuzzy_keys(original ^ flip_masks)
        assert set(row_indices[np.isin(keys, keys[row_indices == 0])]) == set(
            range(len(flip_masks))
        )
        assert np.bincount(row_indices).max() <= 33


def test_key_collisions_are_rare_for_unrelated_fingerprints():
    _, keys = golay.generate_fuzzy_keys(
        np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 50_000)
    )
    assert len(keys) - len(np.unique(keys)) < 5


@pytest.mark.parametrize(
    ("distance", "crowded"), [(2, 8), (2, 1), (2, 1_000), (1, 1), (0, 8)]
)
def test_near_duplicate_groups_match_brute_force(spark, distance, crowded):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "One TWO", "one\x0btwo"]
    for seed in range(3):
        words = generate_text(seed, 400).split()
        for _ in range(30):
            words[rng.randrange(400)] = str(rng.random())
            texts.append(" ".join(words))
    rows = [*enumerate(rng.sample(texts, len(texts))), (-5, texts[-1]), (-5, texts[-1])]
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), 3, distance, crowded
    )
    actual = values(groups_df, "doc_id", "fingerprint", "component_id")
    expected = expected_groups(rows, distance)
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ] == expected
    assert distance == 0 or len({row[1] for row in expected}) > len(
        {row[2] for row in expected}
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    documents_df = make_documents_df(spark, ["één twee"])
    expected_hash = (
        documents_df.filter("doc_id = 0").select(xxhash64("text")).first()[0]
    )
    assert values(compute_fingerprints(documents_df), "fingerprint") == [expected_hash]


def test_accepts_empty_input_and_rejects_unsupported_distance(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="from 0 to 2"):
        group_near_duplicates(make_documents_df(spark, []), max_distance=3)


def test_near_duplicate_groups_query_matches_reference(spark, small_dir):
    rows = values(queries.read_documents(spark, small_dir), "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected_groups(rows, 2)
    ]
    result_df = queries.near_duplicate_groups(spark, small_dir)
    assert values(result_df, "doc_id", "fingerprint", "component_id") == expected
