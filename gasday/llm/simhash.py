"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    struct,
)
from xxhash import xxh64_intdigest

from gasday.llm.arrays import (
    Batches,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slice_text_batches,
)
from gasday.llm.frames import StagingStore, select_texts, work_tables
from gasday.llm.golay import MAX_DISTANCE, generate_fuzzy_keys
from gasday.llm.words import LOWER_NON_SPACE, TokenizedTexts
from gasday.operators.components import find_connected_components
from gasday.operators.skew import broadcast_if_small
from gasday.session import materialize

SEED = 42
MAX_BUCKET_SIZE = 8


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Assign a `fingerprint` and a `component_id` to each (`doc_id`, `text`) row.

    Fingerprints match if their Hamming distance is at most `max_distance` (0, 1 or 2), with no
    false negatives. Each connected component is identified by its smallest `doc_id`. Buckets
    larger than `max_bucket_size` skip the self-join, which affects the plan but not the result.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate
    rows are preserved. Different texts that share an id are each grouped by their own fingerprint.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys find distances from 0 to {MAX_DISTANCE} bits")
    with work_tables(documents.sparkSession) as stage:
        fingerprints = stage(compute_fingerprints(documents, shingle_words))
        nodes = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        edges = _build_edges(nodes, max_distance, max_bucket_size, stage)
        components = nodes.join(
            find_connected_components(edges), "node", "left"
        ).select("fingerprint", coalesce("lower", "node").alias("component_id"))
        # Staging both sides lets Spark split partitions skewed by a heavily duplicated fingerprint.
        grouped = fingerprints.join(stage(components), "fingerprint")
        return materialize(grouped.select("doc_id", "fingerprint", "component_id"))


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's 64-bit SimHash `fingerprint` from the XXH64 hashes of its shingles.

    A bit is set if more than half of the hashes have it, counting repeated shingles. Text is split
    on ASCII whitespace with A-Z lowercased, and a shingle's words are joined by a single space.
    A text with fewer than `shingle_words` words forms one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingles = _hash_shingles(
                TokenizedTexts.of(batch["text"], LOWER_NON_SPACE), shingle_words
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": _majority_vote(*shingles)}
            )

    return select_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _hash_shingles(
    tokenized: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text."""
    counts = np.maximum(tokenized.sizes - shingle_words + 1, tokenized.sizes > 0)
    starts = concat_ranges(sizes_to_offsets(tokenized.sizes)[:-1], counts)
    ends = starts + np.repeat(np.minimum(tokenized.sizes, shingle_words), counts)
    data, offsets = tokenized.spaced()
    byte_ranges = zip(memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
    hashes = (xxh64_intdigest(data[start:end], SEED) for start, end in byte_ranges)
    return np.fromiter(hashes, "<u8", len(starts)), counts


def _majority_vote(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, counting one byte at a time."""
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    bin_offsets = 256 * parent_indices(counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _build_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int, stage: StagingStore
) -> DataFrame:
    """Build (`node`, `lower`) edges that connect all fingerprints within `max_distance` bits."""

    def explode_join_keys(batches: Batches) -> Batches:
        for batch in batches:
            row_indices, keys = generate_fuzzy_keys(batch["fingerprint"].to_numpy())
            yield batch.take(row_indices).append_column("key", pa.array(keys))

    keyed = nodes.mapInArrow(explode_join_keys, "fingerprint long, node long, key long")
    bucket_stats = keyed.groupBy("key").agg(
        count("*").alias("size"),
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
    )
    members = stage(
        keyed.join(broadcast_if_small(bucket_stats.filter(col("size") > 1)), "key")
    )
    small_buckets = members.filter(col("size") <= max_bucket_size).select(
        "key", _member_struct().alias("one")
    )
    pairs = small_buckets.join(
        small_buckets.withColumnRenamed("one", "other"), "key"
    ).filter("one.node < other.node")
    pairs = pairs.drop("key").unionByName(
        _build_star_edges(members.filter(col("size") > max_bucket_size))
    )

    hamming_distance = bit_count(
        col("one.fingerprint").bitwiseXOR(col("other.fingerprint"))
    )
    endpoints = col("one.node"), col("other.node")
    verified = pairs.filter(
        (hamming_distance <= max_distance) & (endpoints[0] != endpoints[1])
    )
    return verified.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("lower")
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Build candidate pairs for oversized buckets, at most 65 per fingerprint.

    Buckets are partitioned by the one-bit variants themselves instead of their codewords. Only
    bits that vary within a bucket need flipping. Fingerprints that share a variant are within two
    bits of each other, so pairing each with the one nearest the variant connects them all.
    """
    fingerprint = col("fingerprint")
    bit_masks = expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    flip_masks = array_append(
        F.filter(bit_masks, lambda bit: bit.bitwiseAND(col("varying")) != 0), 0
    )
    variants = (
        members.groupBy("fingerprint", "node")
        .agg(bit_or("varying").alias("varying"))
        .select("fingerprint", "node", explode(flip_masks).alias("flip"))
    )
    variant_window = Window.partitionBy(fingerprint.bitwiseXOR(col("flip")))
    nearest = first(_member_struct()).over(
        variant_window.orderBy(col("flip") != 0, "node", fingerprint)
    )
    return variants.select(_member_struct().alias("one"), nearest.alias("other"))


def _member_struct() -> Column:
    return struct("fingerprint", "node")
