"""Tokenized text blocks and the row format for exchanging n-grams with a sharded count table.

N-grams are deduplicated within each block, so frequent ones do not skew their shard. Shards are
hash ranges. A block's data for one shard is a single compressed row, a *shard slice*, with sorted
`keys` and a `counts` matrix with one column per key. Lookup responses contain only counts, since
the block already has the key order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from gasday.llm.arrays import (
    Batches,
    flag_run_starts,
    compress,
    decompress,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    find_runs,
    slice_text_batches,
    flatten_list_array,
)
from gasday.llm.words import NON_SPACE, TokenizedTexts, hash_ngrams, factorize

BLOCK_BYTES = 6 << 20
SHARD_SLICE_SCHEMA = "shard long, block long, keys binary, counts binary"
_NO_NGRAM = 0
_LIST_COLUMNS = ("doc_ids", "text_hashes", "sizes")
_PACKED_COLUMNS = ("vocabulary", "tokens")


@dataclass(frozen=True)
class Block:
    """Texts stored as `tokens` and `sizes`. `places` is each token's 1-based position in its text."""

    id: int
    doc_ids: np.ndarray
    text_hashes: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> Block:
        ids, hashes, sizes = (
            flatten_list_array(row[name])[0] for name in _LIST_COLUMNS
        )
        vocab, token_ids = (
            decompress(row[name][0].as_py()) for name in _PACKED_COLUMNS
        )
        return cls(
            row["block"][0].as_py(),
            ids,
            hashes,
            sizes,
            vocab[token_ids],
            concat_ranges(1, sizes),
        )

    @classmethod
    def each(cls, batches: Batches) -> Iterator[Block]:
        return (
            cls.of(batch.slice(row, 1))
            for batch in batches
            for row in range(batch.num_rows)
        )

    def ngrams(self, n: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token, or a sentinel if there is none."""
        return np.where(self.places >= n, hash_ngrams(self.tokens, n)[-1], _NO_NGRAM)


def build_text_blocks(corpus: DataFrame) -> DataFrame:
    """Tokenize the corpus into one row per `Block`. Tokens index into the block's `vocabulary`."""

    def tokenize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, BLOCK_BYTES):
            parts = (
                TokenizedTexts.of(part["text"], NON_SPACE)
                for part in slice_text_batches([batch])
            )
            tokens, sizes = map(
                np.concatenate, zip(*(part.marked_hashes() for part in parts))
            )
            list_columns = batch["doc_id"], batch["text_hash"], sizes
            columns = [to_list_array(column, [len(column)]) for column in list_columns]
            columns += [pa.array([compress(column)]) for column in factorize(tokens)]
            yield pa.record_batch(columns, [*_LIST_COLUMNS, *_PACKED_COLUMNS])

    fields = [f"{name} array<long>" for name in _LIST_COLUMNS] + [
        f"{name} binary" for name in _PACKED_COLUMNS
    ]
    hashed = corpus.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    blocks = hashed.mapInArrow(tokenize, ", ".join(fields))
    return blocks.withColumn("block", monotonically_increasing_id())


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, the inverse indices, and each unique key's first index."""
    order = stable_argsort(keys)
    inverse, first_indices = assign_run_ids(order, flag_run_starts(keys[order]))
    return keys[first_indices], inverse, first_indices


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort, optimized for keys that differ in their high bits, such as hashes.

    Sorting values is much faster than argsort, so the low bits are replaced with the index. A
    second sort is needed only if those bits affect the order, and it runs on nearly sorted input.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    presorted = keys[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def assign_run_ids(
    order: np.ndarray, is_run_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run ID under `order`, and the index of each run's first element."""
    run_ids = np.empty(len(order), np.int32)
    run_ids[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return run_ids, order[np.flatnonzero(is_run_start)]


def split_by_shard(
    block_id: int, keys: np.ndarray, n_shards: int, counts: np.ndarray | None = None
) -> pa.Table:
    """Partition a block's sorted keys and optional counts into one row per shard."""
    shard_ids = ((keys >> 32) + (1 << 31)) * n_shards >> 32
    starts, lengths = find_runs(flag_run_starts(shard_ids))
    null_counts = pa.nulls(len(starts), pa.binary())
    return pa.table(
        {
            "shard": shard_ids[starts],
            "block": np.full(len(starts), block_id),
            "keys": [encode_keys(part) for part in np.split(keys, starts[1:])],
            "counts": null_counts if counts is None else encode_counts(counts, lengths),
        }
    )


def encode_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted keys. The deltas take fewer bytes than the keys."""
    deltas = keys.copy()
    deltas[1:] -= keys[:-1]
    return compress(deltas)


def decode_keys(rows: pa.Table) -> Iterator[np.ndarray]:
    """Yield the decoded keys of each row."""
    return (decompress(deltas.as_py()).cumsum() for deltas in rows["keys"])


def decode_counts(rows: pa.Table, counts_per_key: int) -> np.ndarray:
    """Decode the count matrices of all rows and concatenate them column-wise."""
    return np.hstack(
        [
            decompress(part).reshape(counts_per_key, -1)
            for part in rows["counts"].to_pylist()
        ]
    )


def encode_counts(counts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a count matrix column-wise into slices of the given `lengths` and compress each."""
    parts = (counts[:, start:end] for start, end in pairwise(sizes_to_offsets(lengths)))
    return pa.array([compress(part) for part in parts], pa.binary())
