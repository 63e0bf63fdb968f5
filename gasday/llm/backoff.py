"""Score texts with Stupid Backoff (Brants et al., "Large Language Models in MT").

The model is one distributed count table per n-gram order and is never loaded into a single task.
Texts are exploded into n-grams and joined to the count table of the same order, with the hash
shard as the join key. The counts are then joined back to the texts, and scores summed per text.

Intermediate data is stored in packed rows. Texts are grouped into *blocks* of about a million
words. N-grams are deduplicated within each block, so frequent n-grams do not skew their shard.
Each (block, shard) pair is one row of arrays, at about nine bytes per n-gram. The task count equals
the number of shards or blocks, so a larger corpus adds tasks rather than increasing their size.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from gasday.llm.arrays import (
    Batches,
    flag_run_starts,
    compress,
    decompress,
    sizes_to_offsets,
    parent_indices,
    to_list_array,
    concat_ranges,
    find_runs,
    segment_sums,
    slice_text_batches,
    flatten_list_array,
)
from gasday.llm.frames import select_texts, work_tables
from gasday.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts, hash_ngrams, factorize
from gasday.session import materialize

BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1_000_000


def score_by_backoff(
    documents: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Score each (`doc_id`, `text`) row with an n-gram backoff language model.

    Counts come from `training` if given, and otherwise from all *other* documents (leave-one-out),
    since a text included in its own counts would never back off. A token's score is its relative
    frequency given the longest context it was seen in, multiplied by `discount` for each context
    word dropped. An out-of-vocabulary word counts as `discount` occurrences.

    Tokens are a text's lower-cased words plus an end marker. The result has `n_tokens`, the summed
    `log10_score`, its `perplexity`, and in `matches[n]` the number of tokens whose longest matched
    n-gram has length n. Null or empty text has only the end marker. Duplicate rows are preserved
    and contribute to each other's counts. `shard_tokens` affects only the execution plan.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "the order must be positive, and the discount above 0 and at most 1"
        )
    spark = documents.sparkSession
    leave_out = training is None
    with work_tables(spark, packed=True) as store:
        blocks = store(_build_token_blocks(select_texts(documents)))
        training_blocks = blocks
        if training is not None:
            training_blocks = store(
                _build_token_blocks(
                    select_texts(training.select(lit(0).alias("doc_id"), "text"))
                )
            )
        num_training_tokens = _count_tokens(training_blocks)
        max_tokens = (
            num_training_tokens
            if leave_out
            else max(num_training_tokens, _count_tokens(blocks))
        )
        num_shards = max(
            math.ceil(max_tokens / shard_tokens), spark.sparkContext.defaultParallelism
        )

        counts_by_order = []
        for n in range(1, order + 1):
            ngrams = _explode_ngrams(blocks, n, num_shards)
            # With leave-one-out, singletons can be pruned: they occur in no other document.
            training_ngrams, min_count = (
                (ngrams, 2)
                if leave_out
                else (_explode_ngrams(training_blocks, n, num_shards), 1)
            )
            joined = _join_counts(
                ngrams,
                _build_count_table(training_ngrams, min_count).repartition(
                    num_shards, "shard"
                ),
            )
            counts_by_order.append(store(joined.withColumn("n", lit(n))))
        counts = reduce(DataFrame.unionByName, counts_by_order)
        scores = materialize(
            _sum_scores(blocks, counts, order, discount, num_training_tokens, leave_out)
        )
    return scores.withColumn(
        "perplexity", F.pow(10, -col("log10_score") / col("n_tokens"))
    )


def _build_token_blocks(corpus: DataFrame) -> DataFrame:
    """Tokenize texts into blocks, each dictionary-encoded with its own `vocabulary` of hashes."""

    def tokenize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, BLOCK_BYTES):
            parts = (
                TokenizedTexts.of(part["text"], LOWER_ALPHANUMERIC)
                for part in slice_text_batches([batch])
            )
            hashes, sizes = map(
                np.concatenate, zip(*(part.marked_hashes() for part in parts))
            )
            columns = [
                to_list_array(column, [len(column)])
                for column in (batch["doc_id"], sizes)
            ]
            columns += [pa.array([compress(column)]) for column in factorize(hashes)]
            yield pa.record_batch(columns, ["doc_ids", "sizes", "vocabulary", "tokens"])

    schema = "doc_ids array<long>, sizes array<long>, vocabulary binary, tokens binary"
    return corpus.mapInArrow(tokenize, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _count_tokens(blocks: DataFrame) -> int:
    sizes = blocks.select(F.explode("sizes").alias("size"))
    return sizes.agg(F.sum(col("size") - 1)).first()[0] or 0


def _decode_tokens(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, token_ids = (
        decompress(block[name][0].as_py()) for name in ("vocabulary", "tokens")
    )
    return vocabulary[token_ids], flatten_list_array(block["sizes"])[0]


def _explode_ngrams(blocks: DataFrame, n: int, num_shards: int) -> DataFrame:
    """Return each block's sorted, distinct n-gram hashes and counts, sharded by hash range."""

    def explode(batches: Batches) -> Batches:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            tokens, sizes = _decode_tokens(block)
            ngrams = hash_ngrams(tokens, n)[-1][concat_ranges(1, sizes) >= n]
            keys, counts = np.unique(ngrams, return_counts=True)
            shard_ids = ((keys >> 32) + (1 << 31)) * num_shards >> 32
            starts, lengths = find_runs(flag_run_starts(shard_ids))
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts],
                    "block": pa.repeat(block["block"][0], len(starts)),
                    "keys": to_list_array(keys, lengths),
                    "counts": to_list_array(counts.astype(np.int32), lengths),
                }
            )

    schema = "shard long, block long, keys array<long>, counts array<int>"
    return blocks.mapInArrow(explode, schema).repartition(num_shards, "shard")


def _build_count_table(ngrams: DataFrame, min_count: int) -> DataFrame:
    """Aggregate each shard into sorted `keys` and `totals`, dropping totals below `min_count`."""

    def aggregate_shard(shard_rows: pa.Table) -> pa.Table:
        keys = flatten_list_array(shard_rows["keys"])[0]
        counts = flatten_list_array(shard_rows["counts"])[0]
        sort_indices = np.argsort(keys, kind="stable")
        starts, lengths = find_runs(flag_run_starts(keys[sort_indices]))
        totals = segment_sums(counts[sort_indices].astype(np.int64), lengths)
        keys = keys[sort_indices[starts[totals >= min_count]]]
        totals = totals[totals >= min_count]
        packed = {
            "keys": to_list_array(keys, [len(keys)]),
            "totals": to_list_array(totals, [len(keys)]),
        }
        return pa.table({"shard": shard_rows["shard"][:1], **packed})

    schema = "shard long, keys array<long>, totals array<long>"
    return ngrams.groupBy("shard").applyInArrow(aggregate_shard, schema)


def _join_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left join n-grams to the count table, returning totals in key order (0 if unmatched)."""

    def join_shard(left: pa.Table, right: pa.Table) -> pa.Table:
        (left_keys, lengths), right_keys = (
            flatten_list_array(left["keys"]),
            flatten_list_array(right["keys"])[0],
        )
        totals = np.zeros(len(left_keys), np.int64)
        if len(right_keys):
            indices = np.minimum(
                np.searchsorted(right_keys, left_keys), len(right_keys) - 1
            )
            totals = np.where(
                right_keys[indices] == left_keys,
                flatten_list_array(right["totals"])[0][indices],
                0,
            )
        return left.select(["block", "shard"]).append_column(
            "totals", to_list_array(totals, lengths)
        )

    by_shard = ngrams.groupBy("shard").cogroup(count_table.groupBy("shard"))
    return by_shard.applyInArrow(
        join_shard, "block long, shard long, totals array<long>"
    )


def _sum_scores(
    blocks: DataFrame,
    answers: DataFrame,
    order: int,
    discount: float,
    total: int,
    leave_out: bool,
) -> DataFrame:
    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        tokens, sizes = _decode_tokens(block)
        positions = concat_ranges(1, sizes)
        row_indices = parent_indices(sizes)
        context_counts = np.maximum(total - leave_out * (sizes - 1), 1)[row_indices]
        scores = 1 / context_counts
        longest_match = np.zeros(len(tokens), np.int64)
        for n, keys in enumerate(hash_ngrams(tokens, order), 1):
            totals = flatten_list_array(
                block_counts.filter(pc.field("n") == n).sort_by("shard")["totals"]
            )[0]
            counts = np.zeros(len(tokens), np.int64)
            in_bounds = positions >= n
            counts[in_bounds] = _get_occurrence_counts(
                totals, keys[in_bounds], row_indices[in_bounds] if leave_out else None
            )
            scores[in_bounds] *= discount
            seen = counts > 0
            scores[seen], longest_match[seen] = counts[seen] / context_counts[seen], n
            context_counts = np.roll(counts, 1)

        scores[sizes_to_offsets(sizes)[:-1]] = 1
        bin_indices = ((order + 1) * row_indices + longest_match)[positions > 1]
        matches = np.bincount(bin_indices, minlength=(order + 1) * len(sizes))
        return pa.table(
            {
                "doc_id": flatten_list_array(block["doc_ids"])[0],
                "n_tokens": sizes - 1,
                "log10_score": segment_sums(np.log10(scores), sizes),
                "matches": to_list_array(matches, np.full(len(sizes), order + 1)),
            }
        )

    schema = "doc_id long, n_tokens long, log10_score double, matches array<long>"
    num_partitions = max(blocks.count(), 1)
    left, right = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, answers)
    )
    return left.cogroup(right).applyInArrow(score_block, schema)


def _get_occurrence_counts(
    totals: np.ndarray, keys: np.ndarray, row_indices: np.ndarray | None
) -> np.ndarray:
    """Look up each key's count in `totals`, which is aligned with the sorted distinct keys.

    If `row_indices` is given, subtract the occurrences within the same text (leave-one-out).
    """
    sort_indices = np.argsort(keys, kind="stable")
    is_new_key = flag_run_starts(keys[sort_indices])
    sorted_counts = totals[np.cumsum(is_new_key) - 1]
    if row_indices is not None:
        in_doc_counts = find_runs(
            is_new_key | flag_run_starts(row_indices[sort_indices])
        )[1]
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.empty_like(sorted_counts)
    counts[sort_indices] = sorted_counts
    return counts
