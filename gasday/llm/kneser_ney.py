"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman), built with distributed joins.

A model has one count table per order, sharded by n-gram hash. No n-gram is pruned, and no task
holds more than a few shards. Texts are packed into blocks, and each block looks up the counts of
its distinct n-grams in their shards. The tables are bucketed by shard, so scoring does not shuffle
them.

An n-gram's *adjusted* count is its continuation count: the number of distinct words preceding it.
At the highest order and at the start of a text, where there are none, the raw count is used. As a
context, an n-gram also stores the sum of its successors' adjusted counts, and how many of these
are 1, 2 and 3+. Storing counts rather than probabilities allows leave-one-out scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from gasday.llm.arrays import (
    Batches,
    flag_run_starts,
    compress,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    segment_sums,
)
from gasday.llm.frames import StagingStore, select_texts, work_tables
from gasday.llm.ngram_blocks import (
    SHARD_SLICE_SCHEMA,
    Block,
    distinct,
    assign_run_ids,
    split_by_shard,
    decode_counts,
    decode_keys,
    stable_argsort,
    build_text_blocks,
    encode_counts,
    encode_keys,
)
from gasday.session import materialize

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small for a valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
SHARD_TOKENS = 1_500_000
LOOKUP_TOKENS = 6_000_000
# N-grams take several times the space of their text, so a large corpus is scored in passes that
# each clean up their shuffle files. Every pass rereads the model, so the pass count is capped.
PASS_BYTES = 96 << 20
MAX_PASSES = 8


@dataclass(frozen=True)
class _SmoothingParams:
    """Model-wide smoothing parameters. `discounts[n - 1]` covers adjusted counts 0 to 3 at order n.

    `words` holds the counts for the empty (unigram) context.
    """

    discounts: np.ndarray
    words: np.ndarray
    vocabulary: int

    def discount(self, n: int, adjusted: np.ndarray) -> np.ndarray:
        return self.discounts[n - 1][np.minimum(adjusted, 3)]


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. `counts` has a row per shard and order `n`; `fitted` has training text hashes."""

    order: int
    shards: int
    counts: DataFrame
    fitted: DataFrame
    smoothing: _SmoothingParams


class _OrderCounts(NamedTuple):
    """Adjusted count, context total and backoff mass for the n-gram ending at each token."""

    adjusted: np.ndarray
    total: np.ndarray
    set_aside: np.ndarray


def fit_kneser_ney(
    corpus: DataFrame,
    order: int = 3,
    vocabulary: int = 1,
    store: StagingStore | None = None,
) -> KneserNeyModel:
    """Fit a model on the corpus's `text` column, skipping nulls.

    Texts are tokenized on whitespace, preserving case and punctuation. Each gets a start token and
    an end token, of which only the latter is predicted. An out-of-vocabulary word gets only its
    share of a uniform distribution over max(`vocabulary`, known words + 1) words. The tables are
    written to `store`, which should be `packed`, or otherwise remain in the checkpoint directory.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    spark = corpus.sparkSession
    train_df = corpus.select(lit(0).alias("doc_id"), "text").dropna()
    store = store or StagingStore(spark, packed=True)
    with work_tables(spark, packed=True) as count_store:
        with work_tables(spark, packed=True) as block_store:
            with work_tables(spark, packed=True) as temp_store:
                blocks = temp_store(build_text_blocks(select_texts(train_df)))
                blocks = block_store(blocks, "block", max(blocks.count(), 1))
            train_hashes = store(
                blocks.select(explode("text_hashes").alias("text_hash"))
            )
            num_shards = math.ceil(_count_tokens(blocks) / SHARD_TOKENS)

            tables, higher_order = [], None
            for n in range(order, 0, -1):
                ngrams = _count_ngrams(blocks, higher_order, n, num_shards).repartition(
                    num_shards, "shard"
                )
                agg_df = count_store(
                    _aggregate_counts(ngrams, n, order), "shard", num_shards
                )
                tables.insert(0, agg_df.filter(isnull("block")).withColumn("n", lit(n)))
                higher_order = agg_df.filter(isnotnull("block")).select(
                    "block", "shard", "counts"
                )

        # A union alone would lose the bucketing and be shuffled in every scoring pass.
        union_df = reduce(DataFrame.unionByName, tables).select(
            "shard", "n", "keys", "counts"
        )
        counts = store(union_df, "shard", num_shards)
        return KneserNeyModel(
            order,
            num_shards,
            counts,
            train_hashes,
            _estimate_smoothing(tables, vocabulary),
        )


def compute_perplexities(
    documents: DataFrame,
    model: KneserNeyModel,
    max_run: int | None = None,
    leave_out: bool = False,
) -> DataFrame:
    """Compute `n_tokens`, `log_probability` and `perplexity` for each `doc_id`.

    With `max_run`, consecutive occurrences of a word beyond that limit are treated as unknown.
    Otherwise a long run of a common word would score as likely text. With `leave_out`, a training
    text is scored with its own counts subtracted; the discounts are not re-estimated.
    Logarithms are natural. A null or empty text is scored as just the end token. Rows with the same
    id are aggregated, so duplicate rows do not change the perplexity.
    """
    spark = documents.sparkSession
    corpus = select_texts(documents)
    total_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0]
    num_passes = min(math.ceil((total_bytes or 1) / PASS_BYTES), MAX_PASSES)
    scores = []
    with work_tables(spark) as store:
        for pass_idx in range(num_passes):
            pass_df = corpus.filter(
                pmod(xxhash64("doc_id"), lit(num_passes)) == pass_idx
            )
            with work_tables(spark, packed=True) as block_store:
                scores.append(
                    store(
                        _score_blocks(
                            block_store(build_text_blocks(pass_df)),
                            model,
                            max_run,
                            leave_out,
                        )
                    )
                )
        totals = (F.sum(name).alias(name) for name in ("n_tokens", "log_probability"))
        result = materialize(
            reduce(DataFrame.unionByName, scores).groupBy("doc_id").agg(*totals)
        )
    return result.withColumn(
        "perplexity", exp(-col("log_probability") / col("n_tokens"))
    )


def _count_tokens(blocks: DataFrame) -> int:
    """Return the total token count, with a minimum of 1 because it determines partition counts."""
    return (
        blocks.select(explode("sizes").alias("size")).agg(F.sum("size")).first()[0] or 1
    )


def _counts_per_key(n: int, order: int) -> int:
    """Return the number of counts per n-gram. The highest order is never a context, so needs one."""
    return 1 if n == order else 5


def _count_ngrams(
    blocks: DataFrame, higher_order: DataFrame | None, n: int, num_shards: int
) -> DataFrame:
    """Compute each block's partial n-gram counts.

    Below the highest order, these are derived from the `higher_order` n-grams that the block owns.
    """

    def count_highest_order(batches: Batches) -> Batches:
        for block in Block.each(batches):
            keys, inverse, _ = distinct(block.ngrams(n))
            counts = np.bincount(inverse, block.places >= max(n, 2))
            yield from split_by_shard(
                block.id, keys, num_shards, counts[None]
            ).to_batches()

    def count_lower_order(block_row: pa.Table, answered: pa.Table) -> pa.Table:
        block = Block.of(block_row)
        higher_counts = np.zeros(len(block.tokens), np.int64)
        higher_counts[distinct(block.ngrams(n + 1))[2]] = decode_counts(
            answered.sort_by("shard"), 1
        )[0]
        adjusted = (higher_counts > 0) | (block.places == n) & (n > 1)
        next_counts = np.roll(higher_counts, -1)
        keys, inverse, _ = distinct(block.ngrams(n))
        increments = (
            adjusted,
            next_counts,
            next_counts == 1,
            next_counts == 2,
            next_counts > 2,
        )
        counts = np.stack([np.bincount(inverse, weights) for weights in increments])
        return split_by_shard(block.id, keys, num_shards, counts)

    if higher_order is None:
        return blocks.mapInArrow(count_highest_order, SHARD_SLICE_SCHEMA)
    by_block = blocks.groupBy("block").cogroup(higher_order.groupBy("block"))
    return by_block.applyInArrow(count_lower_order, SHARD_SLICE_SCHEMA)


def _aggregate_counts(ngrams: DataFrame, n: int, order: int) -> DataFrame:
    """Sum partial counts into one row per shard (null `block`), plus responses for the next order down.

    One of the blocks containing an n-gram is chosen as its owner and receives its adjusted count;
    the others receive zero. A shard's `census` is the sum of its adjusted counts, followed by the
    counts of counts for 1, 2, 3, 4 and 5+.
    """
    per_key = _counts_per_key(n, order)

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        key_slices = list(decode_keys(rows))
        keys, inverse, owner_idx = distinct(np.concatenate(key_slices))
        counts = np.stack(
            [np.bincount(inverse, weights) for weights in decode_counts(rows, per_key)]
        )
        adjusted = counts[0].astype(np.int64)
        histogram = np.bincount(np.minimum(adjusted, 5), minlength=6)
        histogram[0] = adjusted.sum()
        shard_table = pa.table(
            {
                "shard": rows["shard"][:1],
                "block": pa.nulls(1, pa.int64()),
                "keys": [encode_keys(keys)],
                "counts": [compress(counts)],
                "census": [histogram],
            }
        )
        if n == 1:
            return shard_table
        owner_counts = np.zeros((1, len(inverse)), np.int64)
        owner_counts[0, owner_idx] = adjusted
        encoded = encode_counts(
            owner_counts, np.array([len(part) for part in key_slices])
        )
        responses = rows.select(["shard", "block"]).append_column("counts", encoded)
        return pa.concat_tables([shard_table, responses], promote_options="default")

    return ngrams.groupBy("shard").applyInArrow(
        aggregate_shard, f"{SHARD_SLICE_SCHEMA}, census array<long>"
    )


def _estimate_smoothing(
    tables: Sequence[DataFrame], vocabulary: int
) -> _SmoothingParams:
    histograms = [
        [
            total or 0
            for total in table.agg(*(F.sum(col("census")[k]) for k in range(6))).first()
        ]
        for table in tables
    ]
    discounts = [
        (0, *_estimate_discounts(dict(enumerate(histogram))))
        for histogram in histograms
    ]
    empty_context_counts = [*histograms[0][:3], sum(histograms[0][3:])]
    return _SmoothingParams(
        np.array(discounts), np.array(empty_context_counts), vocabulary
    )


def _estimate_discounts(histogram: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from its histogram of adjusted counts."""
    if not all(histogram.get(count) for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    ratio = histogram[1] / (histogram[1] + 2 * histogram[2])
    discounts = tuple(
        k - (k + 1) * ratio * histogram[k + 1] / histogram[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _join_counts(blocks: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Left join each block's distinct n-grams to the model's counts. Unseen n-grams get zero.

    A large corpus would overload the few shards of a small model, so in that case the join key is
    salted and each shard is replicated.
    """
    order, num_shards = model.order, model.shards

    def build_requests(batches: Batches) -> Batches:
        for block in Block.each(batches):
            for n in range(1, order + 1):
                keys = np.sort(block.ngrams(n))
                rows = split_by_shard(block.id, keys[flag_run_starts(keys)], num_shards)
                yield from rows.append_column(
                    "n", [np.full(len(rows), n, np.int32)]
                ).to_batches()

    def lookup_counts(requests: pa.Table, known: pa.Table) -> pa.Table:
        responses = []
        for n in range(1, order + 1):
            rows, table = (
                side.filter(pc.equal(side["n"], n)) for side in (requests, known)
            )
            counts = pa.array(
                _lookup_shard_counts(rows, table, _counts_per_key(n, order)),
                pa.binary(),
            )
            responses.append(
                rows.select(["shard", "block", "n"]).append_column("counts", counts)
            )
        return pa.concat_tables(responses)

    requests, counts_df, join_keys = (
        blocks.mapInArrow(build_requests, f"{SHARD_SLICE_SCHEMA}, n int"),
        model.counts,
        ["shard"],
    )
    num_salts = math.ceil(_count_tokens(blocks) / (LOOKUP_TOKENS * num_shards))
    if num_salts > 1:
        join_keys.append("copy")
        requests = requests.withColumn(
            "copy", pmod(xxhash64("block"), lit(num_salts)).cast("int")
        )
        counts_df = counts_df.withColumn(
            "copy", explode(sequence(lit(0), lit(num_salts - 1)))
        )
    requests = requests.repartition(num_shards * num_salts, *join_keys)
    by_shard = requests.groupBy(*join_keys).cogroup(counts_df.groupBy(*join_keys))
    return by_shard.applyInArrow(
        lookup_counts, "shard long, block long, n int, counts binary"
    )


def _lookup_shard_counts(
    requests: pa.Table, known: pa.Table, per_key: int
) -> Iterator[bytes]:
    """Look up each request's keys in the shard table `known` and yield their compressed counts."""
    keys = np.zeros(1, np.int64)
    counts = np.zeros((per_key, 1), np.int64)
    if known.num_rows:
        keys = next(decode_keys(known))
        counts = decode_counts(known, per_key)
    counts = counts.astype(np.min_scalar_type(counts.max()))
    for lookup_keys in decode_keys(requests):
        idx = np.searchsorted(keys[:-1], lookup_keys)
        yield compress(counts.take(idx, axis=1) * (keys[idx] == lookup_keys))


def _score_blocks(
    blocks: DataFrame, model: KneserNeyModel, max_run: int | None, leave_out: bool
) -> DataFrame:
    """Compute `n_tokens` and `log_probability` for each text."""
    smoothing = model.smoothing

    def score_block(block_row: pa.Table, answered: pa.Table) -> pa.Table:
        block = Block.of(block_row)
        order_counts, ngram_ids = _build_order_counts(block, answered, smoothing)
        in_training = np.isin(
            block.text_hashes, answered["text_hash"].drop_null().to_numpy()
        )
        vocab_sizes = smoothing.words[1:].sum() - _subtract_own_counts(
            block, in_training, order_counts, ngram_ids, smoothing
        )
        if max_run:
            _mask_unknown_words(
                order_counts,
                concat_ranges(0, find_runs(flag_run_starts(block.tokens))[1])
                >= max_run,
            )
        probability = np.repeat(
            1 / np.maximum(smoothing.vocabulary, vocab_sizes + 1), block.sizes
        )
        for n, (adjusted, total, backoff_mass) in enumerate(order_counts, 1):
            mass = (
                adjusted - smoothing.discount(n, adjusted) + backoff_mass * probability
            )
            probability = np.where(total > 0, mass / np.maximum(total, 1), probability)
        probability[sizes_to_offsets(block.sizes)[:-1]] = 1
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_tokens": block.sizes - 1,
                "log_probability": segment_sums(np.log(probability), block.sizes),
            }
        )

    hashes = blocks.select(
        "block", explode(array_distinct("text_hashes")).alias("text_hash")
    )
    train_hashes = hashes.filter(lit(leave_out)).join(model.fitted, "text_hash", "semi")
    num_partitions = max(blocks.count(), 1)
    responses = _join_counts(blocks, model).unionByName(
        train_hashes, allowMissingColumns=True
    )
    left, right = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, responses)
    )
    schema = "doc_id long, n_tokens long, log_probability double"
    return left.cogroup(right).applyInArrow(score_block, schema)


def _build_order_counts(
    block: Block, answered: pa.Table, smoothing: _SmoothingParams
) -> tuple[list[_OrderCounts], list[np.ndarray]]:
    """For each order, return each token's counts and its index into the block's distinct n-grams."""
    order_counts, ngram_ids = [], []
    contexts = smoothing.words[:, None]
    context_ids = np.zeros(len(block.tokens), np.int32)
    for n, discounts in enumerate(smoothing.discounts, 1):
        total = contexts[0]
        backoff_mass = np.einsum("k,km->m", discounts[1:], contexts[1:])
        ids = distinct(block.ngrams(n))[1]
        per_key = _counts_per_key(n, len(smoothing.discounts))
        counts = decode_counts(
            answered.filter(pc.equal(answered["n"], n)).sort_by("shard"), per_key
        )
        order_counts.append(
            _OrderCounts(counts[0][ids], total[context_ids], backoff_mass[context_ids])
        )
        ngram_ids.append(ids)
        contexts = counts[1:]
        context_ids = np.roll(ids, 1)
    return order_counts, ngram_ids


def _subtract_own_counts(
    block: Block,
    in_training: np.ndarray,
    order_counts: list[_OrderCounts],
    ngram_ids: list[np.ndarray],
    smoothing: _SmoothingParams,
) -> np.ndarray:
    """Subtract each training text's own contribution from its `order_counts`, in place.

    An n-gram unique to the text is removed, which decrements its suffix's continuation count.
    Return the number of words removed from the vocabulary for each text.
    """
    token_idx = concat_ranges(
        sizes_to_offsets(block.sizes)[:-1][in_training], block.sizes[in_training]
    )
    text_idx = parent_indices(block.sizes * in_training)
    positions = block.places[token_idx]
    groups = []
    for ids in (ids[token_idx].astype(np.int64) for ids in ngram_ids):
        sort_idx = stable_argsort(ids << 32)
        groups.append(
            assign_run_ids(
                sort_idx,
                flag_run_starts(ids[sort_idx]) | flag_run_starts(text_idx[sort_idx]),
            )
        )

    is_removed = positions >= max(len(order_counts), 2)
    for n in range(len(order_counts), 0, -1):
        counts, (group_ids, first_idx) = order_counts[n - 1], groups[n - 1]
        own_counts = np.bincount(
            group_ids, is_removed | (positions == n) & (n > 1)
        ).astype(np.int64)
        full_counts = counts.adjusted[token_idx[first_idx]]
        discount_delta = smoothing.discount(n, full_counts) - smoothing.discount(
            n, full_counts - own_counts
        )
        context_ids = text_idx if n == 1 else np.roll(groups[n - 2][0], 1)
        sum_by_context = partial(
            np.bincount,
            context_ids[first_idx],
            minlength=context_ids.max(initial=0) + 1,
        )
        counts.adjusted[token_idx] -= own_counts[group_ids]
        counts.total[token_idx] -= sum_by_context(own_counts).astype(np.int64)[
            context_ids
        ]
        counts.set_aside[token_idx] -= sum_by_context(discount_delta)[context_ids]
        is_removed = np.zeros(len(token_idx), bool)
        is_removed[first_idx] = (own_counts > 0) & (own_counts == full_counts)
    return np.bincount(text_idx[is_removed], minlength=len(in_training))


def _mask_unknown_words(order_counts: list[_OrderCounts], words: np.ndarray) -> None:
    """Zero the counts of every n-gram and context containing a token flagged in the `words` mask."""
    in_context = np.zeros(len(words), bool)
    for counts in order_counts:
        counts.adjusted[words | in_context] = 0
        counts.total[in_context] = 0
        in_context = np.roll(words | in_context, 1)
