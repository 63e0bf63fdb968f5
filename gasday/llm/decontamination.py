"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, and a matching document must contain all of
them. With shingles ordered by ascending corpus frequency, the prefix filter therefore needs only
the rarest one. That shingle is the sole join key, which avoids generating candidates for common
phrases. Length and position filters then prune out-of-bounds windows, and the remaining
candidates are verified word for word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from gasday.llm.arrays import (
    Batches,
    sizes_to_offsets,
    parent_indices,
    to_list_array,
    concat_ranges,
    slice_text_batches,
)
from gasday.llm.frames import (
    SPANS_TYPE,
    TEXT_KEY,
    select_keyed_texts,
    merge_spans,
    work_tables,
)
from gasday.llm.key_filter import build_filter, may_contain
from gasday.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts, hash_ngrams
from gasday.session import materialize

PROBES_PER_BATCH = 20_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Find where each (`doc_id`, `text`) document overlaps an (`item_id`, `text`) benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    window is `window_words` consecutive words of an item, or the whole item if it is shorter. The
    result has `n_words`, the word `spans` covered by matching windows (zero-based, `end`
    exclusive), their total length `n_hit`, the sorted matching `item_ids`, and `contaminated`.

    Null and empty texts have no words and never match. Duplicate documents are preserved, while
    duplicate items count once. An item with a null id still matches but is omitted from `item_ids`.
    """
    if not 1 <= shingle_words <= window_words:
        raise ValueError(
            "a shingle needs at least one word, and no more than a window has"
        )
    corpus = select_keyed_texts(documents)
    with work_tables(documents.sparkSession) as store:
        item_windows = store(
            _build_item_windows(benchmark, window_words, shingle_words)
        )
        windows = item_windows.drop("item_id").dropDuplicates(["window_id"])
        shingle_lengths = [
            row[0] for row in item_windows.select("shingle_words").distinct().collect()
        ]

        shingles = windows.select(
            "window_id", posexplode("shingles").alias("offset", "key")
        )
        frequencies = store(
            _count_shingles(corpus, build_filter(shingles), shingle_lengths)
        )
        prefixes = store(
            windows.drop("shingles").join(
                _select_rarest_shingles(shingles, frequencies), "window_id"
            )
        )

        probes = store(
            _build_probes(corpus, build_filter(prefixes), shingle_lengths, window_words)
        )
        matches = store(
            _verify_matches(probes.filter(col("key").isNotNull()), prefixes)
        )
        word_counts = probes.filter(col("key").isNull()).select(*TEXT_KEY, "n_words")
        return materialize(_build_report(word_counts, matches, item_windows))


def _build_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's sliding windows, with their `words` and hashed `shingles` in order."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts.of(batch["text"], LOWER_ALPHANUMERIC)
            window_counts = np.maximum(words.sizes - window_words + 1, words.sizes > 0)
            item_indices = parent_indices(window_counts)
            starts = concat_ranges(sizes_to_offsets(words.sizes)[:-1], window_counts)
            window_sizes = np.minimum(words.sizes[item_indices], window_words)
            shingle_lengths = np.minimum(window_sizes, shingle_words)
            shingle_counts = window_sizes - shingle_lengths + 1
            hashes = np.stack(hash_ngrams(words.hashes(), shingle_words))
            keys = hashes[
                np.repeat(shingle_lengths - 1, shingle_counts),
                concat_ranges(starts + shingle_lengths - 1, shingle_counts),
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_indices),
                    "words": to_list_array(
                        words.spellings(concat_ranges(starts, window_sizes)),
                        window_sizes,
                    ),
                    "shingle_words": shingle_lengths,
                    "shingles": to_list_array(keys, shingle_counts),
                }
            )

    items = benchmark.select("item_id", "text").dropna(subset="text")
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, words array<binary>, shingle_words long, shingles array<long>"
    window_text = array_join(col("words").cast("array<string>"), " ")
    return items.mapInArrow(extract_windows, schema).withColumn(
        "window_id", unhex(sha2(window_text, 256))
    )


def _filter_shingles(
    words: TokenizedTexts, key_filter: np.ndarray, shingle_lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, yield (hashes, row indices, positions) of shingles that pass the filter."""
    hashes = hash_ngrams(words.hashes(), max(shingle_lengths, default=1))
    offsets = sizes_to_offsets(words.sizes)
    for length in shingle_lengths:
        end_indices = np.flatnonzero(may_contain(key_filter, hashes[length - 1]))
        row_indices = np.searchsorted(offsets, end_indices, "right") - 1
        positions = end_indices - (length - 1) - offsets[row_indices]
        in_bounds = positions >= 0
        yield hashes[length - 1][end_indices[in_bounds]], row_indices[
            in_bounds
        ], positions[in_bounds]


def _count_shingles(
    corpus: DataFrame, key_filter: np.ndarray, shingle_lengths: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    broadcast_filter = corpus.sparkSession.sparkContext.broadcast(key_filter)

    def count_per_batch(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts.of(batch["text"], LOWER_ALPHANUMERIC)
            for keys, _, _ in _filter_shingles(
                words, broadcast_filter.value, shingle_lengths
            ):
                yield pa.record_batch(
                    [*np.unique(keys, return_counts=True)], ["key", "frequency"]
                )

    partial_counts = corpus.select("text").mapInArrow(
        count_per_batch, "key long, frequency long"
    )
    return partial_counts.groupBy("key").agg(F.sum("frequency").alias("frequency"))


def _select_rarest_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's rarest shingle, dropping windows with a shingle not in the corpus."""
    with_frequency = shingles.join(frequencies, "key", "left").fillna(0, "frequency")
    rarest = F.min(struct("frequency", "key", "offset")).alias("rarest")
    prefixes = (
        with_frequency.groupBy("window_id").agg(rarest).select("window_id", "rarest.*")
    )
    return prefixes.filter(col("frequency") > 0).drop("frequency")


def _build_probes(
    corpus: DataFrame,
    key_filter: np.ndarray,
    shingle_lengths: Sequence[int],
    window_words: int,
) -> DataFrame:
    """Return each prefix occurrence with its context, plus a null-key word count row per text."""
    broadcast_filter = corpus.sparkSession.sparkContext.broadcast(key_filter)

    def generate_probes(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts.of(batch["text"], LOWER_ALPHANUMERIC)
            doc_columns = {name: batch[name] for name in TEXT_KEY} | {
                "n_words": pa.array(words.sizes)
            }
            null_column = pa.nulls(batch.num_rows, pa.int64())
            yield pa.record_batch(
                doc_columns
                | dict.fromkeys(("key", "position", "context_start"), null_column)
                | {"context": pa.nulls(batch.num_rows, pa.list_(pa.binary()))}
            )
            for candidates in _filter_shingles(
                words, broadcast_filter.value, shingle_lengths
            ):
                for offset in range(0, len(candidates[0]), PROBES_PER_BATCH):
                    keys, row_indices, positions = (
                        values[offset : offset + PROBES_PER_BATCH]
                        for values in candidates
                    )
                    starts = np.maximum(positions - window_words + 1, 0)
                    sizes = (
                        np.minimum(positions + window_words, words.sizes[row_indices])
                        - starts
                    )
                    context = words.spellings(
                        concat_ranges(
                            sizes_to_offsets(words.sizes)[row_indices] + starts, sizes
                        )
                    )
                    yield pa.record_batch(
                        {
                            name: column.take(row_indices)
                            for name, column in doc_columns.items()
                        }
                        | {"key": keys, "position": positions, "context_start": starts}
                        | {"context": to_list_array(context, sizes)}
                    )

    return corpus.mapInArrow(
        generate_probes,
        "doc_id long, text_hash int, n_words long, "
        "key long, position long, context_start long, context array<binary>",
    )


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to windows on the prefix key, keeping only in-bounds, exact word matches."""
    size = F.size("words")
    start = col("position") - col("offset")
    in_bounds = (
        (size <= col("n_words")) & (start >= 0) & (start + size <= col("n_words"))
    )
    candidate_words = F.slice(
        "context", (start - col("context_start") + 1).cast("int"), size
    )
    return (
        probes.join(prefixes, "key")
        .filter(when(in_bounds, candidate_words == col("words")))
        .select(
            *TEXT_KEY, "window_id", start.alias("start"), (start + size).alias("end")
        )
    )


def _build_report(
    word_counts: DataFrame, matches: DataFrame, item_windows: DataFrame
) -> DataFrame:
    matched_items = (
        matches.select(*TEXT_KEY, "window_id")
        .distinct()
        .join(item_windows.select("window_id", "item_id").distinct(), "window_id")
        .groupBy(*TEXT_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    contaminated_docs = merge_spans(matches, TEXT_KEY).join(matched_items, TEXT_KEY)
    return word_counts.join(contaminated_docs, TEXT_KEY, "left").select(
        "doc_id",
        "n_words",
        coalesce("covered", lit(0)).alias("n_hit"),
        coalesce("spans", array().cast(SPANS_TYPE)).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("covered").isNotNull().alias("contaminated"),
    )
