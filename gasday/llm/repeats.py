"""Exact substring deduplication of a corpus by suffix sorting.

Only a suffix's first `min_bytes`, its *window*, matter. Suffixes are bucketed by their window's
*anchor* (its minimizer, the short substring with the lowest hash), so identical windows always
share a bucket. Adjacent suffixes usually share an anchor and are shuffled together as one *piece*
of text, which costs about three bytes per suffix instead of a full window. Anchors that occur only
once cannot produce duplicates and are skipped. The remaining buckets are sorted in blocks of
bounded size, making identical windows adjacent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from gasday.functions.basics import let
from gasday.llm.arrays import (
    Batches,
    as_bytes,
    flag_run_starts,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
    segment_sums,
    slice_text_batches,
)
from gasday.llm.frames import (
    SPANS_TYPE,
    TEXT_KEY,
    StagingStore,
    select_keyed_texts,
    merge_spans,
    work_tables,
)
from gasday.llm.suffix_sort import SuffixSorter
from gasday.operators.skew import broadcast_if_small
from gasday.schemas import to_ddl
from gasday.session import materialize

MIN_BYTES = 400
MAX_BUCKET_SIZE = 500
BLOCK_BYTES = 1 << 18
SCAN_WINDOWS = 1 << 15
PIECES_PER_BATCH = 5_000
SPLIT_FACTOR = 8
_RUN_FIELDS = {
    "position": "long",
    "suffixes": "int",
    "lead": "int",
    "bucket": "long",
    "echoed": "long",
}
_RUN_SCHEMA = f"doc_id long, text_hash int, {to_ddl(_RUN_FIELDS)}"


def remove_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove duplicate spans from the UTF-8 bytes of each (`doc_id`, `text`) row.

    A byte is removed if a substring of length `min_bytes` covering it also occurs elsewhere, in
    the same text or another. All occurrences are removed, including overlapping ones. The result
    has `n_bytes`, the removed byte `spans` (0-based, `end` exclusive), their total length
    `n_removed`, and the `kept` bytes. `max_bucket_size` affects only the execution plan: buckets
    with more distinct pieces are split.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicate
    input rows each produce an output row and count as duplicates of each other.
    """
    return _add_duplicate_spans(
        select_keyed_texts(documents), min_bytes, max_bucket_size
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("covered", lit(0)).alias("n_removed"),
        "spans",
        _strip_spans(whole_characters=False).cast("binary").alias("kept"),
    )


def deduplicate_passages(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Deduplicate `text` as in `remove_duplicate_spans`, preserving all other columns.

    A character is removed if any of its bytes is. Documents left empty or whitespace-only by the
    removal are dropped. Texts without duplicate spans, including nulls, are unchanged.
    """
    df = documents.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    df = select_keyed_texts(
        df.withColumn("has_text", isnotnull("text")), "others", "has_text"
    )
    # Wrap the expression in explode so that Spark does not re-evaluate it for the filter below.
    stripped_text = explode(array(_strip_spans(whole_characters=True)))
    deduplicated = _add_duplicate_spans(df, min_bytes, MAX_BUCKET_SIZE).withColumn(
        "text", stripped_text
    )
    text = when(col("has_text"), col("text"))
    columns = {name: col("others")[name] for name in documents.columns} | {"text": text}
    filtered = deduplicated.filter(isnull("covered") | col("text").rlike(r"\S"))
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def _add_duplicate_spans(
    df: DataFrame, min_bytes: int, max_bucket_size: int
) -> DataFrame:
    """Add duplicate `spans` and their `covered` byte count (null if no spans) to keyed texts."""
    if min_bytes < 1:
        raise ValueError("a repeated passage needs at least one byte")
    corpus = df.select(*TEXT_KEY, "text").filter(octet_length("text") >= min_bytes)
    with work_tables(df.sparkSession) as store:
        anchor_runs = store(_anchor_suffixes(corpus, min_bytes))
        candidates = store(
            anchor_runs.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        pieces = store(
            _extract_pieces(
                corpus, anchor_runs.join(candidates, "bucket", "semi"), min_bytes
            )
        )
        pieces = _split_skewed_buckets(pieces, min_bytes, max_bucket_size, store)
        piece_spans = store(_sort_buckets(pieces, min_bytes))
        matches = pieces.select(*TEXT_KEY, "position", "echoed", "digest").join(
            piece_spans, "digest"
        )
        span_exprs = "position + start AS start", "position + end + echoed AS end"
        spans = materialize(
            merge_spans(matches.selectExpr(*TEXT_KEY, *span_exprs), TEXT_KEY)
        )
    joined = df.join(spans, TEXT_KEY, "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def _anchor_suffixes(corpus: DataFrame, min_bytes: int) -> DataFrame:
    """Return one row per run of consecutive `suffixes` that share an anchor.

    A run starts at `position`, and its anchor is `lead` bytes later. `echoed` counts the following
    suffixes that only repeat the run and are not emitted as separate runs.
    """

    def scan(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            data = b"".join(as_bytes(batch["text"]))
            offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
            limits = offsets[1:] - min_bytes + 1
            boundaries = np.union1d(offsets, limits)
            runs = [
                _find_anchor_runs(data, start, boundaries, min_bytes)
                for start in range(0, limits[-1], SCAN_WINDOWS)
            ]
            starts, sizes, leads, buckets = map(np.concatenate, zip(*runs))
            rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts < limits[rows]
            starts, sizes, leads, buckets, rows = (
                column[in_bounds] for column in (starts, sizes, leads, buckets, rows)
            )
            retained, run_counts = find_runs(
                ~_flag_periodic_runs(data, starts, sizes, buckets, rows, min_bytes)
            )
            yield pa.record_batch(
                {name: batch[name].take(rows[retained]) for name in TEXT_KEY}
                | {
                    "position": (starts - offsets[rows])[retained],
                    "suffixes": sizes[retained].astype(np.int32),
                    "lead": leads[retained].astype(np.int32),
                    "bucket": buckets[retained],
                    "echoed": segment_sums(sizes, run_counts) - sizes[retained],
                }
            )

    return corpus.mapInArrow(scan, _RUN_SCHEMA)


def _flag_periodic_runs(
    data: bytes,
    starts: np.ndarray,
    sizes: np.ndarray,
    buckets: np.ndarray,
    rows: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Flag runs that have the same piece as the previous two runs.

    Periodic text produces one run per period, up to one per byte. Two suffice to detect duplicates.
    """
    matches_prev, ends = (
        ~(flag_run_starts(buckets) | flag_run_starts(rows)),
        starts + sizes + min_bytes - 1,
    )
    candidates, starts, ends = (
        np.flatnonzero(matches_prev),
        memoryview(starts),
        memoryview(ends),
    )
    matches_prev[candidates] = [
        data[starts[run] : ends[run]] == data[starts[run - 1] : ends[run - 1]]
        for run in memoryview(candidates)
    ]
    return matches_prev & np.roll(matches_prev, 1)


def _find_anchor_runs(
    data: bytes, start: int, boundaries: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start, size, anchor offset and anchor hash of each run in the next chunk.

    Runs are also split at `boundaries`.
    """
    chunk = data[start : start + SCAN_WINDOWS + min_bytes - 1]
    width = min(min_bytes, 8)
    hashes = mix64(sliding_uint64(chunk)[: len(chunk) - width + 1] << 8 * (8 - width))
    while 8 * width < min_bytes:
        hashes = hashes[:-width] * (0x2545F4914F6CDD1D + width) + hashes[width:]
        width *= 2

    # Pack the position into the low bits so that the sliding minimum picks the leftmost on ties.
    window_mins = (hashes >> 32 << 32) + np.arange(len(hashes))
    window_size = 1
    while step := min(window_size, min_bytes - width + 1 - window_size):
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        window_size += step
    is_run_start = flag_run_starts(window_mins)
    is_run_start[
        boundaries[(boundaries >= start) & (boundaries < start + len(window_mins))]
        - start
    ] = True
    starts, sizes = find_runs(is_run_start)
    anchors = window_mins[starts] & 0xFFFFFFFF
    return start + starts, sizes, anchors - starts, hashes[anchors]


def _extract_pieces(
    corpus: DataFrame, anchor_runs: DataFrame, min_bytes: int
) -> DataFrame:
    """Add the `piece` of text that covers each run's windows, along with its `digest`."""

    def extract(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            data, runs = as_bytes(batch["text"]), batch["runs"]
            exploded = batch.select(TEXT_KEY).take(pc.list_parent_indices(runs))
            for name, column in zip(_RUN_FIELDS, runs.flatten().flatten()):
                exploded = exploded.append_column(name, column)
            locations = (
                pc.list_parent_indices(runs),
                exploded["position"],
                exploded["suffixes"],
            )
            all_pieces = (
                data[row][position : position + n_suffixes + min_bytes - 1]
                for row, position, n_suffixes in zip(
                    *(memoryview(c.to_numpy()) for c in locations)
                )
            )
            for offset in range(0, exploded.num_rows, PIECES_PER_BATCH):
                pieces = list(islice(all_pieces, PIECES_PER_BATCH))
                digests = [sha256(piece).digest() for piece in pieces]
                part = exploded.slice(offset, PIECES_PER_BATCH).append_column(
                    "piece", pa.array(pieces)
                )
                yield part.append_column("digest", pa.array(digests))

    runs_by_text = anchor_runs.groupBy(*TEXT_KEY).agg(
        collect_list(struct(*_RUN_FIELDS)).alias("runs")
    )
    return corpus.join(runs_by_text, TEXT_KEY).mapInArrow(
        extract, f"{_RUN_SCHEMA}, piece binary, digest binary"
    )


def _split_skewed_buckets(
    pieces: DataFrame, min_bytes: int, max_bucket_size: int, store: StagingStore
) -> DataFrame:
    """Split buckets until none has more than `max_bucket_size` distinct pieces.

    Skew occurs when many documents quote a passage in different contexts. Each pass narrows the
    bands, and at a band width of one suffix each bucket has only one distinct piece.
    """
    width, completed = 1, []
    while width < min_bytes:
        width *= SPLIT_FACTOR
    while width := width // SPLIT_FACTOR:
        sizes = pieces.groupBy("bucket").agg(count_distinct("digest").alias("size"))
        skewed = broadcast_if_small(
            sizes.filter(col("size") > max_bucket_size).select("bucket")
        )
        if skewed.isEmpty():
            break
        completed.append(pieces.join(skewed, "bucket", "anti"))
        pieces = store(
            _split_into_bands(pieces.join(skewed, "bucket", "semi"), width, min_bytes)
        )
    return reduce(DataFrame.unionByName, completed, pieces)


def _split_into_bands(pieces: DataFrame, width: int, min_bytes: int) -> DataFrame:
    """Split pieces into bands of `width` suffixes, counting back from the anchor.

    Identical windows have the same anchor offset, so they fall in the same band. They also match
    on the bytes covered by every window of that band, which are hashed into the new bucket key.
    """
    lead, band = col("lead"), col("band")
    last_lead = lead - col("suffixes") + 1
    bands = sequence(
        floor(last_lead / width).cast("int"), floor(lead / width).cast("int")
    )
    new_lead = least(lead, (band + 1) * width - 1)
    n_suffixes = new_lead - greatest(last_lead, band * width) + 1
    piece = substring("piece", lead - new_lead + 1, n_suffixes + min_bytes - 1)
    common_bytes = substring("piece", lead - band * width + 1, min_bytes - width + 1)
    return pieces.withColumn("band", explode(bands)).select(
        *TEXT_KEY,
        (col("position") + lead - new_lead).alias("position"),
        n_suffixes.alias("suffixes"),
        new_lead.alias("lead"),
        xxhash64("bucket", band, common_bytes).alias("bucket"),
        "echoed",
        piece.alias("piece"),
        unhex(sha2(piece, 256)).alias("digest"),
    )


def _sort_buckets(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Return the (`start`, `end`) byte spans of duplicate windows, keyed by piece `digest`.

    Identical pieces are aggregated before the shuffle, so each is sorted once with its count.
    """

    def find_spans(batches: Batches) -> Batches:
        for block in _batch_by_bucket(batches):
            _, texts, counts = zip(*block)
            rows, starts, ends = _find_duplicate_spans(
                texts, np.array(counts), min_bytes
            )
            digests = pa.array([sha256(text).digest() for text in texts]).take(rows)
            yield pa.record_batch({"digest": digests, "start": starts, "end": ends})

    piece_counts = pieces.groupBy("bucket", "piece").count()
    partitioned = piece_counts.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(find_spans, "digest binary, start long, end long")


def _batch_by_bucket(batches: Batches) -> Iterator[list[tuple[int, bytes, int]]]:
    """Yield blocks of (bucket, piece, count) rows without splitting a bucket across blocks."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    block, size = [], 0
    for _, bucket in groupby(rows, itemgetter(0)):
        for row in bucket:
            block.append(row)
            size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _find_duplicate_spans(
    pieces: tuple[bytes, ...], counts: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, start and end of each run of duplicate windows, via suffix sorting."""
    lengths = np.array([len(piece) for piece in pieces])
    offsets = sizes_to_offsets(lengths)
    weights = np.repeat(counts, lengths)
    is_duplicate = np.zeros(offsets[-1], bool)
    sorter = SuffixSorter(b"".join(pieces), min_bytes)
    for suffixes, is_group_start in sorter.sorted_buckets(
        concat_ranges(offsets[:-1], lengths - min_bytes + 1)
    ):
        _, group_sizes = find_runs(is_group_start)
        is_duplicate[suffixes] = np.repeat(
            segment_sums(weights[suffixes], group_sizes) > 1, group_sizes
        )

    is_run_start = flag_run_starts(is_duplicate)
    is_run_start[offsets[:-1]] = True
    starts, sizes = find_runs(is_run_start)
    starts, sizes = starts[is_duplicate[starts]], sizes[is_duplicate[starts]]
    rows = np.searchsorted(offsets, starts, "right") - 1
    return rows, starts - offsets[rows], starts - offsets[rows] + sizes + min_bytes - 1


def _strip_spans(whole_characters: bool) -> Column:
    """Remove the bytes in `spans` from `text`, optionally extending to whole characters."""
    spans = col("spans")

    def remove_spans(data: Column) -> Column:
        def extract_gap(gap_start: Column, gap_end: Column) -> Column:
            if whole_characters:
                gap_start = _find_char_boundary(data, gap_start, 1)
                gap_end = _find_char_boundary(data, gap_end, -1)
            return substring(data, gap_start + 1, gap_end - gap_start).cast("string")

        ends = array_prepend(spans["end"].cast("array<int>"), 0)
        starts = array_append(spans["start"].cast("array<int>"), octet_length(data))
        return array_join(zip_with(ends, starts, extract_gap), "")

    text = col("text")
    return when(F.size(spans) > 0, let(text.cast("binary"), remove_spans)).otherwise(
        text
    )


def _find_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Return the UTF-8 character boundary nearest to `position` in the direction of `step`."""
    boundary = position + 3 * step
    for offset in (position + 2 * step, position + step, position):
        is_continuation_byte = substring(data, offset + 1, 1).between(b"\x80", b"\xbf")
        boundary = when(is_continuation_byte, boundary).otherwise(offset)
    return boundary
