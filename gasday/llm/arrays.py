"""Helpers for ragged arrays, stored as one flat NumPy array plus the size of each row."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
_HEADER = "<IB"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` of all rows."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each row's elements along the last axis. Empty rows sum to zero."""
    is_nonempty = sizes > 0
    totals = np.zeros((*values.shape[:-1], len(sizes)), values.dtype)
    totals[..., is_nonempty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][is_nonempty], axis=-1
    )
    return totals


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 bit mixer to 64-bit integers."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian 64-bit integer at every byte offset, zero-padding the end."""
    return np.ndarray(len(data), "<i8", data + bytes(7), strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the size of each list."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values of a numeric list array and the size of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def compress(values: np.ndarray) -> bytes:
    """Compress integers with zstd, splitting them into byte planes for a better ratio."""
    flat = np.ascontiguousarray(values, "<i8").reshape(-1).view("<u8")
    byte_width = (int(flat.max(initial=0)).bit_length() + 7) // 8
    planes = flat.view(np.uint8).reshape(-1, 8).T[:byte_width].tobytes()
    return struct.pack(_HEADER, len(flat), byte_width) + pa.compress(
        planes, "zstd", asbytes=True
    )


def decompress(compressed: bytes) -> np.ndarray:
    """Decompress the output of `compress` into a flat integer array."""
    count, byte_width = struct.unpack_from(_HEADER, compressed)
    planes = pa.decompress(
        compressed[struct.calcsize(_HEADER) :], count * byte_width, "zstd"
    )
    value_bytes = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(byte_width, count)
    ):
        value_bytes[:, byte_index] = plane
    return value_bytes.reshape(-1).view("<i8")


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with at most `max_bytes` of `text`, excluding each one's last row.

    This bounds a task's working arrays by the longest text and keeps them in the CPU cache.
    """
    for batch in batches:
        yield from slice_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )


def slice_batch(batch: pa.RecordBatch, sizes: np.ndarray, max_size: int) -> Batches:
    """Yield slices whose `sizes` sum to at most `max_size`, excluding each one's last row."""
    slice_starts = np.flatnonzero(
        flag_run_starts(sizes_to_offsets(sizes)[:-1] // max_size)
    )
    for start, end in pairwise([*slice_starts, batch.num_rows]):
        yield batch.slice(start, end - start)
