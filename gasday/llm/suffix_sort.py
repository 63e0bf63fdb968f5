"""Blockwise suffix sorting with a difference cover, based on Kärkkäinen, "Fast BWT in small space".

A difference cover modulo v is a set of residues such that, for any two positions, some common
shift below v maps both to sampled positions. Once the sampled suffixes are ranked, two suffixes
that share their first v bytes can be ordered with one rank comparison, regardless of their common
prefix length. The suffix array can therefore be built one bucket at a time, without ever holding
all of it in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from gasday.llm.arrays import flag_run_starts, parent_indices, concat_ranges, find_runs

BUCKET_SUFFIXES = 1 << 14
PERIODS_PER_DEPTH = 5


def difference_cover(period: int) -> np.ndarray:
    """Return a mask of the residues in a difference cover of size about sqrt(2 * period).

    The cover is a run of consecutive residues followed by multiples of the run's length.
    """
    step = math.isqrt(period // 2) + 1
    cover_mask = np.zeros(period, bool)
    cover_mask[np.r_[0:step, step : period // 2 + step : step] % period] = True
    return cover_mask


class SuffixSorter:
    """Sorts suffixes of `data` by their first `depth` bytes."""

    def __init__(self, data: bytes, depth: int) -> None:
        self._period = period = max(min(depth // PERIODS_PER_DEPTH, 128), 1)
        # After any shift, a sample's rank must not depend on bytes beyond `depth`.
        self._ranked = (depth - period + 1) // period * period
        padded = data + bytes(2 * depth)
        self._leads = np.ndarray(len(data), f">u{min(depth, 2)}", padded, strides=(1,))
        self._heads = np.ndarray(len(data), f"S{period}", padded, strides=(1,))
        tail_length = max(depth - self._ranked, 1)
        self._tails = np.ndarray(
            len(data), f"S{tail_length}", padded, depth - tail_length, strides=(1,)
        )

        cover_mask = difference_cover(period)
        residues = np.flatnonzero(cover_mask)
        # Map each difference d to a residue r such that both r and r + d are in the cover.
        self._meeting = np.empty(period, np.int64)
        self._meeting[(residues - residues[:, None]) % period] = residues[:, None]
        self._ranks = self._rank_samples(
            np.flatnonzero(np.resize(cover_mask, len(data))), len(padded)
        )

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of the given positions, one bucket at a time.

        Each bucket is paired with a mask of the suffixes that differ from their predecessor within
        `depth` bytes. Buckets are range-partitioned on the first two bytes, so equal suffixes
        always share a bucket.
        """
        leading_bytes = self._leads[suffixes].astype(np.uint16)
        counts = np.bincount(leading_bytes)
        buckets = ((np.cumsum(counts) - counts) // bucket_size).astype(np.int32)
        suffix_buckets = buckets[leading_bytes]
        for bucket in np.unique(buckets[counts > 0]):
            yield self._resolve_ties(*self._by_head(suffixes[suffix_buckets == bucket]))

    def _by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        return suffixes[order], flag_run_starts(prefixes[order])

    def _rank_samples(self, samples: np.ndarray, num_positions: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling.

        Steps are multiples of the period, so a shifted sample is also a sampled position.
        """
        ranks = np.zeros(num_positions, np.int32)
        samples, is_run_start = self._by_head(samples)
        ranks[samples] = np.cumsum(is_run_start)
        prefix_length = self._period
        while prefix_length < self._ranked:
            step = min(prefix_length, self._ranked - prefix_length)
            rank_pairs = ranks[samples].astype(np.int64) << 32 | ranks[samples + step]
            order = np.argsort(rank_pairs, kind="stable")
            samples = samples[order]
            ranks[samples] = np.cumsum(flag_run_starts(rank_pairs[order]))
            prefix_length += step
        return ranks

    def _resolve_ties(
        self, suffixes: np.ndarray, is_run_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes with equal prefixes by three-way quicksort, vectorized across all ties."""
        rng = np.random.default_rng(0)
        starts, sizes = find_runs(is_run_start)
        while (tied := sizes > 1).any():
            starts, sizes = starts[tied], sizes[tied]
            indices = concat_ranges(starts, sizes)
            pivots = np.repeat(suffixes[starts + rng.integers(sizes)], sizes)
            partition_ids = (
                3 * parent_indices(sizes) + 1 + self._compare(suffixes[indices], pivots)
            )
            order = np.argsort(partition_ids, kind="stable")
            suffixes[indices], partition_ids = (
                suffixes[indices[order]],
                partition_ids[order],
            )
            partition_starts, sizes = find_runs(flag_run_starts(partition_ids))
            is_run_start[indices[partition_starts]] = True
            unsorted = partition_ids[partition_starts] % 3 != 1
            starts = indices[partition_starts[unsorted]]
            sizes = sizes[unsorted]
        return suffixes, is_run_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare equal-prefix suffixes by sample rank, then tail bytes, returning -1, 0 or 1."""
        shift = (self._meeting[(right - left) % self._period] - left) % self._period
        signs = np.sign(self._ranks[left + shift] - self._ranks[right + shift])
        tied = np.flatnonzero((signs == 0) & (left != right))
        tails = self._tails[left[tied]], self._tails[right[tied]]
        unequal = np.flatnonzero(tails[0] != tails[1])
        signs[tied[unequal]] = np.where(tails[0][unequal] > tails[1][unequal], 1, -1)
        return signs
