"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. Decoding a word and its 23 one-bit variants gives one or six codewords. Two words that
differ in at most two bits share a variant, and therefore a codeword.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
# The (bit offset, width) of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = len(SEGMENTS) - 1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


def _generate_bit_patterns(*weights: int) -> np.ndarray:
    """Return all 23-bit words with the given Hamming weights."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    return np.array(
        [sum(subset) for weight in weights for subset in combinations(bits, weight)]
    )


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns of the nearest codeword and the five at distance 4.

    If there are no codewords at distance 4, the nearest one's pattern fills those slots.
    """
    nearest = _generate_bit_patterns(0, 1, 2, 3)
    weight4 = _generate_bit_patterns(4)
    table = np.empty((1 << CHECK_BITS, 6), np.int64)
    table[_compute_syndromes(nearest)] = nearest[:, None]
    weight4 = weight4[np.argsort(_compute_syndromes(weight4), kind="stable")].reshape(
        -1, 5
    )
    table[_compute_syndromes(weight4[:, 0]), 1:] = weight4
    return table


_CORRECTIONS = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, nearest first. An index is a codeword's low 12 bits."""
    return (words[:, None] ^ _CORRECTIONS[_compute_syndromes(words)]) & (
        (1 << INDEX_BITS) - 1
    )


def generate_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate up to 33 blocking keys per fingerprint, returned as (row indices, keys).

    Fingerprints within Hamming distance 2 share a key, because at least one of their three
    segments matches exactly. A key combines that segment with a codeword for each of the others.
    It has at least 45 bits, so accidental collisions are rare. The variant that two fingerprints
    share is one bit from each, so the nearest codeword suffices for one of those two segments.
    """
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    row_indices, keys = [], []
    for exact_idx, segment in enumerate(segments):
        first, second = (
            nearby for idx, nearby in enumerate(codewords) if idx != exact_idx
        )
        first = first << INDEX_BITS
        pairs = np.hstack([first | second[:, :1], first[:, :1] | second[:, 1:]])
        is_distinct = pairs != pairs[:, :1]
        is_distinct[:, 0] = True
        prefix = (exact_idx << WORD_BITS | segment) << 2 * INDEX_BITS
        row_indices.append(np.nonzero(is_distinct)[0])
        keys.append((prefix[:, None] | pairs)[is_distinct])
    return np.concatenate(row_indices), np.concatenate(keys)
