"""Vectorized tokenization of text batches into words, word n-grams and character n-grams."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gasday.llm.arrays import (
    as_bytes,
    sliding_uint64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    segment_sums,
)

SPACE = ord(" ")
# Sentinel tokens that mark the start and end of a text in a sequence of word hashes.
BEGIN, END = 1, 2


def _build_translation_table(separators: str, lowercase: bool) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lowercase else table


# These tables define word characters. Non-ASCII characters always qualify and keep their case.
LOWER_ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)
LOWER_NON_SPACE = _build_translation_table(string.whitespace, True)
NON_SPACE = _build_translation_table(string.whitespace, False)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch. Word `i` is `data[starts[i]:ends[i]]`; text `t` has `sizes[t]` words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes
    ) -> TokenizedTexts:
        rows = as_bytes(texts)
        data = b" ".join([b"", *rows, b""]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_offsets = sizes_to_offsets(np.array([len(row) + 1 for row in rows]))
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, text_offsets)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return mix64(
                mix64(windows[positions] << 8 * np.maximum(8 - remaining_bytes, 0))
                + remaining_bytes
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        words = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        hashes[long_words] += segment_sums(
            hash_chunks(self.starts[words] + offsets, lengths[words] - offsets),
            extra_chunks,
        )
        return hashes

    def marked_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes with `BEGIN` and `END` around each text, and per-text token counts."""
        sizes = self.sizes + 2
        text_starts = sizes_to_offsets(sizes)[:-1]
        tokens = np.full(sizes.sum(), END, np.int64)
        tokens[text_starts] = BEGIN
        tokens[concat_ranges(text_starts + 1, self.sizes)] = self.hashes()
        return tokens, sizes

    def spaced(
        self, indices: np.ndarray | slice = slice(None)
    ) -> tuple[bytes, np.ndarray]:
        """Return a buffer of the selected words, each followed by a space, and their offsets."""
        sizes = self.ends[indices] - self.starts[indices] + 1
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], sizes)
        ]
        return word_bytes.tobytes(), sizes_to_offsets(sizes)

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow binary array."""
        sizes = self.ends[indices] - self.starts[indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], sizes)
        ]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.binary(), len(indices), buffers)


def hash_ngrams(tokens: np.ndarray, max_order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each position, for n from 1 to `max_order`.

    A hash is invalid where fewer than n - 1 tokens of the same text precede the position.
    """
    hashes = [mix64(tokens)]
    for _ in range(max_order - 1):
        hashes.append(mix64(np.roll(hashes[-1], 1) + tokens))
    return hashes


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


@dataclass(frozen=True)
class SubwordBags:
    """Texts as bags of words, with each distinct word as a bag of hashed character n-grams.

    Text `t` has `sizes[t]` entries, each with a word id in `words` and its count in `times`.
    Word `w` has `gram_sizes[w]` entries in `grams`, each a hash bucket index.
    """

    sizes: np.ndarray
    words: np.ndarray
    times: np.ndarray
    gram_sizes: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        ngram_lengths: Sequence[int],
        num_buckets: int,
    ) -> SubwordBags:
        """Build bags from texts, lowercasing each word and adding boundary markers at both ends."""
        tokenized = TokenizedTexts.of(texts, LOWER_ALPHANUMERIC)
        vocabulary, word_ids = factorize(tokenized.hashes())
        text_word_keys, counts = np.unique(
            parent_indices(tokenized.sizes) << 32 | word_ids, return_counts=True
        )
        representatives = np.empty(len(vocabulary), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        return cls(
            np.bincount(text_word_keys >> 32, minlength=len(tokenized.sizes)),
            text_word_keys.astype(np.int32),
            counts.astype(np.float32),
            *_character_ngrams(
                tokenized.spaced(representatives)[0], ngram_lengths, num_buckets
            ),
        )


def _character_ngrams(
    spaced_words: bytes, ngram_lengths: Sequence[int], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    padded = (" " + spaced_words.decode(errors="replace").lower().replace(" ", "  "))[
        :-1
    ]
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64)
    boundaries = np.flatnonzero(code_points == SPACE)
    sizes = boundaries[1::2] - boundaries[0::2] + 1
    hashes = hash_ngrams(code_points, max(ngram_lengths))
    grams = np.stack(
        [hashes[n - 1].astype(np.uint32) % num_buckets for n in ngram_lengths], axis=1
    )
    is_valid = concat_ranges(1, sizes)[:, None] >= np.array(ngram_lengths)
    return sum(np.maximum(sizes - n + 1, 0) for n in ngram_lengths), grams[
        is_valid
    ].view(np.int32)
