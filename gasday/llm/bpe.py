"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of that pair's text (Berglund and van der Merwe, "Formalizing BPE Tokenization"). Each prefix of a
word therefore has exactly one valid last token: the suffix token that is compatible with the last
token of the preceding text. An Aho-Corasick automaton finds the candidates in one pass, and
backtracking recovers the encoding. Worst-case running time is linear in the word length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from gasday.llm.arrays import (
    Batches,
    as_bytes,
    to_list_array,
    slice_batch,
    segment_sums,
    slice_text_batches,
)
from gasday.llm.frames import select_texts

MAX_CACHED_CHUNKS = 600_000
# Limits memory use, since decoding creates a separate Python string for each token.
DECODE_BATCH_TOKENS = 100_000
# Matches a word with its leading whitespace, excluding a comma or full stop that follows a letter.
# Byte-level pre-tokenizers split there anyway. Python treats four control characters as
# whitespace that Unicode does not.
_CHUNK_PATTERN = re.compile(
    r"[^\S\x1c-\x1f]*+(?:[^\s,.]++(?<=[A-Za-z])|[\S\x1c-\x1f]++)|\s+"
)
# Code point offset that marks a word-final symbol by shifting it past the byte-level alphabet.
_WORD_END_SHIFT = 0x200
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_NO_MERGE_RANK = 1 << 62
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. `pipeline` is its JSON definition without the model."""

    pipeline: str
    tokens: list[str | None]
    added: dict[str, int]
    marks_word_ends: bool
    ranks: dict[tuple[int, int], int]
    origins: list[tuple[int, int, int]]
    matcher: ahocorasick.Automaton

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a `tokenizers` JSON file. The path only needs to be readable on the driver."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model, added_tokens = config["model"], config["added_tokens"]
        token_to_id = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        added_tokens = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | added_tokens).items()
        }
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        vocabulary = cls(
            pipeline=json.dumps(config | empty_model_config),
            tokens=[
                id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
            ],
            added=added_tokens,
            marks_word_ends=bool(suffix),
            ranks={},
            origins=[(-1, -1, -1)] * (max(id_to_token) + 1),
            matcher=ahocorasick.Automaton(),
        )

        patterns = {
            token_id: token
            for token, token_id in token_to_id.items()
            if len(token) == 1
        }
        if suffix:
            patterns |= {
                token_to_id[s + suffix]: _mark_word_end(s) for s in patterns.values()
            }
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = token_to_id[first]
            right = token_to_id[second]
            merged = token_to_id[first + second]
            # Skip unreachable merges, whose text an earlier merge would split differently.
            if (
                left in patterns
                and right in patterns
                and vocabulary.compatible(left, right)
            ):
                patterns[merged] = patterns[left] + patterns[right]
                vocabulary.ranks[left, right] = rank
                vocabulary.origins[merged] = rank, left, right
        for token_id, pattern in patterns.items():
            vocabulary.matcher.add_word(pattern, (token_id, len(pattern)))
        vocabulary.matcher.make_automaton()
        return vocabulary

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes the merges that produced them in reverse rank order. At no step may the two symbols
        at the boundary have a merge that precedes the merges that consumed them. Ties in rank go
        to the leftmost merge.
        """
        left_parent_rank = right_parent_rank = _NO_MERGE_RANK
        while True:
            rank = self.ranks.get((left, right), _NO_MERGE_RANK)
            if rank < left_parent_rank and rank <= right_parent_rank:
                return False
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, left_parent_rank = left_suffix, left_rank
            elif right_rank >= 0:
                right = right_prefix
                right_parent_rank = right_rank
            else:
                return True

    def encode_word(
        self, word: str, is_compatible: Callable[[tuple[int, int]], bool]
    ) -> list[int]:
        """Return the token ids for one pre-tokenized word given in the byte-level alphabet."""
        if self.marks_word_ends:
            word = _mark_word_end(word)
        last_tokens: list[Any] = [None] * len(word)
        for end, match in self.matcher.iter(word):
            if last_tokens[end] is None:
                prev_end = end - match[1]
                if prev_end < 0 or is_compatible((last_tokens[prev_end][0], match[0])):
                    last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the full text of each (`doc_id`, `text`) row as token `ids`.

    The ids match the `tokenizers` library with special-token insertion, truncation and padding
    disabled. A special token's string in the text is encoded as that token. Null or empty text has
    no ids, and duplicate rows are preserved. There is no shuffle; each task caches recent words.
    """
    return select_texts(documents).mapInArrow(
        _make_encoder(documents.sparkSession, vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the decoded `text` to each (`doc_id`, `ids`) row, using the tokenizer's decoder.

    If the tokenizer has no decoder, tokens are joined with spaces. Special tokens are kept. Null
    and unknown ids are skipped, and a null or empty list decodes to an empty string.
    """
    df = encoded.selectExpr("bigint(doc_id)", "cast(ids AS array<int>)").dropna(
        subset="doc_id"
    )
    return df.mapInArrow(
        _make_decoder(encoded.sparkSession, vocabulary), _DECODED_SCHEMA
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode`, with one Python worker per task instead of two."""
    encoder, decoder = (
        factory(documents.sparkSession, vocabulary)
        for factory in (_make_encoder, _make_decoder)
    )
    return select_texts(documents).mapInArrow(
        lambda batches: decoder(encoder(batches)), _DECODED_SCHEMA
    )


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Batches], Batches]:
    broadcast_vocab = spark.sparkContext.broadcast(vars(vocabulary))

    def encode_batches(batches: Batches) -> Batches:
        encoder = TextEncoder(Vocabulary(**broadcast_vocab.value))
        for batch in slice_text_batches(batches):
            packed_rows = [
                encoder.packed(text.decode(errors="replace"))
                for text in as_bytes(batch["text"])
            ]
            ids = to_list_array(
                np.frombuffer(b"".join(packed_rows), np.int32),
                [len(row) // 4 for row in packed_rows],
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_batches


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Batches], Batches]:
    broadcast_vocab = spark.sparkContext.broadcast(
        (vocabulary.pipeline, vocabulary.tokens)
    )

    def decode_batches(batches: Batches) -> Batches:
        decoder = Tokenizer.from_str(broadcast_vocab.value[0]).decoder
        tokens = pa.array(broadcast_vocab.value[1])
        is_token = np.append(tokens.is_valid().to_numpy(zero_copy_only=False), False)
        for batch in batches:
            for batch_slice in slice_batch(
                batch, _count_tokens(batch), DECODE_BATCH_TOKENS
            ):
                ids = batch_slice["ids"].flatten().fill_null(-1).to_numpy()
                in_vocab = is_token[np.clip(ids, -1, len(tokens))]
                sizes = segment_sums(
                    in_vocab.astype(np.int64), _count_tokens(batch_slice)
                )
                token_lists = to_list_array(tokens.take(ids[in_vocab]), sizes)
                if decoder is None:
                    decoded = pc.binary_join(token_lists, " ")
                else:
                    decoded = pa.array(
                        map(decoder.decode, token_lists.to_pylist()), pa.string()
                    )
                yield batch_slice.append_column("text", decoded)

    return decode_batches


def _count_tokens(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()


class TextEncoder:
    """Encodes full texts, split into words by the tokenizer's normalizer and pre-tokenizer."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        split_words = _make_word_splitter(Tokenizer.from_str(vocabulary.pipeline))
        is_compatible = _BoundedCache(
            lambda pair: vocabulary.compatible(*pair)
        ).__getitem__

        def encode_chunk(chunk: str) -> bytes:
            ids = array("i")
            for word in split_words(chunk):
                ids.fromlist(vocabulary.encode_word(word, is_compatible))
            return ids.tobytes()

        self._chunks = _BoundedCache(encode_chunk)
        self._added = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in vocabulary.added.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def packed(self, text: str) -> bytes:
        """Return the token ids of `text`, packed as 32-bit integers."""
        encoded_parts: list[bytes] = []
        for index, part in enumerate(self._at_added.split(text)):
            if index % 2:
                encoded_parts.append(self._added[part])
            else:
                encoded_parts += map(
                    self._chunks.__getitem__, _CHUNK_PATTERN.findall(part)
                )
        return b"".join(encoded_parts)


class _BoundedCache(dict):
    """Memoizes a single-argument function, evicting all entries when the cache is full."""

    def __init__(self, function: Callable[[Any], Any]) -> None:
        self._function = function

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= MAX_CACHED_CHUNKS:
            self.clear()
        result = self[key] = self._function(key)
        return result


def _make_word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes and pre-tokenizes a chunk.

    Most chunks are a single word of Latin letters. These take a fast path that bypasses the
    tokenizer, using a translation table precomputed for each letter and for a leading space.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str

    def pre_tokenize(chunk: str) -> list[str]:
        return [
            word
            for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(chunk))
        ]

    letter_symbols = {
        letter: "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS
    }
    fast_path_letters = {
        c: symbols
        for c, symbols in letter_symbols.items()
        if pre_tokenize(f"a{c}a") == [f"a{symbols}a"]
    }
    translation_table = str.maketrans(
        fast_path_letters | {" ": "".join(pre_tokenize(" a"))[:-1]}
    )
    is_latin_word = re.compile(f" ?[{''.join(fast_path_letters)}]+").fullmatch
    return lambda chunk: (
        [chunk.translate(translation_table)]
        if is_latin_word(chunk)
        else pre_tokenize(chunk)
    )


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)


def _check_supported(config: dict[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in config["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported_options.append(token["normalized"] and config["normalizer"])
    is_byte_level = (
        last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
    )
    if (
        model.get("type", "BPE") != "BPE"
        or not is_byte_level
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
