"""Encode batches of texts as token ids, caching per word when that gives identical results."""

import json
import os
import string
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.words import concat_text_bytes, strings_from_buffer

ID = np.dtype("<u4")
MAX_CACHED_WORDS = 2**20

# The tokenizer uses about a kilobyte of memory per encoded word, so keep batches small.
WORDS_PER_CALL = 2048

# The bytes that a whitespace character can start with in UTF-8.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class CachingEncoder:
    """Encode texts with a ``tokenizers`` definition, without padding, truncation or special tokens.

    Broadcast the encoder so that each Python worker reuses it and its word cache across tasks.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._splits_at_words = _splits_at_words(json.loads(definition))
        self._tokenizer: Tokenizer | None = None
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian uint32 bytes, treating nulls as empty."""
        if not self._splits_at_words:
            return self._encode_each(texts.fill_null("").to_pylist())
        data, text_bounds = concat_text_bytes(texts)
        word_bounds = _find_word_bounds(data, text_bounds)
        words = strings_from_buffer(data, word_bounds).dictionary_encode()
        ids_per_word = self._recall(words.dictionary.to_numpy(zero_copy_only=False))
        ids = pa.array(ids_per_word, pa.large_binary()).take(words.indices)
        _, offsets, values = ids.buffers()
        id_bounds = np.frombuffer(offsets, np.int64, len(word_bounds))[
            np.searchsorted(word_bounds, text_bounds)
        ]
        return [
            values[start:end].to_pybytes()
            for start, end in pairwise(id_bounds.tolist())
        ]

    def _recall(self, words: np.ndarray) -> list[bytes]:
        ids_per_word = list(map(self._remembered.get, words))
        cache_misses = [
            position for position, ids in enumerate(ids_per_word) if ids is None
        ]
        encoded = self._encode_each(words[cache_misses].tolist())
        for position, ids in zip(cache_misses, encoded):
            ids_per_word[position] = ids
        if len(self._remembered) > MAX_CACHED_WORDS:
            self._remembered.clear()
        self._remembered.update(zip(words[cache_misses], encoded))
        return ids_per_word

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        if self._tokenizer is None:
            # Spark runs one task per core, which leaves none for the tokenizer's own threads.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_padding()
            self._tokenizer.no_truncation()
        return [
            np.array(encoding.ids, ID).tobytes()
            for batch in batched(texts, WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def _splits_at_words(definition: dict) -> bool:
    """Return True if no token can cross a ``_find_word_bounds`` split, as in plain byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(_can_cross_word_bounds, definition.get("added_tokens", [])))
    )


def _can_cross_word_bounds(token: dict) -> bool:
    is_context_sensitive = any(
        token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    return is_context_sensitive or any(
        delimiter in token["content"] for delimiter in " .,"
    )


def _find_word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    Splits before the last space preceding a word, and before a period or comma following a letter.
    The byte-level regex always starts a new match there, regardless of the surrounding text.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~np.isin(data[spaces + 1], WHITESPACE_LEAD_BYTES)
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = np.isin(
        data[before_punctuation], list(string.ascii_letters.encode())
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
