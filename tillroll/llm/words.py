"""Splitting batches of texts into hashed words inside a task, without a loop over the words."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays take some tens of times the text they describe, so batches are cut to this size.
SLICE_BYTES = 2**20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2^64 divided by the golden ratio: an odd multiplier that spreads bits well.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of some texts, which lie end to end in ``data``, each followed by a zero byte."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def before(self, positions: np.ndarray) -> np.ndarray:
        """How many words start before each byte position."""
        return np.searchsorted(self.starts, positions)


def iter_batch_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``size`` bytes."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(lengths_to_bounds(lengths)[:-1] // size, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(texts)]))


def lengths_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of runs with these bounds, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive integers from each start, concatenated."""
    bounds = lengths_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and their bounds. Null counts as empty."""
    encoded = [
        (text or b"") + terminator for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.frombuffer(b"".join(encoded), np.uint8), lengths_to_bounds(
        [len(text) for text in encoded]
    )


def strings_from_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def normalise(words: pa.Array) -> pa.Array:
    """Lower case and compatibility form, without punctuation."""
    folded = pc.utf8_lower(pc.utf8_normalize(words, "NFKD"))
    return pc.replace_substring_regex(folded, r"[\p{P}\p{Z}]", "")


def tokenize(
    texts: pa.Array,
    separators: bytes = NOT_ALPHANUMERIC,
    fold: Callable[[pa.Array], pa.Array] = normalise,
) -> Words:
    """Split at ASCII ``separators``. Each distinct word is folded and hashed once."""
    data, text_bounds = concat_text_bytes(texts, b"\0")
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(bytearray(data).translate(is_word_byte), bool)
    in_word[text_bounds[1:] - 1] = False
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    gaps_and_words = strings_from_buffer(data, np.concatenate([[0], edges]))
    words = gaps_and_words.take(np.arange(1, len(edges), 2)).dictionary_encode()
    spellings = (
        fold(words.dictionary).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    return Words(
        data, text_bounds, edges[0::2], edges[1::2], hashes[words.indices.to_numpy()]
    )


def hash_word_spans(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """A 64-bit polynomial hash of each run of words, whose cost does not depend on its length."""
    powers = np.cumprod(np.full(len(hashes), HASH_MULTIPLIER, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes), pow(HASH_MULTIPLIER, -1, 2**64), np.uint64)
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (sums[ends] - sums[starts]) * inverses[starts]


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``width`` words, and the bounds of each text's share of them.

    A text with fewer words has one shingle, and a text without words has none.
    """
    bounds = words.before(words.text_bounds)
    counts = np.diff(bounds)
    counts = np.maximum(counts - width + 1, counts > 0)
    starts = concat_ranges(bounds[:-1], counts)
    ends = np.minimum(starts + width, np.repeat(bounds[1:], counts))
    return hash_word_spans(words.hashes, starts, ends), lengths_to_bounds(counts)


def sorted_unique_by_segment(
    values: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    """The distinct values of each run, in order."""
    runs = (np.sort(values[start:end]) for start, end in pairwise(bounds.tolist()))
    return [np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]]) for run in runs]
