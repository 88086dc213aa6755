"""Language-agnostic line features based on character classes, word lengths and repetition."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.words import (
    HASH_MULTIPLIER,
    WHITE_SPACE,
    Words,
    bounds_to_segment_ids,
    hash_word_spans,
    tokenize,
)

LETTER, CAPITAL, DIGIT, SPACE, PAUSE, PUNCTUATION, SYMBOL, BREAK = CLASSES = range(8)
PAUSE_PUNCTUATION = ".,;:。、，"
WORD_LENGTH_BINS = [2, 4, 7, 11, 16, 26]
NUM_REPETITION_FEATURES = 4
NUM_FEATURES = (
    len(CLASSES) ** 2 + len(WORD_LENGTH_BINS) + 1 + NUM_REPETITION_FEATURES + 2
)


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch; ``bounds`` holds each text's line offsets."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def build_char_class_table() -> np.ndarray:
    """Map each BMP code point to its character class. Higher code points use the last entry."""

    def classify(character: str) -> int:
        if character.isspace():
            return SPACE
        if character.isupper():
            return CAPITAL
        if character in PAUSE_PUNCTUATION:
            return PAUSE
        class_by_category = {"L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION}
        return class_by_category.get(unicodedata.category(character)[0], SYMBOL)

    return np.array(
        [classify(chr(code_point)) for code_point in range(2**16)], np.uint8
    )


def extract_line_features(texts: pa.Array, class_table: np.ndarray) -> LineFeatures:
    """Extract per-line ratios of class bigrams, word lengths and repeated words, plus log length.

    Ratios are square-root scaled to give rare features more weight. The last feature is always 1.
    """
    words = tokenize(texts, WHITE_SPACE, pc.utf8_lower)
    data = words.data.copy()
    data[words.text_bounds[1:] - 1] = ord("\n")
    line_bounds = np.r_[0, np.flatnonzero(data == ord("\n")) + 1]
    word_counts = np.diff(words.before(line_bounds))
    has_words = word_counts > 0

    bigram_counts = _count_class_bigrams(
        data[np.repeat(has_words, np.diff(line_bounds))], class_table
    )
    lengths = bigram_counts.sum(axis=1)
    word_counts = word_counts[has_words]
    features = np.ones((len(lengths), NUM_FEATURES), np.float32)
    bigram_features, word_features = np.hsplit(
        features[:, :-2], [bigram_counts.shape[1]]
    )
    np.divide(bigram_counts, lengths[:, None], out=bigram_features)
    np.divide(
        _extract_word_features(words, word_counts),
        word_counts[:, None],
        out=word_features,
    )
    np.sqrt(features, out=features)
    features[:, -2] = np.log(lengths) / 8
    return LineFeatures(
        features,
        lengths,
        np.searchsorted(line_bounds[:-1][has_words], words.text_bounds),
    )


def _count_class_bigrams(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Count the character class bigrams in each line."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes = class_table.take(code_points, mode="clip")
    line_breaks = np.flatnonzero(code_points == ord("\n"))
    char_classes[line_breaks] = BREAK
    num_bins = len(CLASSES) ** 2
    bin_indices = np.repeat(
        np.arange(len(line_breaks)) * num_bins, np.diff(line_breaks, prepend=-1)
    )
    bin_indices += np.roll(char_classes, 1) * len(CLASSES) + char_classes
    return np.bincount(bin_indices, minlength=len(line_breaks) * num_bins).reshape(
        -1, num_bins
    )


def _extract_word_features(words: Words, word_counts: np.ndarray) -> np.ndarray:
    """Return a word length histogram and four repetition counts for each line."""
    num_lines = len(word_counts)
    hashes = words.hashes
    num_bins = len(WORD_LENGTH_BINS) + 1
    line_ids = np.repeat(np.arange(num_lines), word_counts)
    text_ids = bounds_to_segment_ids(words.before(words.text_bounds))
    bin_indices = line_ids * num_bins + np.digitize(
        words.ends - words.starts, WORD_LENGTH_BINS
    )

    positions = np.arange(len(hashes))
    line_ends = np.cumsum(word_counts)[line_ids]
    trigrams = hash_word_spans(hashes, positions, np.minimum(positions + 3, line_ends))
    repetition_masks = [
        (hashes == np.roll(hashes, -1)) & (positions + 1 < line_ends),
        _is_repeated(hashes, line_ids),
        _is_repeated(trigrams, line_ids),
        _is_repeated(trigrams, text_ids),
    ]
    return np.column_stack(
        [
            np.bincount(bin_indices, minlength=num_lines * num_bins).reshape(
                -1, num_bins
            ),
            *[
                np.bincount(line_ids[mask], minlength=num_lines)
                for mask in repetition_masks
            ],
        ]
    )


def _is_repeated(hashes: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    keys = hashes ^ segment_ids.astype(np.uint64) * np.uint64(HASH_MULTIPLIER)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
