"""Deduplicate lines, paragraphs and long passages by grouping on their digests.

A passage pasted into the middle of a line changes the line's digest, so word n-grams are hashed as
units in addition to lines or paragraphs. They are selected by winnowing (Schleimer et al., 2003),
which picks the same n-grams in every copy of a passage, regardless of its offset.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    bind,
    join_on_document_key,
    select_keyed_texts,
    restore_columns,
)
from tillroll.llm.words import (
    Words,
    concat_ranges,
    hash_word_spans,
    iter_batch_slices,
    tokenize,
)
from tillroll.operators.skew import is_hot_key_by_count, salted_join
from tillroll.session import stage

TERMINATORS = {"line": rb"\n", "paragraph": rb"\n(?:[ \t\r]*\n)+"}
UNIT_SCHEMA = (
    "doc_rank long, doc_hash long, start int, end int, is_passage boolean, digest long"
)


def remove_repeats(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = 50,
) -> DataFrame:
    """Keep the earliest occurrence of each repeated unit, and remove the others from ``text``.

    A unit is a ``line`` or ``paragraph`` of at least ``min_words`` words, and is removed with its
    line breaks. Repeated passages of at least ``passage_words`` words are also removed, within or
    across lines, except for at most a fifth of that many words at each end. Passages under four
    fifths of that length are never removed. Pass None to disable passage matching. Case,
    punctuation and whitespace are ignored.

    Adds ``removed_spans`` (zero-based character offsets in the original text, ``end`` exclusive),
    ``removed_chars`` (their total length), ``passages_removed`` (the number of spans containing a
    passage) and ``has_repeated_passage``, which is also true where the passage is kept.

    Occurrences are ordered by id (nulls last), then text hash, then position. Rows with the same id
    and text share a rank, so they count as duplicates but get the same result. Null and empty texts
    are unchanged, and long texts are never truncated. Empty input returns an empty DataFrame.
    """
    if unit not in TERMINATORS:
        raise ValueError(f"The unit must be one of {sorted(TERMINATORS)}")
    units = stage(
        _extract_units(docs, TERMINATORS[unit], max(min_words, 1), passage_words)
    )
    repeated_digests = stage(units.groupBy("digest").count().filter(F.col("count") > 1))
    is_hot = is_hot_key_by_count(repeated_digests, ["digest"], "count")
    repeated_units = stage(
        salted_join(
            units, repeated_digests.select("digest"), ["digest"], "semi", is_hot
        )
    )

    position = F.struct(*DOCUMENT_KEY_COLUMNS, "start")
    first_occurrences = repeated_units.groupBy("digest").agg(
        F.min(position).alias("keeper")
    )
    occurrences = salted_join(
        repeated_units, first_occurrences, ["digest"], busy=is_hot
    )
    spans_by_doc = stage(
        _merge_duplicate_spans(
            occurrences.withColumn("is_copy", position != F.col("keeper"))
        )
    )
    text, spans = F.col("text"), F.col("spans")
    return restore_columns(
        join_on_document_key(docs, spans_by_doc),
        docs,
        text=F.when(F.col("chars") > 0, _remove_spans(text, spans)).otherwise(text),
        removed_spans=F.coalesce(
            spans, F.array().cast(spans_by_doc.schema["spans"].dataType)
        ),
        removed_chars=F.coalesce("chars", F.lit(0)),
        passages_removed=F.coalesce("passages", F.lit(0)),
        has_repeated_passage=F.coalesce("has_passage", F.lit(False)),
    )


def _extract_units(
    docs: DataFrame, terminator: bytes, min_words: int, passage_words: int | None
) -> DataFrame:
    def iter_unit_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            words = tokenize(rows["text"])
            yield _build_unit_batch(
                rows, words, False, *_hash_delimited_units(words, terminator, min_words)
            )
            if passage_words and len(words.hashes) >= passage_words:
                yield _build_unit_batch(
                    rows, words, True, *_winnow_passages(words, passage_words)
                )

    return select_keyed_texts(docs).mapInArrow(iter_unit_batches, UNIT_SCHEMA)


def _hash_delimited_units(
    words: Words, terminator: bytes, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the start byte, end byte and digest of each unit with at least ``min_words`` words."""
    breaks = np.fromiter(
        (match.end() for match in re.finditer(terminator, words.data)), np.int64
    )
    byte_bounds = np.union1d(breaks, words.text_bounds)
    word_bounds = words.before(byte_bounds)
    selected = np.flatnonzero(np.diff(word_bounds) >= min_words)
    digests = (
        xxhash.xxh3_64_intdigest(words.hashes[word_bounds[i] : word_bounds[i + 1]])
        for i in selected
    )
    return (
        byte_bounds[selected],
        byte_bounds[selected + 1],
        np.fromiter(digests, np.uint64),
    )


def _winnow_passages(words: Words, passage_words: int) -> tuple[np.ndarray, ...]:
    """Select the n-gram with the smallest hash in each window of ``passage_words`` words.

    Returns the start byte, end byte and digest of each selected n-gram.
    """
    max_offset = passage_words // 5
    width = passage_words - max_offset
    starts = np.arange(len(words.hashes) - width + 1)
    digests = hash_word_spans(words.hashes, starts, starts + width)
    word_bounds = words.before(words.text_bounds)
    window_starts = concat_ranges(
        word_bounds[:-1], np.maximum(np.diff(word_bounds) - passage_words + 1, 0)
    )
    min_indices = (
        window_starts
        + sliding_window_view(digests, max_offset + 1).argmin(axis=1)[window_starts]
    )
    selected = min_indices[np.diff(min_indices, prepend=-1) > 0]
    return words.starts[selected], words.ends[selected + width - 1], digests[selected]


def _build_unit_batch(
    rows: pa.RecordBatch,
    words: Words,
    is_passage: bool,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of units, converting batch byte offsets to per-document character offsets."""
    doc_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    ends = np.minimum(ends, words.text_bounds[doc_indices + 1] - 1)
    doc_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (words.text_bounds[doc_indices], starts, ends)
    )
    units = {
        "start": (starts - doc_starts).astype(np.int32),
        "end": (ends - doc_starts).astype(np.int32),
        "is_passage": np.full(len(doc_indices), is_passage),
        "digest": digests.view(np.int64),
    }
    return pa.record_batch(
        {name: rows[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS} | units
    )


def _merge_duplicate_spans(occurrences: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping duplicates into spans and aggregate them per document."""
    is_copy = F.col("is_copy")
    window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "is_copy").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_start_flags = occurrences.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_span_ids = with_start_flags.withColumn(
        "span", F.count_if("opens").over(window)
    )
    spans = with_span_ids.groupBy(*DOCUMENT_KEY_COLUMNS, "is_copy", "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("is_passage").alias("long"),
    )
    return spans.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.when(is_copy, F.struct("start", "end")))).alias(
            "spans"
        ),
        F.sum(F.when(is_copy, F.col("end") - F.col("start"))).alias("chars"),
        F.count_if(is_copy & F.col("long")).alias("passages"),
        F.max("long").alias("has_passage"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``, slicing as UTF-32 for constant-time character indexing."""

    def concat_gaps(encoded: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: encoded.substr(4 * start + 1, 4 * (end - start)),
        )
        return F.concat_ws("", F.transform(gaps, lambda gap: _from_utf32(gap)))

    return bind(F.encode(text, "UTF-32"), concat_gaps)


def _from_utf32(encoded: Column) -> Column:
    """Decode UTF-32, prepending a byte order mark so the decoder does not strip the text's own."""
    return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), encoded), "UTF-32")
