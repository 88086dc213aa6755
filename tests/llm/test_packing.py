"""Tests for bin completion optimality and token ID round trips through sequence packing."""

import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.llm.bin_completion import (
    best_fit_decreasing,
    bins_of,
    complete_bins,
    bin_count_lower_bound,
    is_dominated,
)
from tillroll.llm.packing import assemble_sequences, tokenise_and_split, pack_pieces
from tillroll.llm.queries import TOKENIZER, get_tokenizer_path
from tillroll.llm.tokens import ID, CachingEncoder

FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c\u2003\u3000.,'aB7é語💶\0",
    "  ",
    "'re",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizers_of(name: str) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


def reference_token_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    return tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids


@cache
def optimum(items: tuple[int, ...], free_space: tuple[int, ...], capacity: int) -> int:
    if not items:
        return len(free_space)
    candidates = [
        (*free_space[:i], space - items[0], *free_space[i + 1 :])
        for i, space in enumerate(free_space)
    ]
    feasible = [
        state
        for state in [*candidates, (*free_space, capacity - items[0])]
        if min(state) >= 0
    ]
    return min(optimum(items[1:], tuple(sorted(state)), capacity) for state in feasible)


def reference_best_fit_bin_count(items: list[int], capacity: int) -> int:
    free_space = []
    for item in sorted(items, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= item), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - item)
    return len(free_space)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    actual = tokenizers_of(name)[1].encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(text, name) for text in texts]
    assert [list(np.frombuffer(ids, ID)) for ids in actual] == expected


def test_small_instances_are_solved_optimally():
    rng, improved_count = random.Random(0), 0
    for _ in range(1500):
        capacity = rng.randint(15, 41)
        max_size = rng.choice([capacity, capacity // 2])
        items = [
            rng.randint(capacity // 6, max_size) for _ in range(rng.randint(0, 11))
        ]
        counts = np.bincount(np.array(items, int), minlength=capacity + 1)
        plan = complete_bins(counts)
        assert Counter(
            item for pattern, bin_count in plan for item in pattern * bin_count
        ) == Counter(items)
        assert all(sum(pattern) <= capacity for pattern, _ in plan)
        assert bins_of(plan) == optimum(
            tuple(sorted(items, reverse=True)), (), capacity
        )
        assert bin_count_lower_bound(counts) <= bins_of(plan)
        assert bins_of(best_fit_decreasing(counts)) == reference_best_fit_bin_count(
            items, capacity
        )
        improved_count += bins_of(plan) < reference_best_fit_bin_count(items, capacity)
    assert improved_count >= 5


def test_bin_completion_scales_to_large_item_counts():
    counts = np.bincount([3, 3, 4], minlength=11) * 10**12
    assert (
        bins_of(complete_bins(counts)) == 10**12 < bins_of(best_fit_decreasing(counts))
    )


@pytest.mark.parametrize(
    ("completion", "dominated"),
    [((9,), False), ((6,), True), ((6, 3), True), ((6, 4), False)],
)
def test_detects_dominated_completions(completion, dominated):
    assert is_dominated(completion, Counter([9, 6, 4, 3]), room=10) == dominated


def test_token_ids_round_trip_for_edge_cases(spark):
    capacity, eos_id = 64, 2
    rows = [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(60)]
    rows += [
        (60, " the" * 63),
        (61, " the" * 64),
        (62, None),
        (63, random_text(20_000, 0)),
    ]
    rows += [(64, "twice"), (64, "twice"), (None, "no id")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = pack_pieces(
        tokenise_and_split(docs_df, get_tokenizer_path(), eos_id, capacity), capacity
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )

    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), eos_id]
        end_offsets = range(len(ids), 0, -capacity)[::-1]
        for piece_index, end in enumerate(end_offsets):
            start = max(end - capacity, 0)
            expected.append((doc_id, piece_index, start, ids[start:end]))
    actual = [
        (
            *piece_key,
            np.frombuffer(sequences[sequence_id], ID)[
                offset : offset + length
            ].tolist(),
        )
        for *piece_key, length, sequence_id, offset in collect_sorted_rows(
            packed_df.drop("ids")
        )
    ]
    assert_same_rows(actual, expected)
    sequence_lengths = [len(ids) // ID.itemsize for ids in sequences.values()]
    piece_lengths = [len(row[3]) for row in expected]
    assert max(sequence_lengths) == capacity and sum(sequence_lengths) == sum(
        piece_lengths
    )
    assert len(sequences) <= reference_best_fit_bin_count(piece_lengths, capacity)


def test_packing_outperforms_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [(length,) for length in [3, 3, 4] * 30 + [None, 0, 11]]
    packed_df = pack_pieces(
        with_conflicting_columns(spark.createDataFrame(lengths, "length int")), 10
    )
    length_by_sequence = dict(
        collect_sorted_rows(packed_df.groupBy("sequence_id").sum("length"))
    )
    assert length_by_sequence == {None: 11} | dict.fromkeys(range(30), 10)
    assert_columns_preserved(packed_df)


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenise_and_split(make_documents_df(spark, []), get_tokenizer_path(), 2)
        ).collect()
        == []
    )
