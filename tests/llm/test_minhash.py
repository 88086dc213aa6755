"""Tests for b-bit MinHash, checked against exact pairwise Jaccard similarity."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    ascii_lower,
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    reference_connected_components,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tillroll.llm.tiles import compare_in_tiles

LONG_TEXT = random_text(60_000, "long")
EDGE_CASES = [
    (1, "Only three WORDS", 1, 1),
    (2, " only\tthree\x0bwords\n", 1, 1),
    (3, "only\xa0three words", 1, 3),
    (4, "É", 1, 4),
    (5, "é", 1, 5),
    *[(6, "a a a a a a a", 1, 6)] * 2,
    (6, "same id", 1, 6),
    (7, None, 0, 7),
    (8, "", 0, 8),
    (9, " \n", 0, 9),
    (10, LONG_TEXT, 59_996, 10),
    (11, replace_random_words(LONG_TEXT, 50, 0), 59_996, 10),
    (None, "only three words", 1, 1),
    (None, "alone\0", 1, None),
]


def shingle_set(text: str) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(bits=bits, shingle_words=1)
    words = random_words(400, "pool")
    for overlap, similarity in ((0, 0.0), (100, 1 / 3), (180, 9 / 11)):
        estimates = []
        for trial in range(30):
            subsets = words[:200], words[200 - overlap : 400 - overlap]
            texts = pa.array(
                [" ".join(f"{word}{trial}" for word in subset) for subset in subsets]
            )
            signatures, _ = minhash.sketch(minhash.shingle_sets(texts))
            assert signatures[0].nbytes == bits * minhash.minima // 8
            estimates += list(minhash.estimate(signatures[0], signatures[1:]))
        assert np.mean(estimates) == pytest.approx(similarity, abs=0.035)


def test_estimate_keeps_short_pairs_at_similarity_threshold():
    # A seven-word text and the same text with one word appended share three of four shingles.
    minhash = MinHash()
    texts = [random_text(count, seed) for seed in range(5000) for count in (7, 8)]
    signatures, _ = minhash.sketch(minhash.shingle_sets(pa.array(texts)))
    estimates = [
        minhash.estimate(pair[0], pair[1:])[0] for pair in np.split(signatures, 5000)
    ]
    assert sum(estimate < minhash.least_estimate() for estimate in estimates) == 0
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.005)
    assert np.std(estimates) < 0.035


@pytest.mark.parametrize(
    "method", [MinHash(), MinHash(tile_bytes=60_000, screen_above=3)]
)
def test_connected_components_match_brute_force(spark, method):
    words = random_words(400, "chain")
    passage = random_text(60, "passage")
    texts = [
        replace_random_words(random_text(150, "crowd"), 2 + seed % 5, seed)
        for seed in range(120)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(300, 0, -12)]
    texts += [f"{passage} {random_text(8 + seed % 20, seed)}" for seed in range(60)]
    # Sharing six of eight shingles is exactly at the threshold; six of nine is below it.
    texts += [
        random_text(10, "on"),
        random_text(12, "on"),
        random_text(10, "below"),
        random_text(13, "below"),
    ]
    shingles = list(map(shingle_set, texts))
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if 100 * len(shingles[i] & shingles[j]) >= 75 * len(shingles[i] | shingles[j])
    ]
    component_ids = reference_connected_components(range(len(shingles)), edges)
    expected = [
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicates(make_documents_df(spark, enumerate(texts)), method)
        )
        == expected
    )


def test_texts_that_share_only_boilerplate_are_not_paired(spark, monkeypatch):
    member_counts = []

    def spy_compare_in_tiles(members_df, *args):
        member_counts.append(members_df.count())
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr("tillroll.llm.minhash.compare_in_tiles", spy_compare_in_tiles)
    docs_df = make_documents_df(
        spark,
        [(n, f"{random_text(74, 'shared')} {random_text(30, n)}") for n in range(300)],
    )
    assert (
        find_near_duplicates(docs_df, MinHash(screen_above=0)).filter("kept").count()
        == 300
    )
    assert member_counts[0] >= 290 and member_counts[1] == 0


def test_find_near_duplicates_handles_edge_cases(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in EDGE_CASES])
    )
    expected = [
        (doc_id, size, component_id, doc_id == component_id)
        for doc_id, _, size, component_id in EDGE_CASES
    ]
    assert_same_rows(collect_sorted_rows(find_near_duplicates(docs_df)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, [row[:2] for row in EDGE_CASES])
        )
    )
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "text"),
        {row[:2] for row in EDGE_CASES if row[0] == row[3]},
    )
    assert_columns_preserved(deduped_df)


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
